"""Read and write a relational database through Spark's JDBC data source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starloom.errors import ConfigurationError, IntegrityError
from starloom.session import is_local_mode

URL_SETTING = "spark.starloom.database.url"

_TEMP_TABLE_SUFFIX = "_incoming"
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection `properties`. Both may contain secrets, so both are excluded from the repr."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Return the database configured by `spark.starloom.database.url`.

        If it is unset, a local session falls back to an embedded in-memory database visible only to its own process.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        return cls(spark, f"jdbc:derby:memory:starloom{uuid4().hex};create=true")

    def check_connection(self) -> None:
        """Raise `ConfigurationError` if the database is unreachable."""
        try:
            self.read("(SELECT answer FROM (VALUES (1)) AS one (answer)) AS probe")
        except (Py4JJavaError, PySparkException) as error:
            raise ConfigurationError("the database cannot be reached") from error

    def read(self, table: str) -> DataFrame:
        """Read a table or a parenthesised subquery."""
        return self.spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace tables atomically by loading temporary tables and renaming them in a single transaction."""
        for name, df in tables.items():
            self._fill(name + _TEMP_TABLE_SUFFIX, df)
        rename_template = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        drop_statements = [
            f"DROP TABLE {name}" for name in reversed(tables) if self._answers(name)
        ]
        self._execute(
            [
                *drop_statements,
                *(
                    rename_template.format(name + _TEMP_TABLE_SUFFIX, name)
                    for name in tables
                ),
            ]
        )

    def _answers(self, table: str) -> bool:
        try:
            self.read(table)
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def _fill(self, table: str, df: DataFrame) -> None:
        """Overwrite a table and verify its row count, retrying on a mismatch.

        Each task commits independently, so a task retried after its commit inserts duplicate rows.
        """
        expected_count = df.count()
        options = {
            **self.properties,
            "numPartitions": str(self.max_connections),
            "batchsize": "10000",
        }
        for _ in range(_MAX_ATTEMPTS):
            df.write.jdbc(self.url, table, mode="overwrite", properties=options)
            (actual_count,) = self.read(
                f"(SELECT count(*) AS row_count FROM {table}) AS counted"
            ).first()
            if actual_count == expected_count:
                return
        raise IntegrityError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def _execute(self, statements: Sequence[str]) -> None:
        """Execute statements in a single transaction, which Spark's JDBC data source does not support."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.execute(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise
