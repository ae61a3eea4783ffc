"""Table definitions: schemas and file layout."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import DeliveryError


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Partitioning:
    """Partitions rows into `name=label` directories; `label` is a SQL expression returning a non-null string.

    If `gathered` is set, rows are shuffled to produce few files per partition. Otherwise each task writes its own.
    """

    name: str
    label: str
    gathered: bool = True


def by_period(period: str, column: str, *, gathered: bool = True) -> Partitioning:
    """Partition by the 'week' or 'month' of a date or timestamp column. Nulls go to the 'undated' partition."""
    partition_expr = f"coalesce(cast(trunc(cast({column} AS date), '{period}') AS string), 'undated')"
    return Partitioning(period, partition_expr, gathered)


@dataclass(frozen=True, eq=False)
class Table:
    """A typed Parquet table. Files are sorted by `sort_by`, so filters on those columns can skip row groups.

    If set, `aggregates` maps every non-key column to a SQL aggregate and makes the table merge-on-read:
    changes are appended, then aggregated into one row per key at read time.
    """

    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    aggregates: Mapping[str, str] = field(default_factory=dict)

    def combining(self, source: str) -> str:
        """Return the SQL query that aggregates the change rows in `source` into one row per key."""
        select_list = ", ".join(
            f"{self.aggregates.get(name, f'`{name}`')} AS `{name}`"
            for name in self.columns
        )
        return f"SELECT {select_list} FROM {source} GROUP BY ALL"

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema by column name. Missing columns become null; unknown ones raise an error."""
        input_columns = set(df.columns)
        if unknown_columns := sorted(input_columns - set(self.columns)):
            raise DeliveryError(
                f"{self.name} has no column {', '.join(unknown_columns)}"
            )
        source_exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"cast({source_exprs[name]} AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table schema."""
        return self.conform(spark.range(1).select().limit(0))
