"""Expose published tables as Spark SQL views."""

from starloom.storage.layer import Snapshot
from starloom.storage.table import Table


def register_views(snapshot: Snapshot, schema: str) -> None:
    """Create `schema` in the session's catalog with one view per table.

    The views are pinned to the snapshot's version, so register them again after each load.
    """
    spark = snapshot.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}")
    for table in snapshot.tables():
        view_name = f"{_quote_identifier(schema)}.{_quote_identifier(table.name)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {_definition(snapshot, table)}"
        )


def _definition(snapshot: Snapshot, table: Table) -> str:
    if folders := snapshot.folders[table.name]:
        path_glob = (
            snapshot.location.qualified() + "/{" + ",".join(folders) + "}/*.parquet"
        )
        source = f"parquet.{_quote_identifier(path_glob)}"
        return (
            table.combining(source) if table.aggregates else f"SELECT * FROM {source}"
        )
    null_columns = ", ".join(
        f"cast(NULL AS {sql_type}) AS {_quote_identifier(name)}"
        for name, sql_type in table.columns.items()
    )
    return f"SELECT {null_columns} LIMIT 0"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
