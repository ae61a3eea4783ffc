"""Warehouse layers, their control totals and Spark SQL views."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import IntegrityError
from starloom.functions.money import TOTAL
from starloom.operators.frames import create_literal_df, union_all
from starloom.operators.keys import foreign_key_breaches, primary_key_breaches
from starloom.schema import D_CALENDAR, FACTS, FEEDS, STAR_TABLES
from starloom.storage.layer import Draft, Layer, Snapshot
from starloom.storage.scratch import create_scratch_folder
from starloom.storage.table import Table
from starloom.storage.views import register_views

_QUANTITY_COLUMNS = ("quantity", "click_number", "sales_qty")
_AMOUNT_COLUMNS = ("payment_amount", "sales_amt")


class Warehouse:
    """The stage, mart and quarantine layers under one root directory.

    Without a `path`, the warehouse is temporary: it is stored in scratch space until the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike | None = None,
        stage: str = "stage",
        mart: str = "mart",
    ):
        self.spark = spark
        self.path = str(path or create_scratch_folder(spark))
        self._layers = {
            name: Layer(spark, f"{self.path}/{name}")
            for name in (stage, mart, "quarantine")
        }
        self.stage, self.mart, self.quarantine = self._layers.values()
        self._awaited = f"generation of {mart}"

    def snapshots(self) -> dict[Table, Snapshot]:
        """Map each stage and star schema table to the latest published snapshot of its layer."""
        stage = self.stage.snapshot()
        mart = self.mart.snapshot()
        return {feed.stage_table: stage for feed in FEEDS} | dict.fromkeys(
            STAR_TABLES, mart
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the eight stage and star schema tables as DataFrames, keyed by name."""
        return {
            table.name: snapshot.read(table)
            for table, snapshot in self.snapshots().items()
        }

    def is_empty(self) -> bool:
        """Return True if neither the stage nor the mart contains a table."""
        return not (self.stage.snapshot().tables() or self.mart.snapshot().tables())

    @contextmanager
    def recreate(self) -> Iterator[tuple[Draft, Draft]]:
        """Yield new stage and mart drafts. The stage is published first and records the expected mart generation."""
        with self.mart.draft(recreate=True) as mart, self.stage.draft(
            recreate=True
        ) as stage:
            stage.notes[self._awaited] = mart.generation
            yield stage, mart

    def loadable_stage(self) -> Snapshot:
        """Return the latest stage snapshot. Raise `IntegrityError` if `recreate` published only the stage."""
        stage = self.stage.snapshot()
        if self.mart.snapshot().generation < stage.notes.get(self._awaited, 0):
            raise IntegrityError(
                "the last full load published its stage but not its mart; run it again"
            )
        return stage

    def control_totals(
        self, since: Mapping[Table, Snapshot] | None = None
    ) -> DataFrame:
        """Return the row count, total quantity and total amount of each table.

        Pass an earlier result of `snapshots` as `since` to include only the rows written after it.
        After a full load, a fact table's quantity and amount totals equal those of its stage table.
        """
        tables = {
            table.name: (
                snapshot.written_since(since[table], table)
                if since
                else snapshot.read(table)
            )
            for table, snapshot in self.snapshots().items()
        }
        measure_dfs = (
            df.selectExpr(
                f"'{name}' AS table_name",
                "true AS is_row",
                f"cast({_find_first_column(df, _QUANTITY_COLUMNS)} AS bigint) AS quantity",
                f"cast({_find_first_column(df, _AMOUNT_COLUMNS)} AS {TOTAL}) AS amount",
            )
            for name, df in tables.items()
        )
        table_names_df = create_literal_df(
            self.spark, ({"table_name": name} for name in tables), "table_name string"
        )
        return (
            union_all([table_names_df, *measure_dfs])
            .groupBy("table_name")
            .agg(
                F.count("is_row").alias("row_count"),
                F.sum("quantity").alias("quantity_total"),
                F.sum("amount").alias("amount_total"),
            )
        )

    def register_views(self) -> None:
        """Register each table's latest published snapshot as a Spark SQL view, such as `mart.f_daily_sales`."""
        for name, layer in self._layers.items():
            register_views(layer.snapshot(), name)


def check_calendar_keys(
    mart: Snapshot, extracts: Collection[str] | None = None
) -> None:
    """Raise `IntegrityError` unless `date_id` is a valid primary key in the calendar and foreign key in the facts.

    `extracts` limits the check to the facts of specific runs, for when the rest have already been validated.
    """
    calendar_df = mart.read(D_CALENDAR)
    violations = {D_CALENDAR.name: primary_key_breaches(calendar_df, "date_id")}
    violations |= {
        fact.name: foreign_key_breaches(
            mart.read(fact, extracts), calendar_df, "date_id"
        )
        for fact in FACTS
    }
    violations_df = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in violations.items()
    )
    if violation := violations_df.orderBy("table_name", "date_id").first():
        reason = (
            "is null or repeated"
            if violation.table_name == D_CALENDAR.name
            else "is not in the calendar"
        )
        raise IntegrityError(
            f"{violation.table_name}: date_id {violation.date_id} {reason} ({violation.row_count} rows)"
        )


def fact_totals_by_day(mart: Snapshot) -> DataFrame:
    """Return the row count and total quantity per fact table and `date_id`."""
    facts = {fact.name: mart.read(fact) for fact in FACTS}
    return union_all(
        df.groupBy(F.lit(name).alias("table_name"), "date_id").agg(
            F.count("*").alias("fact_rows"),
            F.sum(_find_first_column(df, _QUANTITY_COLUMNS)).alias("quantity_total"),
        )
        for name, df in facts.items()
    )


def _find_first_column(df: DataFrame, candidates: tuple[str, ...]) -> str:
    return next((name for name in candidates if name in df.columns), "NULL")
