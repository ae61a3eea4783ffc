"""Entry points that run the dimension step or the fact step standalone against a persisted staging layer.

Deliveries are read only to bootstrap any state missing from the warehouse at `target`. Each function
returns the rows written by its step.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.plans.daily_load import DailyLoad
from starloom.plans.full_load import load_calendar, load_customers, load_items
from starloom.plans.matching import MatchingMode
from starloom.plans.staging import (
    get_logged_days,
    stage_deliveries,
    get_staged_dates,
    read_staged_extracts,
)
from starloom.plans.warehouse import Warehouse
from starloom.schema import (
    D_CALENDAR,
    DIMENSIONS,
    FACTS,
    FULL_EXTRACT,
    ORDERS,
    extract_labels,
)
from starloom.session import run_concurrently
from starloom.sources.extracts import Deliveries


def dimension_step_from_stage(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stage: str = "stage",
    mart: str = "mart",
    runs: int = 2,
) -> DataFrame:
    """Update the dimensions from all staged data with exact matching, and return the rows inserted by each run.

    A second run shows the duplicates that every nightly run would insert: days with non-midnight timestamps.
    """
    warehouse = Warehouse(spark, target, stage, mart)
    stage_deliveries(warehouse.stage, Deliveries(spark, data_dir))
    with warehouse.mart.draft() as draft:
        if not any(map(draft.has, DIMENSIONS)):
            stage_snapshot = warehouse.stage.snapshot()
            order_lines_df = read_staged_extracts(
                stage_snapshot, ORDERS, [FULL_EXTRACT]
            )
            loader_inputs = {
                load_calendar: get_logged_days(stage_snapshot, date.min),
                load_customers: order_lines_df,
                load_items: order_lines_df,
            }
            run_concurrently(
                spark,
                *(
                    partial(loader, draft, source)
                    for loader, source in loader_inputs.items()
                )
            )

    inserted_dfs = []
    for run in range(1, runs + 1):
        before = warehouse.mart.snapshot()
        DailyLoad(warehouse).admit_stage()
        after = warehouse.mart.snapshot()
        inserted_dfs += [
            after.written_since(before, table).withColumns(
                {"run": F.lit(run), "table_name": F.lit(table.name)}
            )
            for table in DIMENSIONS
        ]
    key_column = F.coalesce("date_id", "customer_id", "item_id").alias("key_value")
    attribute_columns = ("fact_date", "first_name", "last_name", "city_id", "item_name")
    return union_all(inserted_dfs).select(
        "run", "table_name", key_column, *attribute_columns
    )


def fact_step_from_stage(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stage: str = "stage",
    mart: str = "mart",
    report_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Load and return the facts for `report_dates` (all staged dates by default), including late-arriving rows."""
    warehouse = Warehouse(spark, target, stage, mart)
    stage_deliveries(warehouse.stage, Deliveries(spark, data_dir))
    stage_snapshot = warehouse.stage.snapshot()
    with warehouse.mart.draft() as draft:
        if not draft.has(D_CALENDAR):
            load_calendar(draft, get_logged_days(stage_snapshot), MatchingMode.MIDNIGHT)

    report_dates = (
        get_staged_dates(stage_snapshot) if report_dates is None else report_dates
    )
    DailyLoad(warehouse, late_rows=True).book_facts(report_dates)
    mart_snapshot = warehouse.mart.snapshot()
    labels = extract_labels(report_dates)
    facts_df = union_all(
        mart_snapshot.read(fact, labels).withColumn("table_name", F.lit(fact.name))
        for fact in FACTS
    )
    key_columns = (
        "table_name",
        "date_id",
        "action_id",
        "item_id",
        "customer_id",
        "status",
    )
    return facts_df.select(
        *key_columns, "click_number", "price", "quantity", "payment_amount"
    )
