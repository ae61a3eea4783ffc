"""Tests for cleaning extracts and validating the schema of delivered tables."""

import pytest

from starloom.errors import DeliveryError
from starloom.schema import ORDERS
from starloom.sources.extracts import Deliveries, clean_extracts
from tests.support.rows import assert_rows, delivered, order


def test_key_uniqueness_is_scoped_per_extract(spark):
    lines = [
        order(uniq_id="a", report_date=day)
        for day in (None, "2024-02-05", "2024-02-06", "2024-02-06")
    ]
    assert_rows(
        clean_extracts(delivered(spark, ORDERS, lines), ORDERS),
        [(None,), ("2024-02-05",)],
        "report_date",
    )


def test_extract_without_key_keeps_duplicates_and_missing_status_defaults_to_shipped(
    spark,
):
    orders_df = delivered(spark, ORDERS, [order(status=None)] * 2).drop("uniq_id")
    assert_rows(clean_extracts(orders_df, ORDERS), [(None,)] * 2, "status")
    assert_rows(
        clean_extracts(orders_df.drop("status"), ORDERS), [("shipped",)] * 2, "status"
    )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ([], "has no table"),
        (["id"], "lacks the column uniq_id"),
        (["'a' AS uniq_id", "1 AS note"], "unknown column"),
    ],
)
def test_rejects_missing_table_or_invalid_schema(spark, tmp_path, columns, message):
    if columns:
        spark.range(1).selectExpr(*columns).write.parquet(
            str(tmp_path / f"{ORDERS.name}.parquet")
        )
    with pytest.raises(DeliveryError, match=message):
        Deliveries(spark, str(tmp_path)).check_columns(ORDERS.name)
