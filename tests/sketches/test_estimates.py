"""Compare estimates with exact results on sample data, edge cases, and inputs that fill the sketches to capacity."""

from bisect import bisect_left, bisect_right

import pytest

from starloom.sketches import queries
from starloom.sketches.bloom import build_filter, probe_filter
from starloom.sketches.distinct_customers import estimate_customers_per_city
from starloom.sketches.heavy_keys import find_heavy_hitters
from tests.support.sql import select


@pytest.fixture(params=["sample", "odd_deliveries"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_customers_by_city(spark, folder):
    exact_sql = """SELECT date_trunc('month', date_time)::date AS month, city_id, count(*), count(DISTINCT customer_id)
               FROM delivered_orders WHERE date_time IS NOT NULL AND city_id IS NOT NULL AND customer_id IS NOT NULL
               GROUP BY GROUPING SETS ((month, city_id), (month))"""
    estimates = {
        row[:3]: row.customers
        for row in queries.approx_customers_by_city(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in select(folder, exact_sql)}, rel=0.03
    )


def test_rolling_active_customers(spark, folder):
    exact_sql = """WITH visits AS (SELECT DISTINCT date_time::date AS day, customer_id FROM delivered_activity
                               WHERE customer_id IS NOT NULL),
               spans AS (SELECT DISTINCT day, unnest([1, 7, 28]) AS span FROM visits)
               SELECT s.day, span, count(DISTINCT customer_id)
               FROM spans s JOIN visits v ON v.day > s.day - span AND v.day <= s.day GROUP BY ALL"""
    rows = queries.approx_rolling_active_customers(spark, folder).collect()
    estimates = {
        (row.day, window_days): row[f"active_{window_days}d"]
        for row in rows
        for window_days in (1, 7, 28)
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in select(folder, exact_sql)}, rel=0.03
    )


def test_payment_quantiles(spark, folder):
    exact_sql = """SELECT date_trunc('month', date_time)::date, city_id, list(payment_amount ORDER BY payment_amount)
               FROM delivered_orders WHERE date_time IS NOT NULL AND payment_amount IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in select(folder, exact_sql)}
    rows = queries.approx_payment_quantiles(spark, folder).collect()
    assert {row[:2]: row.line_count for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            lower_rank = bisect_left(groups[row[:2]], estimate)
            upper_rank = bisect_right(groups[row[:2]], estimate)
            assert lower_rank < upper_rank
            assert lower_rank - 1 <= (quantile + 0.005) * row.line_count
            assert upper_rank + 1 >= (quantile - 0.005) * row.line_count


def test_heavy_hitters(spark, folder):
    exact_sql = """SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)
               FROM (UNPIVOT delivered_orders ON customer_id, item_id, city_id) GROUP BY name, value"""
    estimates = {
        row[:2]: row[2:] for row in queries.approx_heavy_keys(spark, folder).collect()
    }
    for name, value, count, total in select(folder, exact_sql):
        if (name, value) in estimates:
            assert count >= 0.005 * total
            assert estimates.pop((name, value)) == (
                pytest.approx(count, abs=0.005 * total),
                total,
            )
        else:
            assert count < 0.01 * total
    assert not estimates


def test_redelivery_screen(spark, folder):
    exact_sql = """SELECT uniq_id, count(*), uniq_id IN (SELECT uniq_id FROM user_order_log)
               FROM user_order_log_inc WHERE uniq_id IS NOT NULL GROUP BY uniq_id"""
    known = {row[:2]: row[2] for row in select(folder, exact_sql)}
    flagged = {
        row[:2]: row.maybe_known
        for row in queries.approx_redelivery_screen(spark, folder).collect()
    }
    assert flagged.keys() == known.keys()
    assert all(flagged[key] for key in known if known[key])
    false_positive_flags = [flagged[key] for key in known if not known[key]]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_sketch_at_capacity_estimates_distinct_customers_within_tolerance(spark):
    orders_df = spark.range(900_000).selectExpr(
        "DATE '2024-01-01' AS day", "id % 2 AS city_id", "id div 3 AS customer_id"
    )
    assert [
        row.customers for row in estimate_customers_per_city(orders_df).collect()
    ] == pytest.approx([300_000] * 3, rel=0.03)


def test_finds_heavy_hitters_at_threshold_in_million_rows(spark):
    key_expr = "CASE WHEN id < 10000 THEN -1 WHEN id % 99 = 0 THEN -2 WHEN id % 210 = 1 THEN -3 ELSE id END AS key"
    heavy_hitters = find_heavy_hitters(
        spark.range(1_000_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert {
        row.key_value: row.estimated_rows for row in heavy_hitters
    } == pytest.approx({-1: 10_000, -2: 10_000}, abs=2000)


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(400_000).selectExpr(
        "md5(string(id)) AS key", "id % 2 = 0 AS known"
    )
    bloom_filter = build_filter(keys_df.filter("known"), "key", capacity=200_000)
    flagged_counts = dict(
        probe_filter(keys_df, "key", bloom_filter)
        .filter("maybe_known")
        .groupBy("known")
        .count()
        .collect()
    )
    assert flagged_counts[True] == 200_000
    assert flagged_counts[False] < 2000
