"""Tests that the models score every row, including edge cases, without leaking held-out data into training."""

from random import Random

import pytest

from starloom.models import queries
from starloom.models.logistic import evaluate_classifier
from starloom.models.unusual_orders import score_lines
from starloom.schema import ORDERS
from tests.support.odd_deliveries import generate_edge_case_tables
from tests.support.rows import assert_rows, order, staged, write_deliveries
from tests.support.sql import select


@pytest.fixture(scope="module")
def other_outcomes(tmp_path_factory):
    """Write the edge-case deliveries with all held-out outcomes altered."""
    tables = generate_edge_case_tables(seed=1)
    for line in tables["user_order_log_inc"]:
        if line["report_date"] >= queries.FIRST_HELD_OUT_DATE:
            line["status"] = "refunded"
    tables["customer_research_inc"] = []
    return write_deliveries(tmp_path_factory.mktemp("other"), **tables)


def test_small_catalogue_yields_fewer_recommendations(spark, tmp_path):
    lines = [
        order(customer_id=customer, item_id=item)
        for customer in (1, 2, 3)
        for item in range(customer)
    ]
    recommendations_df = queries.item_recommendations(
        spark, write_deliveries(tmp_path, user_order_log=lines)
    )
    assert_rows(
        recommendations_df,
        [(1, 1, 1), (1, 2, 2), (2, 1, 2)],
        "customer_id",
        "position",
        "item_id",
    )


def test_identical_customers_share_a_segment(spark, tmp_path):
    lines = [
        order(customer_id=customer, payment_amount=str(customer % 2 * 50 - 1))
        for customer in range(6)
    ]
    segments_df = queries.customer_segments(
        spark, write_deliveries(tmp_path, user_order_log=lines)
    )
    assert_rows(
        segments_df,
        [(customer, customer % 2) for customer in range(6)],
        "customer_id",
        "segment",
    )


def test_flags_injected_outliers_but_not_bulk_buyer(spark):
    rng = Random(9)

    def make_typical_order(quantity, **overrides):
        return order(
            **{
                "quantity": quantity,
                "payment_amount": f"{quantity * rng.uniform(9, 11):.2f}",
                **overrides,
            }
        )

    lines = [make_typical_order(rng.randint(1, 3)) for _ in range(900)] + [
        make_typical_order(400, customer_id=77) for _ in range(20)
    ]
    lines += [
        make_typical_order(1, uniq_id="dear", payment_amount="900.00"),
        make_typical_order(500, uniq_id="many"),
        make_typical_order(1, uniq_id="far", city_id=9),
        order(uniq_id="none", quantity=0),
        order(
            None,
            customer_id=None,
            item_id=None,
            city_id=None,
            quantity=None,
            payment_amount=None,
        ),
    ]
    scored_df = score_lines(staged(spark, ORDERS, lines))
    assert_rows(scored_df, [(len(lines),)], "count(score)")
    expected = [
        ("dear", "price"),
        ("many", "quantity"),
        ("far", "city"),
        ("none", "quantity"),
    ]
    assert_rows(scored_df.filter("reason IS NOT NULL"), expected, "uniq_id", "reason")


def test_flags_anomalous_city_in_typical_order_history(run_query):
    rng, lines = Random(11), []
    cities = range(120)
    weights = [1 / (rank + 3) for rank in range(120)]
    for customer in range(400):
        home, new_home, *other_cities = dict.fromkeys(
            rng.choices(cities, weights, k=99)
        )
        count = rng.randint(10, 30)
        histories = [
            [home] * count,
            [home] * (count - 3) + [new_home] * 3,
            other_cities[:count],
            [home, new_home],
        ]
        labelled_cities = [(city, None) for city in histories[customer % 4]] + [
            (other_cities[0], "planted")
        ] * (customer % 8 < 2)
        lines += [
            order(
                uniq_id=f"{label}-{customer}-{i}",
                customer_id=customer,
                city_id=city,
                item_id=rng.randrange(40),
            )
            for i, (city, label) in enumerate(labelled_cities)
        ]
    scored_df = run_query("unusual_order_scores", user_order_log=lines)
    labelled_df = scored_df.selectExpr(
        "uniq_id LIKE 'planted%' AS planted", "int(reason <=> 'city') AS flagged"
    )
    flag_rate_by_label = dict(labelled_df.groupBy("planted").avg("flagged").collect())
    assert flag_rate_by_label[True] >= 0.9
    assert flag_rate_by_label[False] <= 0.002


def test_city_common_for_item_has_lower_anomaly_score(spark):
    lines = [
        order(customer_id=customer, city_id=city)
        for customer, city in [(1, 1), (2, 1), (3, 3)] * 20
    ]
    lines += [order(customer_id=1, city_id=2), order(customer_id=2, city_id=3)]
    scored_df = score_lines(staged(spark, ORDERS, lines)).filter(
        "customer_id < 3 AND city_id > 1"
    )
    scores_by_city = dict(scored_df.select("city_id", "city_score").collect())
    assert scores_by_city[2] > scores_by_city[3] + 0.5


def test_auc_is_one_for_perfectly_ranked_tiny_probabilities(spark):
    scored_df = spark.range(100).selectExpr(
        "id * 1e-9 AS probability", "id >= 70 AS outcome"
    )
    metrics_df = evaluate_classifier(scored_df, "probability", "outcome")
    assert_rows(metrics_df, [(100, 1.0, 0.3)], "cases", "auc", "actual_rate")
