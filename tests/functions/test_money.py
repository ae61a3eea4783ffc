"""Tests for unit prices, checked against exact rational arithmetic, and for refund signs."""

import math
from decimal import Decimal
from fractions import Fraction
from random import Random

from starloom.functions.money import (
    mean_price,
    net_amount,
    unit_price_cents,
    unit_price_sums,
)
from tests.support.rows import assert_rows, make_df

ORDER_LINE_SCHEMA = "key int, payment_amount decimal(14,2), quantity int"


def compute_mean_prices(spark, groups):
    lines_df = make_df(
        spark,
        ORDER_LINE_SCHEMA,
        [(key, *line) for key, group in enumerate(groups) for line in group],
    )
    return lines_df.groupBy("key").agg(*unit_price_sums()).select("key", mean_price())


def exact_mean_price(group):
    cents = sum(Fraction(amount) * 100 / quantity for amount, quantity in group) / len(
        group
    )
    rounded = math.floor(abs(cents) + Fraction(1, 2))
    return str(Decimal(rounded if cents > 0 else -rounded).scaleb(-2))


def test_mean_price_rounds_half_away_from_zero_with_repeating_decimals(spark):
    cases = [
        ([("0.25", 2)], "0.13"),
        ([("-0.25", 2)], "-0.13"),
        ([("0.25", -2)], "-0.13"),
        ([("0.01", 3), ("0.02", 3)], "0.01"),
        ([("0.01", 3), ("0.01", 3), ("0.05", 6)], "0.01"),
        ([("-0.01", 3), ("-0.02", 3)], "-0.01"),
        ([("10737418.23", 2**31 - 1)], "0.00"),
        ([("999999999999.99", 2)], "500000000000.00"),
        ([("999.99", 100_000), ("0.01", 100_001)], "0.00"),
        ([("-21474836.45", 2**31 - 2), ("-0.01", 2**31 - 1)], "0.00"),
        ([("21474836.46", 2**31 - 1), ("0.01", 2**31 - 2)], "0.01"),
        ([("0.02", 3)] * 3000 + [("0.00", 1)] * 1000, "0.01"),
    ]
    assert_rows(
        compute_mean_prices(spark, [group for group, _ in cases]),
        enumerate(price for _, price in cases),
    )


def test_mean_price_excludes_lines_without_unit_price(spark):
    unpriced_lines = [("5.00", 0), (None, 2), ("5.00", None)]
    assert_rows(
        compute_mean_prices(spark, [unpriced_lines, [*unpriced_lines, ("6.00", 3)]]),
        [(0, None), (1, "2.00")],
    )


def test_mean_price_matches_exact_arithmetic_across_magnitudes(spark):
    rng = Random(1)

    def generate_line():
        limit = 10 ** rng.choice([1, 3, 8, 14]) - 1
        return Decimal(rng.randint(-limit, limit)).scaleb(-2), rng.choice(
            [1, 2, 3, 4, 6, 7, 12, -3, 2**31 - 1]
        )

    groups = [
        [generate_line() for _ in range(rng.choice([1, 2, 2, 3, 4, 30]))]
        for _ in range(5000)
    ]
    assert_rows(
        compute_mean_prices(spark, groups), enumerate(map(exact_mean_price, groups))
    )


def test_unit_price_rounds_half_up(spark):
    lines_df = make_df(
        spark,
        ORDER_LINE_SCHEMA,
        [(0, "0.25", 2), (1, "0.10", 3), (2, "1.00", 2**31 - 1)],
    )
    assert_rows(lines_df.select("key", unit_price_cents()), [(0, 13), (1, 3), (2, 0)])


def test_net_amount_negates_payment_only_for_exact_refunded_status(spark):
    statuses = ["refunded", "Refunded", "refunded ", None]
    lines_df = make_df(
        spark,
        "status string, payment_amount decimal(14,2)",
        [(status, "2.00") for status in statuses],
    )
    assert_rows(
        lines_df.select("status", net_amount()),
        zip(statuses, ["-2.00", "2.00", "2.00", "2.00"], strict=True),
    )
