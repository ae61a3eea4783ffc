"""Column expressions for monetary amounts, refunds and unit prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two recognized order statuses. Matching is exact and case-sensitive, so 'Refunded' matches neither.
SHIPPED = "shipped"
REFUNDED = "refunded"

AMOUNT = "decimal(14,2)"
TOTAL = "decimal(38,2)"

# Output schema of `unit_price_sums`.
UNIT_PRICE_SUMS = {
    "priced_lines": "bigint",
    "price_cents": "bigint",
    "price_half_cents": "decimal(38,27)",
}

_CENTS = "bigint(payment_amount * 100)"

# Per-line error bound when summing repeating decimals, such as 1/3 + 2/3, rounded to 27 decimal places.
_ERROR_PER_LINE = "1e-26D"


def is_refund() -> Column:
    """Return whether an order line is a refund; false if its status is null."""
    return F.expr(f"status <=> '{REFUNDED}'")


def is_purchase() -> Column:
    """Return whether an order line is not a refund."""
    return ~is_refund()


def net_amount() -> Column:
    """Return an order line's payment amount, negated for refunds."""
    return F.expr(f"if(status = '{REFUNDED}', -payment_amount, payment_amount)")


def has_zero_divisor() -> Column:
    """Return whether computing an order line's unit price would divide by zero."""
    return F.expr("quantity = 0 AND payment_amount IS NOT NULL")


def unit_price_sums() -> list[Column]:
    """Return the additive partial aggregates over order lines that `mean_price` needs.

    Each unit price is split into whole cents and a remainder in half cents, so slow decimal division only runs
    for non-zero remainders. Lines with zero quantity have no unit price.
    """
    divisor = "nullif(quantity, 0)"
    return [
        F.expr(
            "count_if(quantity != 0 AND payment_amount IS NOT NULL) AS priced_lines"
        ),
        F.expr(f"sum({_CENTS} div {divisor}) AS price_cents"),
        F.expr(
            f"sum(cast(nullif({_CENTS} % {divisor}, 0) * 2 AS decimal(26,16)) / {divisor}) AS price_half_cents"
        ),
    ]


def mean_price() -> Column:
    """Compute the unweighted mean unit price from `unit_price_sums`, rounded to the cent, half away from zero.

    Rounding depends only on the number of whole half cents in the total, so the remaining steps use integer arithmetic.
    """
    rounded_remainder = "round(price_half_cents)"
    half_cents = f"(2 * price_cents + coalesce(bigint({rounded_remainder}), 0))"
    was_rounded_up = f"(double({rounded_remainder} - price_half_cents) * sign({half_cents}) > priced_lines * {_ERROR_PER_LINE})"
    abs_mean_cents = f"(abs({half_cents}) - if({was_rounded_up}, 1, 0) + priced_lines) div nullif(2 * priced_lines, 0)"
    return from_cents(f"if({half_cents} < 0, -1, 1) * ({abs_mean_cents})")


def unit_price_cents() -> Column:
    """Return a line's unit price in whole cents, rounded half up. Assumes a positive payment and quantity."""
    return F.expr(f"(2 * {_CENTS} + quantity) div (2L * quantity)")


def from_cents(cents_expr: str) -> Column:
    """Convert a SQL expression in whole cents to a decimal amount."""
    return F.expr(f"cast(({cents_expr}) * 0.01 AS {AMOUNT})")


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def total_amount(amounts: Column | str) -> Column:
    """Sum amounts and cast to a decimal wide enough for any table, returning 0 if there are none."""
    return sum_or_zero(amounts).cast(TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
