"""Tests for parsing CSV fields as valid values, nulls or type mismatches. The malformed inputs are synthetic."""

import pytest

from starloom.functions.text_values import NULL_TOKENS, is_mistyped, parse_value
from tests.support.rows import assert_rows, make_df


@pytest.mark.parametrize(
    ("sql_type", "valid", "mistyped"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", " 1", "1\n", "1.0", "1e3", "١", "nan"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "-"]),
        (
            "decimal(14,2)",
            {"1": "1.00", "-0.5": "-0.50"},
            ["1.", ".5", "1.234", "1,5", "1000000000000"],
        ),
        (
            "timestamp_ntz",
            {"2024-02-29": "2024-02-29", "2024-02-05 09:30:00": "2024-02-05 09:30"},
            [
                "2023-02-29",
                "2024-2-5",
                "2024-02-05T09:30:00",
                "2024-02-05 24:00:00",
                "0000-01-01",
            ],
        ),
        ("string", {" NA": " NA", "None": "None"}, []),
    ],
)
def test_parses_values_strictly(spark, sql_type, valid, mistyped):
    texts = [*valid, *mistyped, *NULL_TOKENS]
    parsed_df = make_df(spark, "text string", zip(texts)).withColumn(
        "value", parse_value("text", sql_type)
    )
    result_df = parsed_df.withColumn("mistyped", is_mistyped("text", "value"))
    assert_rows(
        result_df, [(text, valid.get(text), text in mistyped) for text in texts]
    )
