"""Test that every query with an exact result matches its SQL specification."""

import pytest

from starloom.catalog import QUERIES
from starloom.specification import get_specification
from tests.support.sql import assert_matches_sql

QUERIES_WITH_SPECS = [
    name for name, query in QUERIES.items() if get_specification(query)
]


@pytest.mark.parametrize(
    "deliveries", ["small_sample", "odd_deliveries", "empty_deliveries"]
)
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_specification(spark, request, name, deliveries):
    deliveries_dir = request.getfixturevalue(deliveries)
    assert_matches_sql(
        QUERIES[name](spark, deliveries_dir),
        deliveries_dir,
        get_specification(QUERIES[name]),
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SPECS)))
def test_approximate_and_model_queries_return_no_rows_for_empty_input(
    spark, empty_deliveries, name
):
    assert QUERIES[name](spark, empty_deliveries).collect() == []
