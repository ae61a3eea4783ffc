"""Tests for JDBC exports, using an embedded in-process database."""

import pytest
from pyspark.errors import PySparkException
from starloom.sources.database import Database
from tests.support.rows import assert_rows


def test_failed_export_preserves_all_existing_tables(spark):
    database = Database.from_settings(spark)
    numbers_df = spark.range(4)
    database.replace({"one": numbers_df, "other": numbers_df})
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        database.replace(
            {
                "one": spark.range(1),
                "other": numbers_df.selectExpr("6 DIV (id - 3) AS id"),
            }
        )
    for table in ("one", "other"):
        assert_rows(database.read(table), zip(range(4)))


def test_repr_does_not_expose_credentials(spark):
    # Dummy password.
    assert "swordfish" not in repr(
        Database(spark, "jdbc:derby:x;password=swordfish", {"password": "swordfish"})
    )
