"""Helpers for inspecting Spark physical plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

# Disable automatic broadcast joins so small test tables use the same join strategy as large ones.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan as text without executing the query."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final plan after adaptive query execution (AQE)."""
    df.collect()
    return explain_plan(df, "simple")
