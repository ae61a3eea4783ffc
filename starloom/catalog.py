"""Registry of queries by name, used by the CLI and the tests."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from starloom.models import queries as models
from starloom.plans import load_queries, step_queries, table_queries, upkeep_queries
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from starloom.sketches import queries as sketches
from starloom.sources import queries as sources
from starloom.streaming import queries as streaming

_PLANS = (load_queries, step_queries, table_queries, upkeep_queries)
_MODULES = (*_PLANS, sources, quality, reports, streaming, sketches, models)

# Every public function defined in these modules is a query. Each takes a SparkSession and the deliveries directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
