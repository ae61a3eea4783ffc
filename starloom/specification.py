"""Reference SQL that specifies each query's expected result, in DuckDB's dialect.

The statements favor clarity over scalability, and the tests compare the Spark jobs against them. A query's
statement is in `sql/<function name>.sql` in the query's own package. It references the source tables by
name and may use the shared definitions in this package's `sql` folder.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_specification(query: Callable) -> str | None:
    """Return self-contained reference SQL for a query entry point, or None for approximate and model-based results."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_definitions(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_definitions(statement: str) -> str:
    """Prepend CTEs for the shared definitions that a statement depends on, directly or transitively."""
    shared_ctes = {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in (files(__package__) / "sql").iterdir()
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(statement)
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)"
        if required_ctes
        else statement
    )
