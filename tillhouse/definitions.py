"""Reference SQL for validating query results against another engine.

Each statement is stored in the ``sql`` directory next to its query, runs on DuckDB against the
raw tables, and favours obvious correctness over performance.
"""

from importlib.resources import files

# CTEs available to every statement, in dependency order.
_SHARED_CTES = (("operators", "sales"), ("reports", "labelled_sales"))


def load_sql_definition(package: str, name: str) -> str:
    """Load the reference SQL for a query in a subpackage, including the shared CTEs."""
    return with_shared_ctes(_read_sql_file(package, name))


def with_shared_ctes(statement: str) -> str:
    """Prepend the ``sales`` and ``labelled_sales`` CTEs to a statement."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_file(package, name)})"
        for package, name in _SHARED_CTES
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _read_sql_file(package: str, name: str) -> str:
    return (files("tillhouse") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
