"""Reference SQL, in DuckDB's dialect, that defines the expected result of a query.

Each package keeps these statements in its `sql` directory, named after its queries. They are
written for clarity rather than scale, and the tests compare the Spark queries against them.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

# CTEs available to every statement in addition to the input tables, in dependency order.
_SHARED_CTES = (
    "staged",
    "facts",
    "newest",
    "located",
    "hosts",
    "weather_days",
    "scrape_weather",
    "downloaded_weather",
)


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(f"lodgewind.{package}") / "sql" / f"{name}.sql"


def _read_sql(package: str, name: str) -> str:
    return _get_sql_file(package, name).read_text(encoding="utf-8")


def has_statement(package: str, query_name: str) -> bool:
    """Check whether a query has reference SQL. Estimates, models and gzip readers have none."""
    return _get_sql_file(package, query_name).is_file()


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs to a statement so that it can run against the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql('warehouse', name)})" for name in _SHARED_CTES
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def statement(package: str, query_name: str) -> str:
    """Return a query's reference SQL, including the shared CTEs."""
    return prepend_shared_ctes(_read_sql(package, query_name))
