"""DuckDB reference queries, used by the tests to verify results that can be expressed in SQL."""

from importlib.resources import files


def statement(name: str) -> str:
    """Load the statement in `sql/<name>.sql`, which queries the `documents` table."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
