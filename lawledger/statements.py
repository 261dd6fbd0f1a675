"""Reference SQL for selected queries, used to cross-check their results against DuckDB on small datasets."""

from collections.abc import Callable
from importlib.resources import files


def read_duckdb_statement(query: Callable) -> str | None:
    """Read sql/NAME.sql next to the query's module, or return None if absent. The SQL references tables by name."""
    sql_file = files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
