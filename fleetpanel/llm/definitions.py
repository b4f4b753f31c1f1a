"""Reference SQL for the queries that can be expressed in SQL. Runs in DuckDB on the same tables."""

from importlib.resources import files


def get_query_sql(query_name: str) -> str:
    """Return the reference SQL for the named function in `queries`."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
