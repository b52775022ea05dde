"""Brute-force DuckDB reference SQL for some corpus queries, for tests on small tables with unique ids."""

from pathlib import Path


def get_sql_statement(query_name: str) -> str:
    """Load the SQL for the named query. The statement references its input tables by their original names."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text("utf-8")
