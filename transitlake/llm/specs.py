"""DuckDB reference implementations for testing the corpus queries that can be expressed in SQL."""

from importlib.resources import files


def sql_spec(query_name: str) -> str:
    """Load the reference SQL for a function in `queries`. It reads the input tables as views."""
    return (
        files("transitlake.llm").joinpath("sql", f"{query_name}.sql").read_text("utf-8")
    )
