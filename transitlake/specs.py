"""Reference implementations of the queries in DuckDB SQL, used to test the Spark jobs.

Each spec is named after its query, lives in that package's `sql` folder and reads the input tables
as views. Specs favour readability over performance. The library itself never runs them.
"""

from importlib.resources import files

PACKAGES = ("plans", "quality", "schedule", "delays", "streaming")


def collect_sql_specs(*packages: str) -> dict[str, str]:
    """Return self-contained SQL statements by query name for the given packages (default: all)."""
    package_root = files("transitlake")
    shared_sql = package_root.joinpath(
        "functions", "sql", "typed_inputs.sql"
    ).read_text("utf-8")
    return {
        spec.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{spec.read_text('utf-8')})"
        for package in packages or PACKAGES
        for spec in sorted(
            package_root.joinpath(package, "sql").iterdir(), key=lambda file: file.name
        )
    }
