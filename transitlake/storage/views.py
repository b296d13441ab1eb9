"""Expose published tables as views in the Spark catalog for SQL access."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

from transitlake.storage.warehouse import Warehouse

_COMMENT = "published by transitlake"


def register_views(warehouse: Warehouse, layers: Iterable[str]) -> None:
    """Register one database per layer and one view per table, e.g. `gold.avg_delay`.

    Views are pinned to the currently published version, so re-register after each run. This also
    removes the views of dropped tables. With a shared metastore, other SQL clients see them too.
    """
    spark = warehouse.spark
    for layer in layers:
        location = warehouse.root.child(f"_catalog/{layer}").uri
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION :home", {"home": location}
        )
        tables = warehouse.table_names(layer)
        for catalog_table in spark.catalog.listTables(layer):
            if (
                catalog_table.description == _COMMENT
                and catalog_table.name not in tables
            ):
                spark.sql(f"DROP VIEW {layer}.{catalog_table.name}")
        for table in tables:
            query = _build_select_sql(warehouse, f"{layer}.{table}")
            spark.sql(
                f"CREATE OR REPLACE VIEW {layer}.{table} COMMENT '{_COMMENT}' AS {query}"
            )


def _build_select_sql(warehouse: Warehouse, name: str) -> str:
    table = warehouse.describe(name)
    if not table.folders:
        return f"SELECT inline(CAST(array() AS array<struct<{table.schema}>>))"
    columns = ", ".join(map(_quote_identifier, StructType.fromDDL(table.schema).names))
    return " UNION ALL ".join(
        f"SELECT {columns} FROM {table.file_format}.{_quote_identifier(warehouse.root.resolve(path))}"
        for path in table.folders
    )


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
