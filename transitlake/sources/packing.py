"""Compact a folder of downloads into Parquet tables.

Millions of small files are compacted into a few large ones, and large CSV files are split (see
`pieces`). The tables are partitioned, so a load reads only what it needs. Loading them produces
the same rows, paths and checksums as loading the folder directly.
"""

from pyspark.sql import SparkSession

from transitlake.errors import rejecting_bad_input
from transitlake.sources.downloads import read_downloads
from transitlake.sources.pieces import split_large_files
from transitlake.sources.tables import FILE_TABLES, table_path

# These rows are large and a reader may decompress a whole row group at once, so keep groups small.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def pack(
    spark: SparkSession, downloads: str, target: str, max_bytes: int | None = None
) -> None:
    """Write the three tables that `Landing.from_tables` reads. They must not exist yet.

    The catalog is written last, so incomplete output can't be loaded.
    """
    for table in FILE_TABLES.values():
        files = split_large_files(read_downloads(spark, downloads, table), max_bytes)
        partition_cols = files.drop("path", "content", "piece").columns
        writer = files.write.options(**_LARGE_ROW_PARQUET_OPTIONS).partitionBy(
            partition_cols
        )
        with rejecting_bad_input():
            writer.parquet(table_path(target, table))
    catalog_df = read_downloads(spark, downloads, "catalog_resources")
    catalog_df.write.parquet(table_path(target, "catalog_resources"))
