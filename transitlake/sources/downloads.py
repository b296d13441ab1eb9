"""Read a folder of raw downloads as the catalog and landed file tables.

    gtfs.json, delay.json                    the portal's API response for each dataset
    gtfs/resource_id=<id>/routes.txt         the extracted members of a schedule archive
    gtfs/resource_id=<id>/stop_times.7.txt   a member may have several parts, each with a header
    delay/resource_id=<id>/<any name>        the CSV files or workbooks of a delay log

The folder is partitioned by resource, so partition pruning skips the files of unselected
resources. A downloader with a custom layout can instead write `downloads.jsonl`, listing the
`dataset`, `resource_id` and relative `path` of each file.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
)

from transitlake.operators.joins import join_smaller
from transitlake.sources.catalog import DELAY, FEED
from transitlake.sources.tables import FILE_TABLES
from transitlake.storage.folders import Folder

INDEX = "downloads.jsonl"

_LISTING_SCHEMA = """
    result struct<resources array<
        struct<id string, name string, format string, url string, last_modified string>
    >>
"""
_INDEX_SCHEMA = "dataset string, resource_id string, path string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_downloads(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `catalog_resources`, or `feed_files` or `delay_files` for `pieces.split_large_files`."""
    for dataset, name in FILE_TABLES.items():
        if table == name:
            return _files(spark, Folder.at(spark, folder), dataset)
    return _read_listing(spark, folder, FEED).union(_read_listing(spark, folder, DELAY))


def binary_files(spark: SparkSession, root: Folder, *folders: str) -> DataFrame:
    """Read each file's `path` (relative to `root`), `name`, `uri`, `length` and `content`."""
    return _with_path_columns(
        spark.read.load([*folders], "binaryFile", _BINARY_FILE_SCHEMA), root
    )


def _with_path_columns(files: DataFrame, root: Folder) -> DataFrame:
    relative_path = substr("path", lit(len(f"{root.uri}/") + 1))
    # Take the name from `_metadata` so that filtering on it lets Spark skip the other files.
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    with_paths_df = files.withColumns(
        {"uri": col("path"), "path": relative_path, "name": name}
    )
    return with_paths_df.drop("modificationTime")


def _files(spark: SparkSession, root: Folder, dataset: str) -> DataFrame:
    if root.has(INDEX):
        files = _indexed_files(spark, root, dataset)
    else:
        schema = f"{_BINARY_FILE_SCHEMA}, resource_id string"
        files = _with_path_columns(
            spark.read.load(root.child(dataset).uri, "binaryFile", schema), root
        )
    member_name = regexp_replace("name", r"\.\d+\.txt\z", ".txt").alias("file_name")
    member_cols = [member_name] if dataset == FEED else []
    return files.select("path", "resource_id", *member_cols, "content", "uri", "length")


def _indexed_files(spark: SparkSession, root: Folder, dataset: str) -> DataFrame:
    index_df = spark.read.json(root.child(INDEX).uri, _INDEX_SCHEMA, mode="FAILFAST")
    entries_df = index_df.filter(col("dataset") == dataset).distinct()
    parents = (
        entries_df.select(regexp_replace("path", r"/?[^/]*\z", "")).distinct().collect()
    )
    folders = (
        root.child(parent).uri for (parent,) in parents if root.has(parent or ".")
    )
    files = binary_files(spark, root, *folders)
    # Spark skips empty and hidden files. Mark them as oversized so a task opens them or fails.
    missing_df = entries_df.join(files, "path", "left_anti").withColumns(
        {
            "name": substring_index("path", "/", -1),
            "uri": concat(lit(f"{root.uri}/"), "path"),
            "length": lit(sys.maxsize),
        }
    )
    return join_smaller(files, entries_df, "path").unionByName(
        missing_df, allowMissingColumns=True
    )


def _read_listing(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    response_df = spark.read.json(
        f"{folder}/{dataset}.json", _LISTING_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    return response_df.select(
        posexplode("result.resources").alias("pos", "entry")
    ).select(
        col("entry.id").alias("resource_id"),
        lit(dataset).alias("dataset"),
        "pos",
        "entry.name",
        "entry.format",
        "entry.url",
        "entry.last_modified",
    )
