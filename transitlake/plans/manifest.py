"""Ingest stage: write and read the manifest that pins the input files for the loaders."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, expr, lit, struct, xxhash64

from transitlake.concurrency import run_concurrently
from transitlake.errors import MissingStage, RejectedInput
from transitlake.sources.catalog import RESOURCE_COLUMNS, Resource
from transitlake.sources.delivery import Delivery
from transitlake.sources.landing import Landing
from transitlake.sources.pieces import file_checksum, filter_first_pieces
from transitlake.storage.warehouse import TableChange, Warehouse
from transitlake.tuning import BROADCAST_FILES

MANIFEST = "landing.manifest"

_FILE_KEY = ["resource_id", "path"]
_LISTED_FILTER = "FILTER (WHERE resource IS NOT NULL)"


def write_manifest(warehouse: Warehouse, *deliveries: Delivery) -> None:
    """Overwrite the manifest with one JSON line per delivered file, including its SHA-256."""
    futures = run_concurrently(warehouse.spark, _manifest_entries, deliveries)
    entries = reduce(DataFrame.unionByName, (future.result() for future in futures))
    warehouse.publish([TableChange(MANIFEST, entries, file_format="json")])


def _manifest_entries(delivery: Delivery) -> DataFrame:
    archive_members = [
        name for names in delivery.require_files().members.values() for name in names
    ]
    return filter_first_pieces(delivery.files).select(
        *RESOURCE_COLUMNS,
        file_checksum(delivery.files).alias("checksum"),
        "path",
        lit(archive_members or None).cast("array<string>").alias("gtfs_files"),
    )


def read_manifest(warehouse: Warehouse) -> DataFrame:
    if not warehouse.has_table(MANIFEST):
        raise MissingStage("there is no manifest; run the ingest stage first")
    return warehouse.table(MANIFEST)


def listed_files(
    warehouse: Warehouse, landing: Landing, *datasets: str
) -> list[Delivery]:
    """Return one delivery per dataset, containing exactly the files recorded in the manifest.

    Files that landed after the manifest was written are ignored until the next ingest. A missing
    file raises immediately, and a checksum mismatch fails the job that reads the file's content.
    """
    entries = read_manifest(warehouse)
    summary_rows = _summarise(entries, landing, datasets).collect()

    def build_delivery(dataset: str) -> Delivery:
        summary_by_id = {
            row.resource_id: row for row in summary_rows if row.dataset == dataset
        }
        listed_df = entries.filter(col("dataset") == dataset)
        delivery = landing.delivery(
            dataset, [Resource(*row.resource) for row in summary_by_id.values()]
        )
        landed_df = delivery.landed
        if any(row.paths_differ for row in summary_by_id.values()):
            if missing_file := listed_df.join(
                landing.paths(dataset), _FILE_KEY, "left_anti"
            ).first():
                raise RejectedInput(
                    f"the manifest lists files that are gone, such as {missing_file.path}"
                )
            landed_df = landed_df.join(listed_df, _FILE_KEY, "left_semi")
        return replace(
            delivery,
            landed=_with_checksum_validation(
                landed_df, listed_df, sum(row.files for row in summary_by_id.values())
            ),
            known_members={
                resource_id: row.members or []
                for resource_id, row in summary_by_id.items()
            },
            fingerprints={
                resource_id: row.fingerprint
                for resource_id, row in summary_by_id.items()
            },
        )

    return list(map(build_delivery, datasets))


def _summarise(
    entries: DataFrame, landing: Landing, datasets: tuple[str, ...]
) -> DataFrame:
    """Return one row per manifest resource, comparing listed and landed paths by XOR of their hashes."""
    listed_df = entries.filter(col("dataset").isin(*datasets)).select(
        "dataset",
        *_FILE_KEY,
        "checksum",
        "gtfs_files",
        struct(*RESOURCE_COLUMNS).alias("resource"),
    )
    landed_dfs = (
        landing.paths(dataset).selectExpr(
            f"'{dataset}'", *_FILE_KEY, "NULL", "NULL", "NULL"
        )
        for dataset in datasets
    )
    hash_exprs = (
        f"hex(bit_xor(xxhash64({seed}, resource, path, checksum)) {_LISTED_FILTER})"
        for seed in (0, 1)
    )
    return (
        reduce(DataFrame.union, landed_dfs, listed_df)
        .groupBy("dataset", "resource_id")
        .agg(
            expr("max(resource) AS resource"),
            expr("max(gtfs_files) AS members"),
            expr("count(resource) AS files"),
            expr("bit_xor(xxhash64(path)) <> 0 AS paths_differ"),
            concat_ws("-", *map(expr, hash_exprs)).alias("fingerprint"),
        )
        .filter("files > 0")
    )


def _with_checksum_validation(
    landed_df: DataFrame, listed_df: DataFrame, file_count: int
) -> DataFrame:
    """Make reading a file's `content` fail unless its path and checksum match the manifest."""

    def hash_file_key(checksum: Column | str) -> Column:
        return xxhash64("path", checksum)

    expected_hashes = listed_df.select(hash_file_key("checksum").alias("seal"))
    if file_count <= BROADCAST_FILES.of(landed_df):
        expected_hashes = broadcast(expected_hashes)
    error_expr = "raise_error(path || ' has changed since it was ingested')"
    return (
        landed_df.join(
            expected_hashes,
            hash_file_key(file_checksum(landed_df)) == col("seal"),
            "left",
        )
        .withColumn("content", expr(f"if(seal IS NULL, {error_expr}, content)"))
        .drop("seal")
    )
