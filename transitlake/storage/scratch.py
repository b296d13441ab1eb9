"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage and lets it survive executor loss. It also gives Spark
accurate size statistics, so the result is broadcast only when it is under the broadcast threshold.
"""

import tempfile
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from transitlake.errors import UsageError, rejecting_bad_input
from transitlake.storage.folders import Folder, FreshFolder


@dataclass(frozen=True)
class SavedResult:
    """A materialized result and the metrics observed during its write, always including `count`."""

    rows: DataFrame
    metrics: dict[str, Any]
    folder: FreshFolder

    def discard(self) -> None:
        """Delete the underlying files. `rows` can't be read afterwards."""
        self.folder.discard()


def create_scratch_folder(spark: SparkSession, prefix: str) -> FreshFolder:
    """A new folder under `spark.checkpoint.dir`, which only a local session may leave unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise UsageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Path(_local_root().name).as_uri()
    return Folder.at(spark, root).fresh(prefix)


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="transitlake-", ignore_cleanup_errors=True
    )


def save(rows: DataFrame, **metrics: Column) -> SavedResult:
    """Write `rows` to scratch space, computing the given metrics in the same pass."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    observed_metrics = write_with_metrics(rows, folder, metrics)
    return SavedResult(
        spark.read.schema(rows.schema).parquet(folder.uri), observed_metrics, folder
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space so downstream steps can reuse them without recomputation."""
    return save(rows).rows


def read_saved_results(results: Sequence[SavedResult]) -> DataFrame:
    """Read saved results that share a schema in a single scan."""
    first_df = results[0].rows
    folders = (result.folder.uri for result in results)
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*folders)


def write_with_metrics(
    rows: DataFrame,
    folder: FreshFolder,
    metrics: dict[str, Column],
    file_format: str = "parquet",
    partition_by: str | None = None,
    **options: str | bool,
) -> dict[str, Any]:
    """Write `rows` to a new folder and return the row `count` and `metrics`; clean up on failure."""
    observation = Observation()
    aggregates = [
        expr.alias(name) for name, expr in {"count": count("*"), **metrics}.items()
    ]
    # Nothing reads the folder before this function returns, so it needs no _SUCCESS marker.
    writer = rows.observe(observation, *aggregates).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    try:
        with rejecting_bad_input():
            writer.save(folder.uri, file_format, partitionBy=partition_by, **options)
    except Exception:
        folder.discard()
        raise
    return observation.get
