"""Incremental exact deduplication of Parquet files, using only built-in Spark operators.

A streaming aggregation keeps one on-disk state entry per digest, with no expiry: the id and locator
(file and row index) of its first occurrence. The state holds no text. When a row matches an entry,
both texts are fetched by locator and compared byte for byte to detect hash collisions. Each row is
then appended to a ledger table along with its state entry.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    current_timestamp,
    expr,
    lit,
    replace,
    sha2,
    struct,
    unhex,
)

from transitlake.errors import RejectedInput
from transitlake.llm.routing import resolve_duplicate_keys
from transitlake.llm.text import text_or_empty
from transitlake.operators.joins import look_up, split_by_bloom_filter
from transitlake.storage.folders import Folder
from transitlake.storage.scratch import materialize, save, create_scratch_folder
from transitlake.streaming.state import start_with_rocksdb_state

_DOCUMENTS_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
# `stray_text` is null unless the row's digest collided with that of a different text.
_LEDGER_SCHEMA = (
    f"doc_id long, digest binary, locator {_LOCATOR_TYPE}, first_id long, origin {_LOCATOR_TYPE},"
    " stray_text string"
)


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class DedupStream:
    """Incrementally deduplicate the documents (`doc_id`, `text`) in the Parquet files at `source`.

    Source files must never be modified or moved. The state and ledger are stored in the shared
    folder `home`, so later runs read only new files and the files holding the first occurrences of
    their texts. A micro-batch replayed after a crash is counted only once.
    """

    spark: SparkSession
    source: str
    home: str
    bytes_per_batch: int = 2**40
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> None:
        """Process all currently available files."""
        # File streams only accept directories and globs, so wrap the name in a single-option glob.
        parent, _, name = Folder.at(self.spark, self.source).uri.rpartition("/")
        reader = self.spark.readStream.schema(_DOCUMENTS_SCHEMA).options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge="100000d"
        )
        incoming_df = reader.parquet(f"{parent}/{{{name}}}").select(
            "doc_id", self.digest(text_or_empty()).alias("digest"), _row_locator()
        )
        occurrence = struct(current_timestamp().alias("batch"), "locator", "doc_id")
        state_df = (
            incoming_df.withColumn("sighting", occurrence)
            .groupBy("digest")
            .agg(F.min("sighting").alias("first"))
            .selectExpr("digest", "first.doc_id AS first_id", "first.locator AS origin")
        )
        writer = (
            incoming_df.unionByName(state_df, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.home}/state")
            .trigger(availableNow=True)
            .foreachBatch(lambda batch_df, _: self._record(batch_df))
        )
        start_with_rocksdb_state(self.spark, writer).awaitTermination()

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for every row processed so far.

        The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `first_id`. Exactly
        one row per distinct text is `kept`: the one with the largest id, with ties going to the
        last row in storage order. `first_id` is a stable id for the text, unaffected by later data.

        Null text is treated as empty, and null ids sort first. Texts are compared in full, other
        columns are ignored, and empty input yields an empty result.
        """
        if Folder.at(self.spark, self.home).has("ledger"):
            ledger_df = (
                self.spark.read.schema(_LEDGER_SCHEMA)
                .parquet(f"{self.home}/ledger")
                .distinct()
            )
        else:
            ledger_df = self.spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        keyed_df = ledger_df.withColumn("content", struct("origin", "stray_text"))
        groups_df = keyed_df.groupBy("content").agg(
            F.max(struct("doc_id", "locator")).alias("keeper"),
            count("*").alias("group_size"),
        )
        return look_up(keyed_df, groups_df, "content", "left").selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "digest",
            "CASE WHEN stray_text IS NULL THEN first_id END AS first_id",
        )

    def _record(self, batch_df: DataFrame) -> None:
        """Join a micro-batch's rows to their state entries and append them to the ledger."""
        saved_batch = save(batch_df)
        # Re-read in the caller's session: unlike the stream's, it uses AQE to split skewed digests.
        combined_df = self.spark.read.schema(batch_df.schema).parquet(
            saved_batch.folder.uri
        )
        incoming_df = combined_df.filter("locator IS NOT NULL").select(
            "doc_id", "digest", "locator"
        )
        state_df = combined_df.filter("locator IS NULL").select(
            "digest", "first_id", "origin"
        )
        joined = save(look_up(incoming_df, state_df, "digest", "left"))
        collisions_df = self._strays(
            joined.rows.filter("locator <> origin").select("locator", "origin")
        )
        joined.rows.join(collisions_df, "locator", "left").write.parquet(
            f"{self.home}/ledger", "append"
        )
        saved_batch.discard()
        joined.discard()

    def _strays(self, matches_df: DataFrame) -> DataFrame:
        """Return hash collisions: matches whose text (`stray_text`) differs from their origin's."""
        locators_df = matches_df.union(matches_df.select("origin", "origin").distinct())
        # Only file paths are collected to the driver, and Spark has already listed them all.
        requested = save(locators_df, files=collect_set("locator.file"))
        source_df = (
            self.spark.read.schema(_DOCUMENTS_SCHEMA)
            .parquet(self.source)
            .filter(_normalized_file_path().isin(list(requested.metrics["files"])))
            .select(_row_locator(), text_or_empty().alias("text"))
        )
        fetched = save(
            split_by_bloom_filter(source_df, requested.rows, "locator")[0].join(
                requested.rows, "locator"
            )
        )
        if fetched.metrics["count"] != requested.metrics["count"]:
            raise RejectedInput(f"rows that were seen in {self.source} are gone")
        originals_df = fetched.rows.filter("locator = origin").selectExpr(
            "origin", "text AS original"
        )
        collisions_df = materialize(
            look_up(fetched.rows.filter("locator <> origin"), originals_df, "origin")
            .filter("binary(text) <> binary(original)")
            .selectExpr("locator", "text AS stray_text")
        )
        requested.discard()
        fetched.discard()
        return collisions_df


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `DedupStream.verdicts` keeps, preserving all columns."""
    spark = docs.sparkSession
    staged = save(docs.selectExpr("bigint(doc_id)", "text"))
    state_folder = create_scratch_folder(spark, "dedup")
    stream = DedupStream(spark, staged.folder.uri, state_folder.uri)
    stream.catch_up()
    # Rows are keyed by id and digest. At most one row is kept per key.
    duplicate_keys_df = materialize(
        stream.verdicts()
        .groupBy(struct("doc_id", "digest").alias("key"))
        .agg(bool_or("kept").alias("kept"), bool_and("kept").alias("is_safe"))
        .filter("NOT is_safe")
    )
    staged.discard()
    state_folder.discard()
    key = struct(
        expr("bigint(doc_id) AS doc_id"), sha256(text_or_empty()).alias("digest")
    )
    return resolve_duplicate_keys(docs, key, duplicate_keys_df, col("kept"))


def _normalized_file_path() -> Column:
    """Normalize a row's file path. Streaming and batch reads format hostless URIs differently."""
    return replace(col("_metadata.file_path"), lit(":///"), lit(":/"))


def _row_locator() -> Column:
    return struct(
        _normalized_file_path().alias("file"), expr("_metadata.row_index AS row")
    ).alias("locator")
