"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, including extra columns of any name. Empty input yields empty output; no text is truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, regexp_extract

from transitlake.llm.exact import drop_exact_duplicates
from transitlake.llm.jaccard import drop_near_duplicates
from transitlake.llm.language import drop_unidentified
from transitlake.llm.mixing import sort_in_training_order
from transitlake.llm.queries import curriculum_plan, packed_pieces
from transitlake.session import session_builder
from transitlake.sources.tables import table_path
from transitlake.storage.scratch import save

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Default the Arrow batch limit to 4 MB, as executors retain their largest batch's buffers."""
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, None) or "4m")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or no clear language. Null labels are allowed."""
    _limit_arrow_batch_size(spark)
    return drop_unidentified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, plus all blank texts."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return non-blank documents in training order, with one row for each time they are sampled."""
    _limit_arrow_batch_size(spark)
    return sort_in_training_order(docs, curriculum_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences in curriculum order. `row_id` distinguishes repeated rows."""
    _limit_arrow_batch_size(spark)
    # Spark numbers the part files of a sorted table in sort order.
    file_number = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    return packed_pieces(docs, phase=file_number)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, saving each output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    previous = None
    for _, stage in STAGES:
        saved = save(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = saved.rows, saved
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
