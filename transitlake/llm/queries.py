"""Queries that run the corpus operators with production settings on tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from transitlake.errors import UsageError
from transitlake.llm.embeddings import embedding_near_duplicates
from transitlake.llm.exact import DedupStream
from transitlake.llm.jaccard import jaccard_join
from transitlake.llm.language import LanguageModel
from transitlake.llm.mixing import plan_mix, assign_schedules_round_robin
from transitlake.llm.packing import pack_by_retrieval
from transitlake.llm.secret_scan import PATTERN_KINDS, find_secrets
from transitlake.llm.substrings import remove_duplicate_substrings
from transitlake.llm.toxicity import ClassifierChain, score_toxicity
from transitlake.llm.warc import read_archive, write_archive
from transitlake.operators.joins import look_up
from transitlake.sources.tables import table_path
from transitlake.storage.scratch import materialize, create_scratch_folder

# Sampling weights at the start, middle and end of training, with means of 5, 2 and 1: bulk sources
# decay, the next tier stays constant, and scarce sources are upweighted at the end.
CURRICULUM = ((7, 5, 3), (2, 2, 2), (0.5, 0.5, 2.5))
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents using a classifier chain that first scores text as spam-like junk."""
    docs = _read_table(spark, data_dir, "documents")
    labels = _read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    scored = score_toxicity(docs, ClassifierChain.fit(docs, labels, ["junk", "toxic"]))
    return scored.select("doc_id", "toxic", "toxic_score", "junk_score")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, in training order."""
    plan = curriculum_plan(_read_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return packed_pieces(_read_table(spark, data_dir, "documents")).drop(
        "row_id", "ids"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication and report which copy of each document is kept."""
    scratch_dir = create_scratch_folder(spark, "dedup")
    stream = DedupStream(spark, table_path(data_dir, "documents"), scratch_dir.uri)
    stream.catch_up()
    return stream.verdicts().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(_read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex-only findings."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9."""
    return embedding_near_duplicates(_read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third from training for evaluation."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    language = LanguageModel.fit(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    ).select("doc_id", "held_out", "language.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans and hash the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_duplicate_substrings(
        _read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC and return each record's resolved payload size and digest."""
    archive_uri = create_scratch_folder(spark, "archive").uri
    write_archive(_read_table(spark, data_dir, "pages"), archive_uri)
    records = materialize(
        read_archive(spark, archive_uri).selectExpr(
            "page_id",
            "record_type",
            "coalesce(refers_to, record_id) AS response_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = look_up(
        records.filter("record_type = 'revisit'").drop(
            "payload_bytes", "payload_digest"
        ),
        responses.drop("record_type").withColumnRenamed("page_id", "refers_to"),
        "response_id",
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def curriculum_plan(docs: DataFrame) -> DataFrame:
    """Plan the production data mix: a budget of 150% of the input words, capped at two epochs."""
    return plan_mix(
        docs, assign_schedules_round_robin(docs, CURRICULUM), budget=1.5, max_epochs=2
    )


def packed_pieces(
    docs: DataFrame, phase: Column | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with production settings and add a checksum of each piece's token ids."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if resolved_dir is None:
        raise UsageError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    tokenizer_path = os.path.join(resolved_dir, TOKENIZER_FILE)
    return pack_by_retrieval(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, phase=phase
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))
