import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    frame,
    make_edge_case_rows,
    table,
    split_words,
)
from tests.llm.test_jaccard import brute_force as near_classes
from transitlake.llm.packing import SHARD_TOKENS
from transitlake.storage.scratch import materialize

COPY, NEAR_COPY, NO_LANGUAGE = 5000, 5001, 5002


@pytest.fixture(scope="module")
def original(documents) -> tuple:
    """Return a long document with no exact or near duplicate among the first 300 sample rows."""
    singleton_ids = {
        doc_id for doc_id, *_, degree in near_classes(documents[:300]) if not degree
    }
    return next(
        doc
        for doc in documents
        if doc[0] in singleton_ids and len(set(doc[1].split())) > 300
    )


@pytest.fixture(scope="module")
def after(spark, documents, original) -> dict[str, list]:
    """Return each stage's output for a subset of the sample plus injected and edge-case rows."""
    _, text, *labels = original
    injected_rows = [
        (COPY, text, *labels),
        (NEAR_COPY, apply_random_edits(random.Random(1), text, 2), *labels),
        (NO_LANGUAGE, "404 -- 500", *labels),
    ]
    docs = frame(
        spark, [*documents[:300], documents[9], *injected_rows, *make_edge_case_rows()]
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        results[name] = docs.collect()
    return results


def test_stages_before_packing_preserve_columns(after):
    for rows in list(after.values())[:-1]:
        assert {tuple(row)[4:] for row in rows} == {CONFLICTING_COLUMNS}


def test_language_id_drops_only_unidentified_texts(after, documents):
    retained_ids = {row.doc_id for row in after["language_id"]}
    assert not retained_ids & {NO_LANGUAGE, 9000, 9002, 9003}
    assert len(retained_ids & {doc[0] for doc in documents[:300]}) >= 295


def test_exact_dedup_keeps_highest_id_per_text(after, original):
    deduplicated = after["exact_dedup"]
    assert Counter(row.text for row in deduplicated) == Counter(
        {row.text for row in after["language_id"]}
    )
    assert [row.doc_id for row in deduplicated if row.text == original[1]] == [COPY]


def test_near_dedup_keeps_lowest_id_per_cluster(after):
    canonical_ids = {
        i for i, _, component, _ in near_classes(after["exact_dedup"]) if i == component
    }
    assert {row.doc_id for row in after["ngram_jaccard_join"]} == canonical_ids
    assert COPY in canonical_ids and NEAR_COPY not in canonical_ids


def test_mixing_upsamples_word_count_by_50_percent(after):
    input_rows = after["ngram_jaccard_join"]
    mixed_rows = after["mixing"]
    assert set(mixed_rows) <= set(input_rows) and max(Counter(mixed_rows).values()) == 2
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (input_rows, mixed_rows)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)


def test_every_mixed_row_is_packed_without_truncation(after):
    pieces = after["packing"]
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(p.doc_id for p in first_pieces) == Counter(
        row.doc_id for row in after["mixing"]
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_packing_preserves_curriculum_order(spark, configure, documents):
    configure({SHARD_TOKENS.key: 10_000})
    ordered = frame(spark, documents[:300]).repartitionByRange(20, desc("doc_id"))
    pieces = corpus_pipeline.pack_sequences(spark, materialize(ordered), "")
    assert pieces.corr("sequence_id", "doc_id") < -0.98


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
