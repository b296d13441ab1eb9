import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.llm.corpus import run_and_check_query, frame, make_edge_case_rows, table
from tests.support.compare import assert_rows
from transitlake.llm import queries
from transitlake.llm.exact import DedupStream, drop_exact_duplicates

VERDICT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force(docs: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in docs:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (i, ids[0], len(ids), rank == 0, digest) for rank, i in enumerate(ids)
        ]
    return expected


def assert_verdicts(stream: DedupStream, docs: list[tuple]) -> None:
    assert_rows(
        stream.verdicts().select(VERDICT_COLUMNS),
        [row[:-1] for row in brute_force(docs)],
    )


@pytest.fixture
def inbox(tmp_path):
    (input_dir := tmp_path / "new documents").mkdir()
    return input_dir


def test_sample_matches_brute_force(spark, sample, documents):
    assert_rows(
        run_and_check_query(spark, queries.exact_duplicates, sample),
        brute_force(documents),
    )


def test_state_persists_across_restarts_and_stores_no_text(spark, tmp_path, inbox):
    first_batch = [(5, "a"), (1, "b"), *make_edge_case_rows()]
    second_batch = [(2, "a"), (9, "b"), (3, "A"), (4, "a ")]
    stream_dir = tmp_path / "home"
    for name, docs in (("z", first_batch), ("a", second_batch)):
        pq.write_table(frame(spark, docs).toArrow(), inbox / f"{name}.parquet")
        (stream := DedupStream(spark, str(inbox), str(stream_dir))).catch_up()
    assert_verdicts(stream, first_batch + second_batch)
    assert_rows(
        stream.verdicts().filter("doc_id IN (2, 9)").select("first_id"), [(5,), (1,)]
    )
    assert any(stream_dir.rglob("*.changelog")), "the state isn't in RocksDB"
    assert (
        sum(file.stat().st_size for file in (stream_dir / "state").rglob("*.changelog"))
        < 20_000
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path, inbox):
    docs = list(enumerate(["ab", "cd", "ab", "ef", "cd", "x", None, "", "ef", "gh"]))
    for part in range(2):
        pq.write_table(table(docs[part::2]), inbox / f"{part}.parquet")

    def hash_by_length(text):
        return length(text).cast("string").cast("binary")

    stream = DedupStream(spark, str(inbox), str(tmp_path / "home"), 1, hash_by_length)
    stream.catch_up()
    assert_verdicts(stream, docs)


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, inbox):
    class CrashingDedupStream(DedupStream):
        def _record(self, batch):
            super()._record(batch)
            raise OSError("the job dies before Spark notes the batch as done")

    pq.write_table(
        table(docs := [(1, "a"), (2, "a"), (3, "b")]), inbox / "only.parquet"
    )
    with pytest.raises(StreamingQueryException):
        CrashingDedupStream(spark, str(inbox), str(tmp_path / "home")).catch_up()
    (stream := DedupStream(spark, str(inbox), str(tmp_path / "home"))).catch_up()
    assert_verdicts(stream, docs)


def test_dedup_keeps_highest_id_per_text_and_preserves_columns(spark):
    expected = [(7, "a"), (3, "b"), (5, None), (None, "c"), (3, "d")]
    docs = frame(
        spark, [(1, "a"), (None, "a"), (3, "b"), (4, ""), (None, "c"), *expected]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated, frame(spark, expected).collect())


def test_empty_stream_returns_no_results(spark, tmp_path, inbox):
    (stream := DedupStream(spark, str(inbox), str(tmp_path / "home"))).catch_up()
    assert_verdicts(stream, [])
    pq.write_table(table([]), inbox / "empty.parquet")
    stream.catch_up()
    assert_verdicts(stream, [])
