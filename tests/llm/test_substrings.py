import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    run_and_check_query,
    apply_random_edits,
    frame,
    make_edge_case_rows,
    random_text,
    split_words,
)
from tests.support.compare import assert_rows, in_order
from transitlake.llm import queries, substrings
from transitlake.llm.arrays import coverage_mask
from transitlake.llm.shards import SHARD_BYTES
from transitlake.llm.substrings import (
    HOT_ANCHOR_THRESHOLD,
    find_long_factors,
    remove_duplicate_substrings,
)
from transitlake.llm.text import Words


def expected_removed_positions(texts: list[str | None], window: int) -> list[set[int]]:
    def get_ngrams(text: str | None) -> list[str]:
        words = split_words(text)
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    def find_duplicate_positions(ngrams: list[str]) -> set[int]:
        starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
        return {pos for start in starts for pos in range(start, start + window)}

    ngrams_by_doc = list(map(get_ngrams, texts))
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return list(map(find_duplicate_positions, ngrams_by_doc))


def brute_force(docs: list[tuple], window: int) -> list[tuple]:
    expected = []
    for (doc_id, text, *_), removed_positions in zip(
        docs, expected_removed_positions([doc[1] for doc in docs], window)
    ):
        remaining_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(remaining_words) + len(removed_positions),
                len(removed_positions),
                " ".join(remaining_words),
            )
        )
    return expected


class CollidingWords(Words):
    def hashes(self, length: int) -> np.ndarray:
        return super().hashes(length) % 3


@pytest.mark.parametrize("kind", [Words, CollidingWords])
@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=90).map(" ".join), max_size=5), st.integers(1, 8)
)
def test_factors_cover_duplicate_windows_despite_hash_collisions(kind, texts, window):
    words = Words.of(pa.array(texts, pa.string()))
    start, _, length = find_long_factors(
        kind(words.vocabulary, words.codes, words.bounds), window
    )
    positions_by_doc = zip(words.bounds, expected_removed_positions(texts, window))
    expected = sorted(
        offset + pos for offset, positions in positions_by_doc for pos in positions
    )
    assert (
        np.flatnonzero(coverage_mask(len(words.codes), start, start + length)).tolist()
        == expected
    )


def assert_matches_brute_force(spark, docs: list[tuple], window: int) -> None:
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in remove_duplicate_substrings(frame(spark, docs), window).collect()
    ]
    assert in_order(actual) == in_order(brute_force(docs, window))


def test_sample_matches_brute_force(spark, sample, documents):
    expected = [
        (*counts, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *counts, deduplicated_text in brute_force(documents, 35)
    ]
    assert_rows(run_and_check_query(spark, queries.repeated_passages, sample), expected)


@pytest.mark.parametrize(("window", "crowded"), [(35, 10_000), (35, 5), (6, 20)])
def test_finds_duplicates_across_shards_at_any_hot_anchor_threshold(
    spark, configure, window, crowded
):
    configure({SHARD_BYTES.key: 10_000, HOT_ANCHOR_THRESHOLD.key: crowded})
    rng = random.Random(9)
    passage = random_text(rng, 70).split()
    repeated_text = random_text(rng, 40)
    base_text = random_text(rng, 300)
    texts = [
        f"{random_text(rng, 20)}\n{' '.join(passage[: rng.randrange(30, 71)])}\t{random_text(rng, 20)}"
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, base_text, 6) for _ in range(20)]
    texts += [
        f"{repeated_text} between {repeated_text}",
        "la " * 36,
        "lo " * 35,
        "tick tock " * 400,
    ]
    for length in (34, 35):
        shared_text = random_text(rng, length)
        texts += [
            f"{random_text(rng, 9)} {shared_text}",
            f"{shared_text} {random_text(rng, 9)}",
        ]
    # The middle text is covered by two overlapping factors, each from a different source.
    words = random_text(rng, 60).split()
    texts += [" ".join(words[:40]), " ".join(words), " ".join(words[20:])]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], window
    )


def test_hot_passage_is_shuffled_to_its_block_once_per_relay(
    spark, configure, monkeypatch
):
    rng = random.Random(2)
    original_factor_blocks = substrings._factor_blocks
    max_copies = []

    def factor_blocks_spy(segments_df, window):
        copy_counts_df = (
            segments_df.filter("words IS NOT NULL").groupBy("block", "words").count()
        )
        max_copies.append(copy_counts_df.agg({"count": "max"}).first()[0])
        return original_factor_blocks(segments_df, window)

    monkeypatch.setattr(substrings, "_factor_blocks", factor_blocks_spy)
    passage = random_text(rng, 35)
    # The word after the passage occurs in only two texts, which usually go to different relays.
    docs = [
        (i, f"{random_text(rng, 9)} {passage} pair{i // 2} {random_text(rng, 9)}")
        for i in range(200)
    ]
    configure(
        {
            SHARD_BYTES.key: sum(len(text) for _, text in docs) // 39,
            HOT_ANCHOR_THRESHOLD.key: 8,
        }
    )
    assert_matches_brute_force(spark, docs, 35)
    max_relay_copies, max_final_copies = max_copies
    assert max_relay_copies < 20 and max_final_copies <= 5


def test_preserves_whitespace_and_reports_removed_spans(spark):
    docs_df = frame(spark, [(1, " é\n\nx y z\tb  x y z"), (2, None), (3, "x y\n")])
    actual = {
        row.doc_id: row
        for row in remove_duplicate_substrings(docs_df, window=3).collect()
    }
    assert (actual[1].text, list(map(tuple, actual[1].spans))) == (
        " é\n\nb  ",
        [(1, 4), (5, 8)],
    )
    assert (actual[2].text, actual[3].text, actual[3].spans) == (None, "x y\n", [])


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_duplicate_substrings(frame(spark, [])), [])
