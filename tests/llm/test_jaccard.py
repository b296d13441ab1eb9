import random
import string
from itertools import combinations

import pytest

from tests.llm.corpus import (
    run_and_check_query,
    find_connected_components,
    apply_random_edits,
    frame,
    make_edge_case_rows,
    random_text,
    split_words,
)
from tests.support.compare import assert_rows
from transitlake.errors import UsageError
from transitlake.llm import jaccard, queries
from transitlake.llm.jaccard import BLOCK_TEXTS, drop_near_duplicates, jaccard_join
from transitlake.llm.shards import BAND_SHARDS, SHARD_BYTES

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(docs: list[tuple], percent: int = 80, length: int = 5) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - length + 1, 1) if words else 0)
        return {tuple(words[start : start + length]) for start in starts}

    def is_similar(left: set, right: set) -> bool:
        min_size, max_size = sorted([len(left), len(right)])
        if not min_size or 100 * min_size < percent * max_size:
            return False
        overlap = len(left & right)
        return 100 * overlap >= percent * (min_size + max_size - overlap)

    ids = [doc[0] for doc in docs]
    shingle_sets = [get_shingles(doc[1]) for doc in docs]
    edges = (
        pair
        for pair in combinations(range(len(docs)), 2)
        if is_similar(*(shingle_sets[i] for i in pair))
    )
    return [
        (i, len(shingles), *node_info)
        for i, shingles, node_info in zip(
            ids, shingle_sets, find_connected_components(ids, edges)
        )
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    rng = random.Random(5)
    base_text, shared_suffix, chain_text, boundary_text = (
        random_text(rng, num_words) for num_words in (120, 90, 100, 104)
    )
    texts = [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(150)]
    texts += [
        f"{random_text(rng, rng.randrange(30))} {shared_suffix}" for _ in range(80)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(25)]
    texts += [random_text(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(60)]
    # Boundary cases: 80 of a text's 100 shingles is exactly at the threshold, and 79 is just below.
    texts += [
        boundary_text,
        " ".join(boundary_text.split()[:84]).upper(),
        "\n".join(boundary_text.split()[-83:]),
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def test_sample_matches_brute_force(spark, sample, documents):
    assert_rows(
        run_and_check_query(spark, queries.near_duplicate_texts, sample),
        brute_force(documents),
    )


@pytest.mark.parametrize(("percent", "length"), [(80, 5), (50, 3)])
def test_finds_each_pair_exactly_once_across_shards_and_tiles(
    spark, configure, percent, length
):
    configure({SHARD_BYTES.key: 20_000, BLOCK_TEXTS.key: 40})
    docs = make_near_duplicate_corpus()
    actual = jaccard_join(frame(spark, docs), percent / 100, length)
    assert_rows(actual, brute_force(docs, percent, length))


def test_finds_all_pairs_across_shard_bands(spark, configure):
    configure({SHARD_BYTES.key: 20_000, BAND_SHARDS.key: 8})
    docs = make_near_duplicate_corpus()
    assert_rows(jaccard_join(frame(spark, docs)), brute_force(docs))


def test_templated_pages_avoid_pairwise_comparison(spark, configure, monkeypatch):
    configure({BLOCK_TEXTS.key: 10})
    rng = random.Random(3)
    original_tiles = jaccard._tiles
    tile_row_counts = []

    def tiles_spy(matrix):
        tile_row_counts.append((tiles := original_tiles(matrix)).count())
        return tiles

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    template = random_text(rng, 100)
    docs = [
        (i, f"{template} day{i} {random_text(rng, 20 * (i % 2))}") for i in range(600)
    ]
    assert_rows(jaccard_join(frame(spark, docs)), brute_force(docs))
    assert tile_row_counts[0] < len(docs)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(2)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    expected = [
        (1, apply_random_edits(rng, text, 1)),
        (4, other_text),
        (5, ""),
        (6, ""),
        (7, None),
        (None, "alone"),
    ]
    dated_variants = [(2, f"{text} day{day}") for day in range(2)]
    docs = frame(
        spark, [(3, text), (None, text), (4, other_text), *dated_variants, *expected]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated, frame(spark, expected).collect())


def test_empty_input_returns_no_clusters(spark):
    assert_rows(jaccard_join(frame(spark, [])), [])


def test_rejects_zero_threshold_that_would_match_all_pairs(spark):
    with pytest.raises(UsageError):
        jaccard_join(frame(spark, []), threshold=0)
