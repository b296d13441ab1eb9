import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import frame, random_text, split_words
from transitlake.llm import shards
from transitlake.llm.shards import BAND_SHARDS, Shard, map_shards

NUM_SHARDS = 30


@pytest.mark.parametrize("band", [NUM_SHARDS, 10, 6])
def test_shards_receive_global_counts_with_bounded_fan_in(
    spark, configure, monkeypatch, band
):
    configure({BAND_SHARDS.key: band})
    rng = random.Random(3)
    original_count = shards._count
    max_fan_in = []

    def count_spy(partial_counts_df):
        max_fan_in.append(
            partial_counts_df.groupBy("counter")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return original_count(partial_counts_df)

    def get_word_counts(shard: Shard) -> pa.Table:
        words = shard.words
        totals = shard.frequency(words.hashes(1))
        return pa.table({"word": words.vocabulary.take(words.codes), "total": totals})

    monkeypatch.setattr(shards, "_count", count_spy)
    texts = [f"everywhere {random_text(rng, 20)}" for _ in range(300)]
    docs_df = frame(spark, enumerate([*texts, *texts[:50], None, ""]))
    result_df = map_shards(
        docs_df,
        NUM_SHARDS,
        lambda words: words.hashes(1),
        get_word_counts,
        "word string, total long",
    )
    expected = Counter(word for text in texts for word in split_words(text))
    assert set(map(tuple, result_df.collect())) == set(expected.items())
    assert max_fan_in[0] <= band
