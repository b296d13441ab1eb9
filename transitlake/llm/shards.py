"""Process distinct texts in shards, with access to the corpus-wide frequency of their hashes.

A corpus has about as many n-gram hashes as words, too many to shuffle as one row each. Instead,
each shard sends packed partial counts to the reducers that own those hashes (the `counter` column)
and receives totals for the few that occur more than once. A shard sends each hash only once.

With very many shards, each packet would hold a single hash, and a hot hash would skew its reducer.
Shards are therefore grouped into bands for a two-level aggregation: intermediate relays merge each
band's partial counts for the reducers, then fan the totals back out to the shards.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from transitlake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    release_memory,
    runs,
    value_counts,
    to_binary,
)
from transitlake.llm.text import Words, text_key, text_or_empty
from transitlake.tuning import Limit

# Text bytes per shard. A task needs about 40x this in memory; larger shards pack counts better.
SHARD_BYTES = Limit("spark.transitlake.llm.shardBytes", 2 * 1024 * 1024)
# Maximum fan-in: the number of shards a single task receives packets from.
BAND_SHARDS = Limit("spark.transitlake.llm.bandShards", 16_384)
_SHARDS_PER_COUNTER = 4
_MAX_COUNT = 2**32 - 1
_SHUFFLE_SCHEMA = pa.schema(
    {"key": pa.binary(), "copies": pa.int64(), "body": pa.binary()}
)
_PARTIAL_COUNTS_SCHEMA = "shard long, counter long, marks binary, counts binary"


@dataclass(frozen=True)
class Shard:
    """A partition of distinct texts with their `keys` and occurrence counts (`copies`).

    `frequency` returns the count of each of the shard's hashes across the corpus's distinct texts.
    Counts are consistent across shards and never too low; about one hash in 3,000 is overcounted.
    """

    keys: pa.Array
    copies: np.ndarray
    words: Words
    frequency: Callable[[np.ndarray], np.ndarray]


def count_shards(docs: DataFrame, text_bytes: int | None) -> int:
    return (text_bytes or 0) // SHARD_BYTES.of(docs) + 1


def map_shards(
    docs: DataFrame,
    num_shards: int,
    hash_fn: Callable[[Words], np.ndarray],
    shard_fn: Callable[[Shard], pa.Table],
    schema: str,
) -> DataFrame:
    """Count the `hash_fn` hashes of all distinct texts, then apply `shard_fn` to each shard.

    Texts are shuffled only once.
    """
    num_reducers = num_shards // _SHARDS_PER_COUNTER + 1
    num_bands = -(-num_shards // BAND_SHARDS.of(docs))

    def to_slots(hashes: np.ndarray) -> np.ndarray:
        """Map hashes to slots: reducer id in the high 32 bits, fingerprint (mark) in the low 32."""
        return ((hashes >> 32) % num_reducers << 32) | (hashes & 0xFFFFFFFF)

    def count_hashes(texts: pa.Table) -> pa.Table:
        return _pack_slots(
            texts["shard"][0],
            *value_counts(to_slots(hash_fn(_decompress_words(texts)))),
            num_bands,
        )

    def process_shard(texts: pa.Table, replies: pa.Table) -> pa.Table:
        # Sort so that a retried task produces the same rows regardless of input order.
        texts = texts.sort_by("key")

        def lookup_frequency(hashes: np.ndarray) -> np.ndarray:
            return _lookup_totals(to_slots(hashes), replies, num_bands)

        keys = texts["key"].combine_chunks().cast(pa.binary())
        return shard_fn(
            Shard(
                keys,
                texts["copies"].to_numpy(),
                _decompress_words(texts),
                lookup_frequency,
            )
        )

    texts_by_shard = (
        docs.select(text_key(), text_or_empty().cast("binary").alias("text"))
        .mapInArrow(_compress_distinct, from_arrow_schema(_SHUFFLE_SCHEMA))
        .withColumn("shard", pmod(xxhash64("key"), num_shards))
        .repartition("shard")
        .groupBy("shard", "key")
        .agg(F.sum("copies").alias("copies"), first("body", True).alias("body"))
        .groupBy("shard")
    )
    partial_counts = texts_by_shard.applyInArrow(
        lambda texts: _compact_result(count_hashes(texts)), _PARTIAL_COUNTS_SCHEMA
    )
    totals = (
        _count(partial_counts)
        if num_bands == 1
        else _count_through_relays(partial_counts, num_bands)
    )
    cogrouped = texts_by_shard.cogroup(totals.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda texts, replies: _compact_result(process_shard(texts, replies)), schema
    )


def _count(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("counter").applyInArrow(
        lambda packets: _compact_result(_sum_partial_counts(packets)),
        _PARTIAL_COUNTS_SCHEMA,
    )


def _count_through_relays(partial_counts: DataFrame, num_bands: int) -> DataFrame:
    """Aggregate partial counts in two levels, through intermediate relays.

    Each relay serves one band and `num_bands` reducers, which treat it as a single shard.
    """

    def merge_counts(packets: pa.Table) -> pa.Table:
        unique_slots, inverse = np.unique(
            _unpack_slots(packets, num_bands)[0], return_inverse=True
        )
        counts = np.bincount(inverse, from_binary(packets["counts"], np.uint32)[0])
        return _pack_slots(
            packets["relay"][0], unique_slots, np.minimum(counts, _MAX_COUNT), 1
        )

    def fan_out_totals(packets: pa.Table, replies: pa.Table) -> pa.Table:
        slots, offsets = _unpack_slots(packets, num_bands)
        return _build_count_replies(
            packets, slots, offsets, _lookup_totals(slots, replies, 1)
        )

    relay_id = col("counter") * num_bands + col("shard") % num_bands
    relays = (
        partial_counts.withColumn("relay", relay_id)
        .repartition("relay")
        .groupBy("relay")
    )
    totals = _count(
        relays.applyInArrow(
            lambda packets: _compact_result(merge_counts(packets)),
            _PARTIAL_COUNTS_SCHEMA,
        )
    )
    cogrouped = relays.cogroup(totals.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda packets, replies: _compact_result(fan_out_totals(packets, replies)),
        _PARTIAL_COUNTS_SCHEMA,
    )


def _pack_slots(
    sender: pa.Scalar, slots: np.ndarray, counts: np.ndarray, reducers_per_packet: int
) -> pa.Table:
    """Pack sorted slots and their counts into one row per `reducers_per_packet` reducers.

    A packet for a single reducer only needs to store the 32-bit fingerprints.
    """
    receivers = (slots >> 32) // reducers_per_packet
    offsets = runs(receivers)
    return pa.table(
        {
            "shard": pa.repeat(sender, len(offsets) - 1),
            "counter": receivers[offsets[:-1]].astype(np.int64),
            "marks": to_binary(
                slots.astype(np.uint32) if reducers_per_packet == 1 else slots, offsets
            ),
            "counts": to_binary(counts.astype(np.uint32), offsets),
        }
    )


def _unpack_slots(
    packets: pa.Table, reducers_per_packet: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into a flat array of slots and per-packet offsets."""
    if reducers_per_packet > 1:
        return from_binary(packets["marks"], np.uint64)
    marks, offsets = from_binary(packets["marks"], np.uint32)
    reducer_ids = np.repeat(
        packets["counter"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    return reducer_ids << 32 | marks, offsets


def _lookup_totals(
    slots: np.ndarray, replies: pa.Table, reducers_per_packet: int
) -> np.ndarray:
    """Look up each slot's total count in `replies`, defaulting to 1."""
    replies = replies.sort_by("counter")
    repeated_slots = np.append(
        _unpack_slots(replies, reducers_per_packet)[0], np.uint64(2**64 - 1)
    )
    totals = np.append(from_binary(replies["counts"], np.uint32)[0], 1)
    indices = repeated_slots.searchsorted(slots)
    return np.where(repeated_slots[indices] == slots, totals[indices], 1)


def _compact_result(result: pa.Table) -> pa.Table:
    release_memory()
    return result


def _compress_distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each distinct text in a partition once, compressed, then the counts of its duplicates.

    Entropy coding saves a third over the shuffle's own codec.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    seen = Counter()
    for batch in batches:
        bodies = {}
        for key, text in zip(batch["key"].to_pylist(), batch["text"]):
            seen[key] += 1
            if seen[key] == 1:
                bodies[key] = compress(text.as_buffer())
        yield pa.record_batch(
            [list(bodies), [1] * len(bodies), list(bodies.values())], _SHUFFLE_SCHEMA
        )
    duplicate_counts = {key: copies - 1 for key, copies in seen.items() if copies > 1}
    yield pa.record_batch(
        [
            list(duplicate_counts),
            list(duplicate_counts.values()),
            [None] * len(duplicate_counts),
        ],
        _SHUFFLE_SCHEMA,
    )


def _decompress_words(texts: pa.Table) -> Words:
    bodies = map(zstandard.ZstdDecompressor().decompress, texts["body"].to_pylist())
    return Words.of(pa.array(bodies, pa.binary()).view(pa.string()))


def _sum_partial_counts(packets: pa.Table) -> pa.Table:
    marks, offsets = from_binary(packets["marks"], np.uint32)
    counts, _ = from_binary(packets["counts"], np.uint32)
    # Sorting fingerprints packed with their indices is several times faster than an argsort.
    sorted_pairs = np.sort(
        marks.astype(np.uint64) << 32 | np.arange(len(marks), dtype=np.uint64)
    )
    order = sorted_pairs.astype(np.uint32)
    run_offsets = runs(sorted_pairs >> 32)
    sums = np.diff(lengths_to_offsets(counts[order])[run_offsets])
    totals = np.empty(len(marks), np.uint32)
    totals[order] = np.repeat(np.minimum(sums, _MAX_COUNT), np.diff(run_offsets))
    return _build_count_replies(packets, marks, offsets, totals)


def _build_count_replies(
    packets: pa.Table, marks: np.ndarray, offsets: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Build a reply per packet with the fingerprints that occur more than once and their totals."""
    repeated = np.flatnonzero(totals > 1)
    offsets = repeated.searchsorted(offsets)
    return pa.table(
        {
            "shard": packets["shard"],
            "counter": packets["counter"],
            "marks": to_binary(marks[repeated], offsets),
            "counts": to_binary(totals[repeated].astype(np.uint32), offsets),
        }
    )
