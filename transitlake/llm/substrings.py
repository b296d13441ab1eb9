"""Exact substring deduplication using word-level relative Lempel-Ziv (RLZ) factorization.

Each text is greedily factorized against an indexed reference block, and factors at least one window
long are duplicates. Only the blocks that could produce such a factor are searched:

1. Each shard of distinct texts is factorized against itself. This finds duplicates within a text
   and all but one of the shard's copies of a common passage.
2. The remaining windows are partitioned by anchor: the minimum hash of their word n-grams, which
   is the same for equal windows (Schleimer et al., "Winnowing", 2003). Adjacent windows with the
   same anchor are merged into one segment, shuffled to that anchor's block and factorized there.
   Anchors that occur once in the corpus are skipped. Hot anchors are partitioned by window hash.
3. Every shard may emit the same window. If there are too many shards for one block, hot windows
   are first salted across several relay blocks, each of which forwards a single copy.

Hashes only identify candidate matches. Every factor is verified against its source word by word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, octet_length

from transitlake.errors import UsageError
from transitlake.llm import arrays
from transitlake.llm.routing import attach
from transitlake.llm.shards import Shard, count_shards, map_shards
from transitlake.llm.text import Words, is_word_byte, text_key
from transitlake.storage.scratch import materialize
from transitlake.tuning import Limit

# An anchor with more segments than this would skew its reference block.
HOT_ANCHOR_THRESHOLD = Limit("spark.transitlake.llm.crowdedAnchor", 4096)
_BLOCKS_PER_SHARD = 2
# Words `start` to `end` of a text. `words` is set for segments to factorize, null for duplicates.
# For a segment in a relay block, `onward` is the block it is forwarded to.
_SEGMENTS_SCHEMA = (
    "block long, onward long, key binary, start long, end long, words string"
)
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class Factors(NamedTuple):
    """LZ factors: the `length` words at `start` match the `length` words at `source`."""

    start: np.ndarray
    source: np.ndarray
    length: np.ndarray


def remove_duplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_words`, `n_removed` and `spans` for each row.

    A word is removed if it is in a sequence of `window` words that also occurs at another position,
    in the same or another document, so no copy of a duplicate passage is kept. `spans` lists the
    removed word ranges, zero-based and end-exclusive. Other whitespace is preserved.

    A null text has no words and stays null. Texts shorter than the window are unchanged, and long
    texts are never truncated. Duplicate rows count as copies of each other, regardless of their
    ids. Other columns are ignored, and empty input returns an empty result.
    """
    if window < 1:
        raise UsageError("a window must have a word")
    num_shards = count_shards(docs, docs.agg(F.sum(octet_length("text"))).first()[0])
    num_blocks = num_shards * _BLOCKS_PER_SHARD
    hot_threshold = HOT_ANCHOR_THRESHOLD.of(docs)
    num_relays = -(-num_shards // max(hot_threshold, 1))
    segments = map_shards(
        docs,
        num_shards,
        lambda words: _segment_anchors(words, window),
        lambda shard: _factorize_shard(
            shard, window, num_blocks, hot_threshold, num_relays
        ),
        _SEGMENTS_SCHEMA,
    )
    if num_relays > 1:
        segments = _factor_blocks(segments, window)
    duplicate_spans = materialize(
        _factor_blocks(segments, window)
        .groupBy("key")
        .agg(collect_list("start").alias("starts"), collect_list("end").alias("ends"))
    )
    deduplicated = arrow_udf(_remove_word_ranges, _DEDUP_RESULT_SCHEMA)(
        "text", "starts", "ends"
    )
    docs_with_spans = attach(
        docs.select("doc_id", "text", text_key()), duplicate_spans, "key"
    )
    return docs_with_spans.select("doc_id", deduplicated.alias("cut")).select(
        "doc_id", "cut.*"
    )


def find_long_factors(words: Words, window: int) -> Factors:
    """Greedily factorize a block's texts, matching each position against the rest of the block.

    The factors cover every window that occurs more than once. After a factor, parsing resumes at
    the first window that extends past its end, since that window may match a different source.
    """
    seeds, previous = _index_repeated_windows(words, window)
    seeds = np.append(seeds, len(words.codes))
    factors = [np.empty((3, 0), np.int64)]
    pos = seeds[seeds.searchsorted(words.bounds[:-1])]
    end = words.bounds[1:]
    last_tried = pos
    while (is_active := pos < end).any():
        pos = pos[is_active]
        end = end[is_active]
        source = previous[last_tried[is_active]]
        length = _match_lengths(words, pos, source)
        is_long = length >= window
        factors.append(np.stack([pos, source, length])[:, is_long])
        # On a hash collision, try the other positions with the same hash in turn.
        retry = ~is_long & (previous[source] != pos)
        next_pos = seeds[seeds.searchsorted(pos + 1 + np.maximum(length - window, 0))]
        pos = np.where(retry, pos, next_pos)
        last_tried = np.where(retry, source, next_pos)
    return Factors(*np.concatenate(factors, axis=1))


def _index_repeated_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions with a repeated window hash, and circular links to previous occurrences."""
    starts = np.flatnonzero(words.room >= window)
    hashes = words.hashes(window)[starts]
    order = np.argsort(hashes, kind="stable")
    positions = starts[order]
    run_bounds = arrays.runs(hashes[order])
    previous = np.arange(len(words.codes))
    previous[positions[1:]] = positions[:-1]
    previous[positions[run_bounds[:-1]]] = positions[run_bounds[1:] - 1]
    return starts[previous[starts] != starts], previous


def _match_lengths(words: Words, at: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return the match length in words for each pair of positions, using doubling step sizes."""
    max_lengths = np.minimum(words.room[at], words.room[source])
    lengths = np.zeros(len(at), np.int64)
    active = np.arange(len(at))
    step = 64
    while len(active):
        offsets = lengths[active, None] + np.arange(step)
        target_codes = words.codes.take(at[active, None] + offsets, mode="clip")
        source_codes = words.codes.take(source[active, None] + offsets, mode="clip")
        matches = (target_codes == source_codes) & (offsets < max_lengths[active, None])
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, step, matches.argmin(axis=1))
        active, step = active[all_match], 2 * step
    return lengths


def _compute_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start position and its anchor, the minimum hash of its n-grams."""
    ngram_size = max(window // 3, 1)
    min_hashes = words.hashes(ngram_size)
    covered = 1
    width = window - ngram_size + 1
    while covered < width:
        shift = min(covered, width - covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        covered = covered + shift
    starts = np.flatnonzero(words.room >= window)
    return starts, min_hashes[starts]


def _segment_bounds(words: Words, starts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of adjacent windows in the same text with the same label."""
    return arrays.runs(
        labels, starts - np.arange(len(starts)), starts + words.room[starts]
    )


def _segment_anchors(words: Words, window: int) -> np.ndarray:
    starts, anchors = _compute_anchors(words, window)
    return anchors[_segment_bounds(words, starts, anchors)[:-1]]


def _factorize_shard(
    shard: Shard, window: int, num_blocks: int, crowded: int, num_relays: int
) -> pa.Table:
    """Return the duplicates found within a shard and the segments to shuffle to other blocks."""
    words = shard.words
    salt = int.from_bytes(shard.keys[0].as_py()[:7])

    def build_rows(
        block: np.ndarray, start: np.ndarray, length: np.ndarray, **overrides
    ) -> pa.Table:
        text_idx = words.bounds.searchsorted(start, "right") - 1
        return _rows(
            block,
            shard.keys.take(text_idx),
            start - words.bounds[text_idx],
            length,
            **overrides,
        )

    factors = find_long_factors(words, window)
    word_counts = np.diff(words.bounds)
    duplicate_texts = np.flatnonzero((shard.copies > 1) & (word_counts >= window))
    start = np.append(factors.start, words.bounds[duplicate_texts])
    length = np.append(factors.length, word_counts[duplicate_texts])
    # Known duplicates pass through unchanged, so they can be assigned to any block.
    duplicates = build_rows(np.full(len(start), salt % num_blocks), start, length)

    # Skip windows that occur earlier in the shard; the earlier occurrence serves as the reference.
    start, _, length = (values[factors.source < factors.start] for values in factors)
    is_duplicate = arrays.coverage_mask(
        len(words.codes), start, start + length - window + 1
    )
    starts, anchors = _compute_anchors(words, window)
    frequency = shard.frequency(anchors)
    labels = np.where(frequency > crowded, words.hashes(window)[starts], anchors)
    should_emit = (frequency > 1) & ~is_duplicate[starts]
    starts = starts[should_emit]
    labels = labels[should_emit]
    frequency = frequency[should_emit]
    bounds = _segment_bounds(words, starts, labels)
    start, length = starts[bounds[:-1]], np.diff(bounds) + window - 1
    target = (labels[bounds[:-1]] % num_blocks).astype(np.int64)
    is_relayed = (frequency[bounds[:-1]] > crowded) & (num_relays > 1)
    block = (target + is_relayed * (salt % num_relays)) % num_blocks
    onward = pa.array(target, mask=~is_relayed)

    def build_segments(batch: slice) -> pa.Table:
        decoded = _decode_word_ranges(words, start[batch], length[batch])
        return build_rows(
            block[batch],
            start[batch],
            length[batch],
            words=decoded,
            onward=onward[batch],
        )

    segments = map(
        build_segments, arrays.batch_by_weight(length, max(len(words.codes), 1))
    )
    return pa.concat_tables([duplicates, *segments])


def _rows(
    block: np.ndarray,
    key: pa.Array,
    start: np.ndarray,
    length: np.ndarray,
    **overrides: pa.Array,
) -> pa.Table:
    """Build rows for known duplicates or, given `words` and `onward`, for segments to factorize."""
    columns = {
        "block": block,
        "onward": pa.nulls(len(start), pa.int64()),
        "key": key,
        "start": start,
        "end": start + length,
        "words": pa.nulls(len(start), pa.string()),
    }
    return pa.table(columns | overrides)


def _decode_word_ranges(
    words: Words, start: np.ndarray, length: np.ndarray
) -> pa.Array:
    decoded = words.vocabulary.take(words.codes[arrays.concat_ranges(start, length)])
    return pc.binary_join(
        arrays.to_lists(decoded, arrays.lengths_to_offsets(length)), " "
    )


def _factor_blocks(segments: DataFrame, window: int) -> DataFrame:
    blocks = segments.groupBy("block")
    return blocks.applyInArrow(
        lambda block: _factorize_block(block, window), _SEGMENTS_SCHEMA
    )


def _factorize_block(block: pa.Table, window: int) -> pa.Table:
    """Return a reference block's new and known duplicates, plus the segments it forwards."""
    is_known_duplicate = block["words"].is_null()
    segments = block.filter(pc.invert(is_known_duplicate))
    words = Words.of(segments["words"].combine_chunks())
    factors = find_long_factors(words, window)
    segment_idx = words.bounds.searchsorted(factors.start, "right") - 1
    start = (
        segments["start"].to_numpy()[segment_idx]
        + factors.start
        - words.bounds[segment_idx]
    )
    block_ids = np.full(len(start), block["block"][0].as_py())
    duplicates = _rows(
        block_ids, segments["key"].take(segment_idx), start, factors.length
    )
    return pa.concat_tables(
        [
            duplicates,
            block.filter(is_known_duplicate),
            _distinct_relayed_segments(segments),
        ]
    )


def _distinct_relayed_segments(segments: pa.Table) -> pa.Table:
    """Deduplicate relayed segments. The dropped copies have already been marked as duplicates."""
    relayed = segments.filter(segments["onward"].is_valid())
    relayed = relayed.sort_by([("key", "ascending"), ("start", "ascending")])
    distinct = relayed.take(
        pc.index_in(relayed["words"].unique(), relayed["words"].combine_chunks())
    )
    start = distinct["start"].to_numpy()
    end = distinct["end"].to_numpy()
    return _rows(
        distinct["onward"], distinct["key"], start, end - start, words=distinct["words"]
    )


def _remove_word_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the given word ranges from each text, along with their trailing whitespace."""

    def remove_ranges(
        content: bytes | None,
        span_starts: list[int] | None,
        span_ends: list[int] | None,
    ) -> tuple:
        in_word = is_word_byte(b" " + (content or b""))
        offsets = np.flatnonzero(in_word[1:] > in_word[:-1])
        if not span_starts:
            return content, len(offsets), 0, []
        is_removed = arrays.coverage_mask(len(offsets), span_starts, span_ends)
        edges = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        bounds = [0, *np.append(offsets, len(content))[edges], len(content)]
        remaining = b"".join(
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return (
            remaining,
            len(offsets),
            is_removed.sum(),
            list(zip(edges[::2], edges[1::2])),
        )

    contents = (text.as_py() for text in texts.cast(pa.binary()))
    fields = {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": _SPANS,
    }
    return pa.array(
        map(remove_ranges, contents, starts.to_pylist(), ends.to_pylist()),
        pa.struct(fields),
    )
