"""Retrieval-based sequence packing: pack similar documents into the same training sequence.

Token ids serve as the index terms. Documents are partitioned into bounded-size shards by their
highest, and therefore rarest, token id, which co-locates similar documents. Each shard builds an
inverted index with BM25 weights from corpus-wide statistics. A seed document queries the index for
unpacked neighbours, and the top-ranked ones fill its sequence. The first that doesn't fit is split,
and its remainder seeds the next sequence, so only a shard's last sequence can be partially filled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_count,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from transitlake.errors import UsageError
from transitlake.llm import arrays
from transitlake.llm.routing import assign_weighted_partitions, compute_key_offsets
from transitlake.llm.text import iter_text_chunks
from transitlake.llm.tokens import Encoder, encoder
from transitlake.storage.scratch import save
from transitlake.tuning import Limit

# Larger shards give better neighbours and less padding, but take longer to search.
SHARD_TOKENS = Limit("spark.transitlake.llm.shardTokens", 2**20)
# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
_TOKENS_PER_BATCH = 2**20
_MAX_PHASE = 1_000_000
_CHUNKS_SCHEMA = "doc_id long, row_id long, start long, doc_tokens long, length long, topic long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, row_id long, start long, length long, doc_tokens long, sequence_id long,"
    " offset long, ids binary"
)


class _CorpusStats(NamedTuple):
    """Corpus-wide BM25 statistics and the dtype used to store token ids."""

    idf: np.ndarray
    mean_length: float
    dtype: DTypeLike


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 4096,
    max_query_terms: int = 32,
    phase: Column | None = None,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a training sequence.

    Each document is tokenized as its `text` followed by `eos_id`, `doc_tokens` tokens in total. A
    piece holds `length` tokens from `start`, stored as little-endian 32-bit `ids`, at `offset` in
    `sequence_id`. Every token belongs to exactly one piece. A seed's query uses its
    `max_query_terms` highest-weighted terms, and ties between neighbours follow input order.

    To preserve a training order, pass each document's `phase`, a number from 0 to 1,000,000.
    Shards, and therefore sequence ids, are then ordered by phase instead of by token id.

    Null or empty text yields only `eos_id`, and long documents fill whole sequences first.
    Duplicate rows and rows with a null `doc_id` are all packed, distinguished by `row_id`. Rows
    with the same `doc_id` share a sequence only if no other rows remain. Other columns are ignored,
    and empty input produces no pieces.
    """
    if sequence_length < 1 or max_query_terms < 1 or eos_id < 0:
        raise UsageError(
            "sequences and queries need a length, and ids can't be negative"
        )
    vocab_size = max(Encoder(tokenizer_path).vocabulary_size, eos_id + 1)
    dtype = np.min_scalar_type(vocab_size - 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                ids, offsets = encoder(tokenizer_path).encode(texts)
                ids = np.insert(ids.astype(dtype), offsets[1:], eos_id)
                yield _split_into_chunks(
                    batch[rows], ids, np.diff(offsets) + 1, sequence_length
                )

    columns = [
        col("doc_id").cast("long"),
        monotonically_increasing_id().alias("row_id"),
    ]
    if phase is not None:
        columns.append(zeroifnull(phase).cast("long").alias("phase"))
    chunks = save(
        docs.select("text", *columns).mapInArrow(tokenize, _CHUNKS_SCHEMA),
        length=avg("length"),
        strays=count_if(~col("topic").between(0, max(vocab_size, _MAX_PHASE))),
    )
    if chunks.metrics["strays"]:
        raise UsageError(f"phases must lie between 0 and {_MAX_PHASE}")
    doc_freqs = _document_frequencies(chunks.rows, vocab_size, dtype)
    idf = np.log1p((chunks.metrics["count"] - doc_freqs + 0.5) / (doc_freqs + 0.5))
    stats = _CorpusStats(idf.astype(np.float32), chunks.metrics["length"], dtype)
    # At most one row per token id or phase, so this is small enough to broadcast.
    key_offsets = compute_key_offsets(chunks.rows, "topic", col("length"))
    return (
        assign_weighted_partitions(
            chunks.rows, key_offsets, SHARD_TOKENS.of(docs), "row_id, start"
        )
        .groupBy("part")
        .applyInArrow(
            lambda shard: _pack_shard(shard, stats, sequence_length, max_query_terms),
            _PIECES_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate pieces into training-ready `ids` per `sequence_id`; `tokens` excludes padding.

    Sequences are padded to `sequence_length` unless their token count is a power of two.
    """
    ordered_ids = transform(
        sort_array(collect_list(struct("offset", "ids"))), lambda p: p.ids
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        aggregate(
            ordered_ids, lit(b""), lambda ids, piece_ids: concat(ids, piece_ids)
        ).alias("ids"),
    )
    padded = rpad("ids", 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = bit_count("tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def _split_into_chunks(
    docs: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Split documents into chunks of at most `max_length` tokens, so each fits in a sequence."""
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(chunk_counts))
    start = arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
    length = np.minimum(doc_lengths[doc_indices] - start, max_length)
    offsets = arrays.lengths_to_offsets(length)
    max_token_ids = np.maximum.reduceat(ids, offsets[:-1]).astype(np.int64)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "row_id": docs["row_id"].take(doc_indices),
            "start": start,
            "doc_tokens": doc_lengths[doc_indices],
            "length": length,
            "topic": (
                docs["phase"].take(doc_indices)
                if "phase" in docs.schema.names
                else max_token_ids
            ),
            "ids": arrays.to_binary(ids, offsets),
        }
    )


def _term_counts(
    ids: np.ndarray, offsets: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-row term frequencies as (row, term, count) arrays, sorted by row and term."""
    shift = vocab_size.bit_length()
    rows = np.arange(
        len(offsets) - 1, dtype=np.int32 if len(offsets) << shift < 2**31 else np.int64
    )
    pairs, counts = arrays.value_counts(
        np.repeat(rows << shift, np.diff(offsets)) | ids.astype(rows.dtype)
    )
    return pairs >> shift, (pairs & (2**shift - 1)).astype(ids.dtype), counts


def _document_frequencies(
    chunks: DataFrame, vocab_size: int, dtype: DTypeLike
) -> np.ndarray:
    """Count the chunks containing each term. Collects at most `vocab_size` rows to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in arrays.batch_by_weight(
                batch["length"].to_numpy(), _TOKENS_PER_BATCH
            ):
                _, term, _ = _term_counts(
                    *arrays.from_binary(batch["ids"][rows], dtype), vocab_size
                )
                doc_freqs += np.bincount(term, minlength=vocab_size)
        seen_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": seen_terms, "holders": doc_freqs[seen_terms]})

    partial_counts = chunks.select("length", "ids").mapInArrow(
        count_partition, "term long, holders long"
    )
    term, doc_freqs = (
        partial_counts.groupBy("term").agg(F.sum("holders")).toArrow().columns
    )
    return np.bincount(term.to_numpy(), doc_freqs.to_numpy(), vocab_size)


class _BM25Index:
    """A shard's BM25 weights: a forward index to build queries, an inverted index to score them."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, stats: _CorpusStats
    ) -> None:
        self._size = len(offsets) - 1
        row, self._term, term_freqs = _term_counts(ids, offsets, len(stats.idf))
        length_norm = _K1 * (1 - _B + _B * np.diff(offsets) / stats.mean_length)
        weights = (
            stats.idf[self._term]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm[row])
        )
        self._row_bounds = row.searchsorted(np.arange(self._size + 1))
        self._holders = np.bincount(self._term)
        self._term_starts = arrays.lengths_to_offsets(self._holders)
        # A term unique to one row can't match any other, so its query weight is zero.
        self._worth = weights * (self._holders[self._term] > 1)
        term_order = np.argsort(self._term, kind="stable")
        self._posted_rows = row[term_order]
        self._posted_weights = weights[term_order]

    def scores(self, seed: int, max_query_terms: int) -> np.ndarray:
        """Score every row against the seed row's highest-weighted terms."""
        seed_slice = slice(*self._row_bounds[seed : seed + 2])
        query = self._term[seed_slice]
        if len(query) > max_query_terms:
            query = query[
                np.argpartition(self._worth[seed_slice], -max_query_terms)[
                    -max_query_terms:
                ]
            ]
        postings = arrays.concat_ranges(self._term_starts[query], self._holders[query])
        return np.bincount(
            self._posted_rows[postings], self._posted_weights[postings], self._size
        )


def _pack_shard(
    shard: pa.Table, stats: _CorpusStats, sequence_length: int, max_query_terms: int
) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("topic", "row_id", "start")]
    )
    ids, chunk_offsets = arrays.from_binary(shard["ids"], stats.dtype)
    doc_codes = (
        shard["doc_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    index = _BM25Index(ids, chunk_offsets, stats)
    pieces = _fill_sequences(
        index, np.diff(chunk_offsets), doc_codes, sequence_length, max_query_terms
    )
    row, start_in_chunk, length, sequence, offset = np.array(list(pieces), np.int64).T
    packed_ids = ids[
        arrays.concat_ranges(chunk_offsets[row] + start_in_chunk, length)
    ].astype("<u4")
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(row),
            "row_id": shard["row_id"].take(row),
            "start": shard["start"].to_numpy()[row] + start_in_chunk,
            "length": length,
            "doc_tokens": shard["doc_tokens"].take(row),
            "sequence_id": (shard["part"][0].as_py() << 32) + sequence,
            "offset": offset,
            "ids": arrays.to_binary(packed_ids, arrays.lengths_to_offsets(length)),
        }
    )


def _fill_sequences(
    index: _BM25Index,
    lengths: np.ndarray,
    doc_codes: np.ndarray,
    capacity: int,
    max_query_terms: int,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Fill sequences greedily, yielding (row, start in row, length, sequence, offset) per piece."""
    remaining, is_short, seed, sequence = lengths.copy(), lengths < capacity, 0, 0

    def rank_neighbours(seed: int) -> Iterator[int]:
        """Yield the seed, then unpacked rows by score, with full rows and repeated doc ids last."""
        candidates = np.flatnonzero(is_short & (remaining > 0))
        score_order = np.argsort(
            -index.scores(seed, max_query_terms)[candidates], kind="stable"
        )
        ranked = np.append(seed, candidates[score_order])
        yield from ranked[np.sort(np.unique(doc_codes[ranked], return_index=True)[1])]
        yield from np.flatnonzero(remaining)

    while remaining[seed]:
        offset = 0
        for row in [seed] if remaining[seed] == capacity else rank_neighbours(seed):
            length = min(remaining[row], capacity - offset)
            yield row, lengths[row] - remaining[row], length, sequence, offset
            remaining[row] -= length
            offset += length
            if offset == capacity:
                break
        seed, sequence = (
            row if remaining[row] else (remaining > 0).argmax()
        ), sequence + 1
