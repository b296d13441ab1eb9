"""Text utilities shared by the operators: content keys, word splitting and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, sha2, substring, unhex

from transitlake.llm.arrays import lengths_to_offsets, batch_by_weight, release_memory

# Tasks process text in chunks of this size to bound their memory usage.
CHUNK_BYTES = 2 * 1024 * 1024

# Odd 64-bit multipliers, from the golden ratio and the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_key() -> Column:
    """Return the first 128 bits of the SHA-256 of `text`, used as a deduplication key."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("key")


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of bounded size, with nulls replaced by empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    for rows in batch_by_weight(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield rows, texts[rows]
    release_memory()


def is_word_byte(content: bytes) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, tab through carriage return)."""
    values = np.frombuffer(content, np.uint8)
    return (values != 0x20) & ((values < 0x09) | (values > 0x0D))


def count_words(text: Column) -> Column:
    """Return the word count, or 0 for null. This is many times faster than a regular expression."""

    def count(content: bytes | None) -> int:
        in_word = is_word_byte(b" " + (content or b""))
        return np.count_nonzero(in_word[1:] > in_word[:-1])

    @arrow_udf("long")
    def word_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (count(text.as_py()) for text in texts.cast(pa.binary())), pa.int64()
        )

    return word_counts(text)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of several texts: a ragged array of `codes` into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Words:
        split = pc.ascii_split_whitespace(texts)
        encoded = split.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = lengths_to_offsets(split.value_lengths().to_numpy())
        # Drop the empty strings produced by leading or trailing whitespace.
        empty_positions = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        bounds -= empty_positions.searchsorted(bounds)
        return Words(encoded.dictionary, np.delete(codes, empty_positions), bounds)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each position to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )

    def hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the `length` words at each position, truncated at end of text."""
        prefix_sums, inverse_powers = self._polynomial
        ends = np.arange(len(self.codes)) + np.minimum(self.room, length)
        values = (prefix_sums[ends] - prefix_sums[:-1]) * inverse_powers
        values = (values ^ (values >> 32)) * np.uint64(_HASH_MIX_MULTIPLIER)
        return values ^ (values >> 32)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.codes), base, np.uint64))

        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            word_hashes[self.codes] * compute_powers(_HASH_BASE), out=prefix_sums[1:]
        )
        return prefix_sums, compute_powers(pow(_HASH_BASE, -1, 2**64))
