"""Encode texts as token ids using a `tokenizers` file accessible to every executor."""

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from transitlake.llm import arrays
from transitlake.llm.text import Words

# Per-process token cache size, in bytes of words. Holds the first words seen, mostly common ones.
_CACHE_BYTES = 4 * 1024 * 1024
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# Latin letters followed by punctuation, excluding that used in contractions and special tokens.
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[!-&(-/:;?]*)$"
_BRACKETED = re.compile(r"[<\[]\S*")
_PROBE_TEXT = (
    f"  The THE the,\tÉtés?!\n\nIt's 1,204.5 (naïve)... 東京 x--y {_LETTERS} end. "
)


class Encoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    Many tokenizers ignore case and whitespace and never merge a word with trailing punctuation.
    For those, each distinct word is tokenized once, and purely alphabetic words are passed directly
    to the tokenizer's model. This fast path is several times faster.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known, (self._ids, self._bounds) = pa.array(
            [], pa.string()
        ), _unpack_token_ids([])
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._symbols = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        probe = pa.array([_PROBE_TEXT])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        ids_match = np.array_equal(self._by_words(probe)[0], self._whole(probe)[0])
        self._goes_by_words = ids_match and all(
            _BRACKETED.fullmatch(token.content) for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        return self._by_words(texts) if self._goes_by_words else self._whole(texts)

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _unpack_token_ids(list(map(self._tokenize, texts.to_pylist())))

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        letters, punctuation = pc.extract_regex(words.vocabulary, _PLAIN_WORD).flatten()
        parts = [
            pc.coalesce(pc.ascii_lower(letters), words.vocabulary),
            punctuation.fill_null(""),
        ]
        encoded = pa.concat_arrays(parts).dictionary_encode()
        part_tokens = self._look_up(encoded.dictionary)
        ids, bounds = _gather_token_ids(
            *part_tokens, encoded.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        ids, bounds = _gather_token_ids(ids, bounds[::2], words.codes)
        return ids, bounds[words.bounds]

    def _look_up(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for distinct words, tokenizing only the cache misses."""
        indices = pc.index_in(parts, self._known).fill_null(-1).to_numpy().copy()
        misses = parts.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(misses))
        ids, bounds = _unpack_token_ids(
            list(map(self._tokenize_word, misses.to_numpy(zero_copy_only=False)))
        )
        bounds = np.append(self._bounds, len(self._ids) + bounds[1:])
        ids = np.append(self._ids, ids)
        if self._known.nbytes < _CACHE_BYTES:
            self._known, self._ids, self._bounds = (
                pa.concat_arrays([self._known, misses]),
                ids,
                bounds,
            )
        return _gather_token_ids(ids, bounds, indices)

    def _tokenize_word(self, word: str) -> bytes:
        if word.isalpha() and (word.isascii() or max(word) <= _LETTERS[-1]):
            tokens = self._model.tokenize(word.translate(self._symbols))
            return array("I", [token.id for token in tokens]).tobytes()
        return self._tokenize(word)

    def _tokenize(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the per-process encoder, so that its token cache is reused across tasks."""
    return Encoder(path)


def _unpack_token_ids(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, packed), np.int64, len(packed))
    return np.frombuffer(b"".join(packed), np.uint32), arrays.lengths_to_offsets(
        sizes // 4
    )


def _gather_token_ids(
    ids: np.ndarray, bounds: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(bounds)[rows]
    return ids[arrays.concat_ranges(bounds[rows], lengths)], arrays.lengths_to_offsets(
        lengths
    )
