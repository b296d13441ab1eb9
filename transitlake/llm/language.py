"""Compression-based language identification: pick the language that compresses a text best.

Each language has a Zstandard raw-content dictionary made of sample text. The input is compressed
with each dictionary in short chunks, so that a long text can't act as its own dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    substring,
    transform,
    xxhash64,
)

from transitlake.errors import UsageError
from transitlake.llm.text import iter_text_chunks

UNDETERMINED = "und"
# Having more labels than there are written languages suggests that the wrong column was used.
_MAX_LANGUAGES = 10_000
_PASSAGE_BYTES = 256
# Sample this multiple of a dictionary's capacity, since duplicate passages are dropped afterwards.
_OVERSAMPLING_FACTOR = 4
_PIECE_BYTES = 1024
# Without this padding, very short texts would be stored uncompressed and all languages would tie.
_TAIL_PADDING = bytes(32)
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one compression dictionary per language."""

    dictionaries: dict[str, bytes]

    @staticmethod
    def fit(docs: DataFrame, dictionary_bytes: int = 128 * 1024) -> LanguageModel:
        """Fit a model on `text` and `lang`, skipping rows where either is null or empty.

        The sample is capped at `dictionary_bytes` per language. It consists of short passages
        sampled uniformly by hash from all parts of all documents. Duplicates count only once.
        """
        labelled_df = docs.filter("lang <> '' AND text <> ''").selectExpr(
            "lang", "binary(text) AS text", "xxhash64(text) AS seed"
        )
        num_passages = ceil(length("text") / _PASSAGE_BYTES).alias("passages")
        distinct_df = labelled_df.select("lang", "seed", num_passages).distinct()
        passage_counts = (
            distinct_df.groupBy("lang").agg(F.sum("passages")).take(_MAX_LANGUAGES + 1)
        )
        if len(passage_counts) > _MAX_LANGUAGES:
            raise UsageError(f"lang has more than {_MAX_LANGUAGES} values")
        if not passage_counts:
            return LanguageModel({})

        max_passages = max(dictionary_bytes // _PASSAGE_BYTES, 1)
        languages, fractions = zip(
            *(
                (lang, _OVERSAMPLING_FACTOR * max_passages / count)
                for lang, count in passage_counts
            )
        )
        sample_fraction = map_from_arrays(lit(list(languages)), lit(list(fractions)))[
            col("lang")
        ]
        sampled_starts = F.filter(
            sequence(lit(1), length("text"), lit(_PASSAGE_BYTES)),
            lambda start: pmod(xxhash64("seed", start), 2**48)
            < sample_fraction * 2**48,
        )
        passages = transform(
            sampled_starts, lambda start: substring("text", start, _PASSAGE_BYTES)
        )
        sample_window = Window.partitionBy("lang").orderBy(
            xxhash64("passage"), "passage"
        )
        sample_df = (
            labelled_df.select("lang", explode(passages).alias("passage"))
            .distinct()
            .withColumn("lot", row_number().over(sample_window))
            .filter(col("lot") <= max_passages)
        )
        passages_by_lang = {}
        for lang, passage, _ in sorted(
            sample_df.collect(), key=lambda row: (row.lang, row.lot)
        ):
            passages_by_lang.setdefault(lang, []).append(
                passage.decode(errors="ignore")
            )
        contents = _normalize_texts(
            pa.array(map(" ".join, passages_by_lang.values()), pa.string())
        )
        return LanguageModel(dict(zip(passages_by_lang, contents)))

    def predict(self, text: Column | str, min_margin: float = 0.02) -> Column:
        """Return a struct of `lang_pred`, `score` and `rejected`, based only on the full text.

        `score` is the fraction of bytes that the best language saves over the runner-up, and a text
        is `rejected` if it scores below `min_margin`. Ties go to the first language by name and
        score 0; a single-language model scores 1. Text that is null or has no letters is rejected
        as `und` with a score of 0, as is every text if the model is empty.
        """
        labels = np.array([*self.dictionaries, UNDETERMINED])

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def identify(texts: pa.Array) -> pa.Array:
            compressors = [
                _build_compressor(content) for content in self.dictionaries.values()
            ]
            best_idx = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            for row_slice, chunk in iter_text_chunks(texts) if compressors else ():
                has_letter = pc.match_substring_regex(chunk, r"\pL")
                row_indices = row_slice.start + np.flatnonzero(
                    has_letter.to_numpy(zero_copy_only=False)
                )
                for row_idx, content in zip(
                    row_indices, _normalize_texts(chunk.filter(has_letter))
                ):
                    best_idx[row_idx], scores[row_idx] = _find_best_compressor(
                        content, compressors
                    )
            columns = [labels[best_idx], scores, (best_idx < 0) | (scores < min_margin)]
            return pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "rejected"]
            )

        return identify(text)


def drop_unidentified(docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
    """Fit a model on `docs` and drop the rows it rejects, preserving all columns.

    Duplicate rows are kept or dropped together, and empty input yields an empty result.
    """
    return docs.filter(~LanguageModel.fit(docs).predict("text", min_margin)["rejected"])


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize texts to lowercase words separated by single spaces.

    Digits, markup and layout carry no language signal.
    """
    contents = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" %b " % b" ".join(content.translate(_LETTERS_ONLY).split())
        for content in contents
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Use a low `min_match`, since matches of one or two syllables are what distinguish languages.
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_PIECE_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _find_best_compressor(
    content: bytes, compressors: list[zstandard.ZstdCompressor]
) -> tuple[int, float]:
    """Return the index of the best compressor and its relative size saving over the runner-up."""
    starts = range(0, len(content), _PIECE_BYTES)
    chunks = [content[start : start + _PIECE_BYTES] for start in starts]
    chunks[-1] += _TAIL_PADDING
    sizes = [
        sum(map(len, map(compressor.compress, chunks))) for compressor in compressors
    ]
    best_size, runner_up_size, *_ = sorted([*sizes, np.inf])
    return sizes.index(best_size), 1 - best_size / runner_up_size
