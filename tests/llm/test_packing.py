import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from tests.llm.corpus import frame, make_edge_case_rows
from transitlake.errors import UsageError
from transitlake.llm import queries
from transitlake.llm.packing import SHARD_TOKENS, assemble_sequences, pack_by_retrieval
from transitlake.llm.tokens import Encoder

TOPICS = [
    "apple banana cherry grape lemon mango peach plum melon orange".split(),
    "engine piston clutch brake wheel tyre gear motor diesel petrol".split(),
    "violin piano cello flute drum guitar organ harp trumpet choir".split(),
]


def tokenize_texts(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def group_contiguous_pieces(
    pieces: list, key_col: str, offset_col: str
) -> dict[int, list]:
    """Group pieces by document or sequence and assert that each group's offsets are contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        end_offsets = accumulate(piece.length for piece in group)
        assert [piece[offset_col] for piece in group] == [0, *end_offsets][:-1]
    return groups


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_random_text(name):
    rng = random.Random(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [*"aJsÉßİΣς'.,!-<|>7 \t\n  \x1č́東𝒳\0", " ", "The", "'ll", "..."]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    ids, offsets = Encoder(path).encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == tokenize_texts(path, texts)


def test_each_sample_token_is_packed_exactly_once(
    spark, sample, documents, tokenizer_path
):
    pieces = queries.retrieval_packing(spark, sample).collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc, ids in zip(
        documents, tokenize_texts(tokenizer_path, [doc[1] for doc in documents])
    ):
        ids = np.array([*ids, 2], "<u4")
        assert sum(piece.length for piece in by_document[doc[0]]) == len(ids)
        for piece in by_document[doc[0]]:
            assert piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : piece.start + piece.length]
            )
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    min_length, *other_lengths = sorted(
        sum(piece.length for piece in sequence) for sequence in sequences
    )
    assert min_length > 0 and set(other_lengths) == {4096}


def test_edge_case_rows_round_trip_through_sequences(spark, configure, tokenizer_path):
    configure({SHARD_TOKENS.key: 20_000})
    docs = make_edge_case_rows()
    packed = pack_by_retrieval(
        frame(spark, docs), tokenizer_path, 70_000, sequence_length=96
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 0, 96).collect()
    }
    restored = Counter()
    for pieces in group_contiguous_pieces(packed.collect(), "row_id", "start").values():
        parts = (
            sequences[p.sequence_id].ids[4 * p.offset :][: 4 * p.length] for p in pieces
        )
        restored[pieces[0].doc_id, *np.frombuffer(b"".join(parts), "<u4").tolist()] += 1
    expected = zip(docs, tokenize_texts(tokenizer_path, [text for _, text in docs]))
    assert restored == Counter((doc_id, *ids, 70_000) for (doc_id, _), ids in expected)
    for row in sequences.values():
        assert len(row.ids) == 4 * (row.tokens if row.tokens.bit_count() == 1 else 96)


def test_packing_groups_related_documents_and_separates_duplicates(
    spark, tokenizer_path
):
    rng = random.Random(7)
    docs = [
        (i, " ".join(rng.choices(TOPICS[i % 3], k=rng.randrange(8, 20))))
        for i in range(300)
    ]
    pieces = pack_by_retrieval(
        frame(spark, docs + docs[:90]), tokenizer_path, 2, 64
    ).collect()
    by_sequence = group_contiguous_pieces(pieces, "sequence_id", "offset")
    sequences = [
        [piece.doc_id for piece in sequence] for sequence in by_sequence.values()
    ]
    # Topics mix only when one is exhausted. Random packing would mix them in nearly every sequence.
    assert sum(len({doc_id % 3 for doc_id in ids}) > 1 for ids in sequences) <= 2 * len(
        TOPICS
    )
    assert all(len(set(ids)) == len(ids) for ids in sequences[:-1])


def test_shard_of_empty_texts_is_packed_without_gaps(spark, tokenizer_path):
    docs = spark.range(100 * 4096).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, '', NULL) AS text"
    )
    pieces = pack_by_retrieval(docs, tokenizer_path, 2).toArrow()
    assert sorted(pieces["doc_id"].to_pylist()) == list(range(100 * 4096))
    assert list(Counter(pieces["sequence_id"].to_pylist()).values()) == [4096] * 100


def test_rejects_unbounded_phase_values(spark, tokenizer_path):
    with pytest.raises(UsageError):
        pack_by_retrieval(
            frame(spark, [(1, "a")]), tokenizer_path, 2, phase=xxhash64("doc_id")
        )


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert pack_by_retrieval(frame(spark, []), tokenizer_path, 2).count() == 0
