import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import row_multiset, documents, edge_case_rows, random_text
from tidemark.llm.packing import (
    CostModel,
    assemble_sequences,
    pack_documents,
    assign_to_sequences,
)
from tidemark.llm.queries import packing_report
from tidemark.llm.tokens import default_vocabulary_path, load_encoder

TEXT_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0 　 'aé7!日😀<—",
    "'s",
    "'ll",
    " the",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(default_vocabulary_path())


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder(pa.chunked_array([texts], pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def assert_contiguous_packing(pieces: list, capacity: int) -> int:
    """Assert that each sequence is filled contiguously and within capacity. Return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=1_000)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_token_ids_match_across_unicode_scripts(tokenizer, encoder):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 16),
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[i : i + 256])
        for i in range(0, len(code_points), 256)
    ]
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encodes_very_long_whitespace_runs(tokenizer, encoder):
    text = "a" + " \n" * 600_000 + "b"
    assert encode_texts(encoder, [text]) == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_supports_other_vocabulary_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  words", add_special_tokens=False).ids
    )
    assert encode_texts(load_encoder(path), ["Two  words", ""]) == [expected, []]


def test_selects_sequence_by_lowest_cost_not_free_capacity():
    def get_last_row_sequence(cost_model: CostModel) -> int:
        return next(
            piece.sequence
            for piece in assign_to_sequences([10, 6, 6, 3], 16, cost_model)
            if piece.row == 3
        )

    assert get_last_row_sequence(CostModel(linear=1, quadratic=0)) == 0
    assert get_last_row_sequence(CostModel(linear=1, quadratic=1)) == 1


def test_packing_edge_cases_is_lossless_and_order_independent(spark, tokenizer):
    rows = edge_case_rows() + [
        (doc_id, random_text(doc_id % 9, doc_id % 40)) for doc_id in range(200)
    ]
    packed = pack_documents(documents(spark, rows), capacity=64, shard_bytes=100_000)
    pieces = packed.collect()
    assert (
        assert_contiguous_packing(pieces, 64) * 64
        - sum(piece.length for piece in pieces)
        < 5 * 64
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    reordered = documents(spark, rows[::-1]).repartition(3)
    assert row_multiset(
        pack_documents(reordered, capacity=64, shard_bytes=100_000)
    ) == Counter(map(tuple, pieces))


def test_sequences_contain_ordered_pieces_followed_by_padding(spark):
    rows = [
        (None, None),
        (1, ""),
        *((doc_id, random_text(doc_id, doc_id)) for doc_id in range(30)),
    ]
    pieces = pack_documents(documents(spark, rows), capacity=64)
    expected = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.offset):
        expected[piece.sequence_id].append(piece)

    sequences = assemble_sequences(pieces, capacity=64, pad_id=70_000).collect()
    assert len(sequences) == len(expected) and any(
        sequence.n_tokens < 64 for sequence in sequences
    )
    for sequence in sequences:
        sequence_pieces = expected[sequence.sequence_id]
        ids = np.frombuffer(
            b"".join(piece.ids for piece in sequence_pieces), "<u4"
        ).tolist()
        assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [70_000] * (
            64 - len(ids)
        )
        assert [*zip(sequence.doc_ids, sequence.lengths)] == [
            (piece.doc_id, piece.length) for piece in sequence_pieces
        ]
    with pytest.raises(Exception, match="more than 32 tokens"):
        assemble_sequences(pieces, capacity=32).collect()


def test_empty_table(spark):
    pieces = pack_documents(documents(spark, []))
    assert not pieces.collect() and not assemble_sequences(pieces).collect()


def test_report_covers_every_token_once_with_minimal_padding(
    spark, realistic, tokenizer
):
    docs = pq.read_table(f"{realistic}/documents.parquet").to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for doc in docs
    }
    pieces = packing_report(spark, realistic).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        packed_counts.total() / (1024 * assert_contiguous_packing(pieces, 1024)) > 0.998
    )
