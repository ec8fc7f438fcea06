"""Tests for tokenization and sequence packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wattshed.llm import queries, tokenizing
from wattshed.llm.packing import Packer, PackingConfig, Piece, assemble_sequences, pack
from wattshed.llm.tokenizing import Encoder, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(queries.VOCABULARY_FILE)


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def make_pieces(lengths):
    return [
        Piece(doc_id, 0, length, pack_token_ids(range(length)))
        for doc_id, length in enumerate(lengths)
    ]


def sequence_lengths(pieces):
    length_by_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == length_by_sequence[piece.sequence_id] and piece.length > 0
        )
        length_by_sequence[piece.sequence_id] += piece.length
    return sorted(length_by_sequence.values())


@pytest.mark.parametrize("name", [queries.VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 100)
    encoder = Encoder(read_vocabulary(name))
    for texts in (
        EDGE_CASE_TEXTS[:3],
        EDGE_CASE_TEXTS[:-1],
        EDGE_CASE_TEXTS,
        [" ", "two Words  "],
    ):
        token_ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = reference_token_ids(read_vocabulary(name), texts)
        assert [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(PackingConfig(10, 2, max_padding=2), limit=2)
    closed_windows = [
        [piece.length for piece in window.pieces]
        for window in packer.pack(make_pieces([6, 7, 2, 5, 4]))
    ]
    assert closed_windows == [[7, 2], [6, 4]]
    assert [window.room for window in packer.windows] == [5]


@settings(
    database=None,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 6), st.integers(0, 4))
def test_open_windows_and_padding_are_bounded(lengths, max_open_windows, max_padding):
    packer, windows = (
        Packer(PackingConfig(20, 2, max_padding=max_padding), max_open_windows),
        [],
    )
    for piece in make_pieces(lengths):
        windows += packer.pack([piece])
        assert len(packer.windows) <= max_open_windows
    windows += packer.drain()
    assert sum(window.room > max_padding for window in windows) <= 1
    assert all(window.room >= 0 for window in windows)
    packed_pieces = sorted(piece for window in windows for piece in window.pieces)
    assert b"".join(piece.ids for piece in packed_pieces) == b"".join(
        piece.ids for piece in make_pieces(lengths)
    )


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    rows = [
        *make_edge_case_rows(),
        *((200 + n, generate_text(n, n % 90), None) for n in range(300)),
    ]
    pieces = pack(
        documents(spark, rows, 20),
        vocabulary,
        PackingConfig(256, 2, open_windows=3, max_padding=4),
    )
    piece_rows = pieces.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces, 256).collect()
    }
    reconstructed = defaultdict(bytes)
    for piece in sorted(piece_rows, key=lambda piece: piece.start):
        assert 4 * piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    expected = reference_token_ids(vocabulary, [text for _, text, _ in rows])
    assert reconstructed == {
        row[0]: pack_token_ids([*token_ids, 2])
        for row, token_ids in zip(rows, expected)
    }
    assert {len(token_bytes) for token_bytes in sequences.values()} == {4 * 256}
    assert sequence_lengths(piece_rows)[2] >= 252


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "a b", None), (1, "a b", None), (None, "a b", None)]],
    ids=["none", "odd"],
)
def test_packs_all_rows_including_duplicate_and_null_ids(spark, vocabulary, rows):
    piece_rows = pack(
        documents(spark, rows), vocabulary, PackingConfig(64, 2)
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in piece_rows) == Counter(
        (row[0], 3) for row in rows
    )


def test_query_has_correct_checksums_and_bounded_padding(
    spark, tiny_tables, vocabulary
):
    docs = queries.read_corpus(spark, tiny_tables).collect()
    token_ids_by_doc = {
        doc.doc_id: [*token_ids, 2]
        for doc, token_ids in zip(
            docs, reference_token_ids(vocabulary, [doc.text for doc in docs])
        )
    }
    piece_rows = queries.packed_sequences(spark, tiny_tables).collect()
    for piece in piece_rows:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[piece.start : piece.start + piece.length])
        )
    lengths = sequence_lengths(piece_rows)
    assert (
        sum(lengths) == sum(map(len, token_ids_by_doc.values()))
        and 4080 <= lengths[1] <= lengths[-1] <= 4096
    )
