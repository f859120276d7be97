"""Test token ids, byte spans and decoded texts against the sentencepiece library."""

import hashlib
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from salesmart.llm.queries import PIECE_MODEL, piece_round_trip
from salesmart.llm.tokens import decode_pieces, encode_pieces
from salesmart.llm.tokens.piece_model import PieceModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    read_corpus_texts,
    table,
    get_tokenizer_path,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    length_varint = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)] + [
        len(payload) >> 21
    ]
    return bytes([field_number << 3 | 2, *length_varint]) + payload


def get_byte_spans(processor, text):
    spans = processor.encode(text, out_type="offset_mapping")["offsets"]
    return [
        (len(text[:start].encode()), len(text[:end].encode())) for start, end in spans
    ]


def assert_encodes_like_library(model_proto):
    rng = random.Random(10)
    alphabet = [
        *"ab the  \t\n▁éﬁＡ㍿𓀀¨",
        "́",
        "​",
        "\x01",
        "\0",
        "ｶ",
        "ﾞ",
        "ᄀ",
        "ᅡ",
        "ᆨ",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-2]]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2000)]
    processor = SentencePieceProcessor(model_proto=model_proto)
    *columns, offsets = PieceModel(model_proto).encode(pa.array(texts))
    for text, ids, starts, ends in zip(
        texts, *(np.split(column, offsets[1:-1]) for column in columns), strict=True
    ):
        assert ids.tolist() == processor.encode(text), repr(text)
        assert list(zip(starts, ends)) == get_byte_spans(processor, text), repr(text)


def test_ids_and_spans_without_character_map():
    assert_encodes_like_library(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize(("dummy_prefix", "squeeze_spaces"), [(1, 1), (1, 0), (0, 1)])
def test_ids_and_spans_with_precompiled_character_map(
    rule, dummy_prefix, squeeze_spaces
):
    spec = SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
    whitespace_options = bytes([0x18, dummy_prefix, 0x20, squeeze_spaces, 0x28, 1])
    assert_encodes_like_library(
        Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
        + encode_protobuf_field(3, spec + whitespace_options)
    )


def test_unknown_piece_span_covers_all_replaced_characters():
    # Synthetic unigram model without byte fallback. Piece type 2 is UNKNOWN and type 1 is NORMAL.
    pieces = [("<unk>", 2), *((piece, 1) for piece in ("▁", "a", "b", "ab", "▁the"))]
    entries = (
        encode_protobuf_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, -1.0, 0x18, piece_type)
        for piece, piece_type in pieces
    )
    assert_encodes_like_library(
        b"".join(encode_protobuf_field(1, entry) for entry in entries)
    )


def test_corpus_matches_sentencepiece(spark, generated, library):
    def compute_digests(ids):
        return (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        )

    encoded = [
        (doc_id, library.encode(text, add_eos=True))
        for doc_id, text in read_corpus_texts(generated)
    ]
    assert_rows(
        piece_round_trip(spark, generated),
        [(doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], make_edge_case_rows()])
def test_handles_edge_cases_and_empty_input(spark, library, rows):
    encoded = encode_pieces(
        table(spark, rows), get_tokenizer_path(PIECE_MODEL), add_bos=True
    )
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert_rows(encoded.select("doc_id", "ids"), expected)
    assert_rows(
        decode_pieces(encoded, get_tokenizer_path(PIECE_MODEL)),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected],
    )
    for row in encoded.collect():
        text_bytes = (dict(rows)[row.doc_id] or "").encode()
        assert (
            b"".join(text_bytes[start:end] for start, end in zip(row.starts, row.ends))
            == text_bytes
        )


def test_decode_handles_null_empty_and_out_of_range_ids(spark, library):
    encoded = spark.createDataFrame(
        [(1, None), (2, []), (3, [264, None, -1, 10**12])],
        "doc_id long, ids array<long>",
    )
    assert_rows(
        decode_pieces(encoded, get_tokenizer_path(PIECE_MODEL)),
        [(1, ""), (2, ""), (3, library.decode([264, 0, 0]))],
    )
