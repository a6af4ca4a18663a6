"""Test tokenization with a synthetic unigram model's scores against SentencePiece."""

import random
import struct
from itertools import product

import pytest
import sentencepiece

from runrate.llm import segmentation
from runrate.llm.lattice import load_vocabulary
from runrate.llm.token_counts import count_tokens
from tests.llm.corpora import collect_by_doc_id, documents

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6
# Protobuf-encoded settings for a unigram model with byte fallback that preserves all whitespace.
UNIGRAM = b"\x18\x01"
BYTE_FALLBACK = b"\x98\x02\x01"
KEEP_BLANKS = b"\x20\x00"

RNG = random.Random(8)
TEXTS = ["".join(RNG.choices("aabbc é", k=RNG.randint(0, 60))) for _ in range(300)]


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
    return field(
        1,
        field(1, piece.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
    )


@pytest.fixture(scope="module")
def model_file(tmp_path_factory) -> str:
    rng = random.Random(2)
    words = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    pieces = ["▁", *words, *(f"▁{word}" for word in words)]
    proto_fields = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
        *(encode_piece(piece, rng.uniform(-12, -2), NORMAL) for piece in pieces),
        field(2, UNIGRAM + BYTE_FALLBACK),
        field(3, KEEP_BLANKS),
    ]
    model_path = tmp_path_factory.mktemp("unigram") / "made_up.model"
    model_path.write_bytes(b"".join(proto_fields))
    return str(model_path)


def test_token_counts_match_sentencepiece(spark, model_file):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    counts_df = count_tokens(documents(spark, TEXTS), load_vocabulary(model_file))
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        len(ids) for ids in processor.encode(TEXTS)
    ]


def test_sentencepiece_decodes_sampled_ids(spark, model_file):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoded_df = segmentation.encode(
        documents(spark, TEXTS), load_vocabulary(model_file)
    )
    sampled_ids = collect_by_doc_id(encoded_df, "token_ids")
    assert [processor.decode(ids) for ids in sampled_ids] == TEXTS
    assert sampled_ids != processor.encode(TEXTS)
