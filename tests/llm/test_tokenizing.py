from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.comparing import sort_rows, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, table
from tidegate.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tidegate.llm.queries import encoded_documents, read_table
from tidegate.llm.tokenizing import DEFAULT_MODEL, PieceCodec, tokenize_documents
from tidegate.plans.scratch import Stored

FRAGMENTS = [
    *"a b ab the é ﬁ 😀 ▁ <s> <unk> <0x41> <sep> ā".split(),
    " ",
    " ",
    "   ",
    "\n",
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 14)) for seed in range(600)
]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark)


def encode_protobuf_field(field_number, value):
    """Encode a single field in the protobuf wire format."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    return encode_varint(field_number * 8) + encode_varint(value)


def build_model_proto(model_type, byte_fallback, normaliser, extra_pieces=()):
    texts = [
        "ab",
        "▁a",
        "th",
        "the",
        "▁the",
        "▁ab",
        "ba",
        *extra_pieces,
        *"▁abthefi<>s0x41",
    ]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("<sep>", 0.0, USER_DEFINED),
        *((f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)),
        *((text, -2 - rank**0.5, NORMAL) for rank, text in enumerate(texts, 2)),
    ]
    encoded_pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(encoded_pieces)
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, model_type)
            + encode_protobuf_field(35, byte_fallback),
        )
        + encode_protobuf_field(3, normaliser)
    )


def expected_rows(processor, documents):
    for doc_id, text in documents:
        token_ids = processor.encode(text or "")
        yield doc_id, len(token_ids), token_ids, True, processor.decode(token_ids) == (
            text or ""
        )


def test_token_ids_match_sentencepiece_full_text_encoding(spark, codec, processor):
    whitespace_texts = [f"a{' ' * length}b{' ' * length}" for length in range(70)]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate([*RANDOM_TEXTS, *whitespace_texts], 100),
    ]
    assert rows(tokenize_documents(table(spark, documents), codec)) == sort_rows(
        expected_rows(processor, documents)
    )


def test_sample_documents_round_trip(spark, sample_dir, codec, processor):
    documents = rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    encoded_df = Stored(encoded_documents(spark, sample_dir)).df
    assert rows(encoded_df) == list(expected_rows(processor, documents))
    assert (
        rows(encoded_df.select("doc_id", codec.decode(col("token_ids")))) == documents
    )


@pytest.mark.parametrize(
    ("model_type", "byte_fallback", "normaliser", "extra"),
    [
        (UNIGRAM, 1, encode_protobuf_field(4, 0), []),
        (
            UNIGRAM,
            0,
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec(),
            [],
        ),
        (UNIGRAM, 1, encode_protobuf_field(3, 0) + encode_protobuf_field(4, 0), []),
        (BPE, 0, b"", ["a▁"]),
    ],
    ids=[
        "unigram with bytes",
        "unigram with a character map",
        "no dummy prefix",
        "pieces that span words",
    ],
)
def test_model_variants_match_sentencepiece(
    spark, tmp_path, model_type, byte_fallback, normaliser, extra
):
    if len(normaliser) > 100:
        normaliser += (
            encode_protobuf_field(3, 1)
            + encode_protobuf_field(4, 1)
            + encode_protobuf_field(5, 1)
        )
    model_path = tmp_path / "hand written.model"
    model_path.write_bytes(
        build_model_proto(model_type, byte_fallback, normaliser, extra)
    )
    documents = list(enumerate(RANDOM_TEXTS))
    result_df = tokenize_documents(
        table(spark, documents).coalesce(2), PieceCodec(spark, f"file:{model_path}")
    )
    assert rows(result_df) == list(
        expected_rows(SentencePieceProcessor(model_file=str(model_path)), documents)
    )


def test_tokenizer_mismatch_fails_parity_check(spark, tmp_path, monkeypatch):
    model_path = tmp_path / "model"
    model_path.write_bytes(build_model_proto(BPE, 1, b"", ["he"]))
    mismatched_tokenizer = PieceModel(
        build_model_proto(BPE, 1, b"", ["eh"])
    ).tokenizer()
    monkeypatch.setattr(PieceModel, "tokenizer", lambda _: mismatched_tokenizer)
    documents_df = table(spark, enumerate(["ab he ab", "ab ba", "he", None])).coalesce(
        1
    )
    result_df = tokenize_documents(documents_df, PieceCodec(spark, str(model_path)))
    assert rows(result_df.select("doc_id", "parity")) == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_concatenating_words_out_of_order_fails_round_trip_check(spark):
    codec = PieceCodec(spark)
    original_encode = codec._worker._encoded
    codec._worker._encoded = lambda encoder, words, first: original_encode(
        encoder, words[::-1], first
    )
    for text, expected_round_trip in [("one two three", False), ("one two one", True)]:
        assert rows(
            tokenize_documents(table(spark, [(0, text)]), codec).select("round_trip")
        ) == [(expected_round_trip,)]


def test_decodes_stored_token_ids(spark, codec, processor):
    token_ids = processor.encode("Hello 😀 world")
    sequences = [token_ids, [1, *token_ids, 2], token_ids[1:], [*token_ids, 0], [], [2]]
    token_ids_df = spark.createDataFrame(
        [*enumerate(sequences), (6, None), (7, [None, *token_ids])],
        "n int, ids array<bigint>",
    )
    expected = [*map(processor.decode, sequences), "", "Hello 😀 world"]
    assert rows(token_ids_df.coalesce(1).select("n", codec.decode(col("ids")))) == list(
        enumerate(expected)
    )
    assert (
        spark.range(1).select(codec.decode(codec.encode(lit(" a  b ")))).first()[0]
        == " a  b "
    )


@pytest.mark.parametrize(
    "content", [b"", b"not a model", build_model_proto(BPE, 0, b"")[:-3]]
)
def test_rejects_corrupt_model(content):
    with pytest.raises(ValueError, match="SentencePiece model"):
        PieceModel(content)


def test_tokenize_documents_handles_empty_table(no_documents, codec):
    assert tokenize_documents(no_documents, codec).collect() == []
