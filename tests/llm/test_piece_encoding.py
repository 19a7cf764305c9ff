from __future__ import annotations

import random
import struct
from itertools import cycle, islice

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from casklake.llm import piece_encoding, queries
from casklake.llm.piece_encoding import Decoder, Encoder
from casklake.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from casklake.llm.viterbi import StreamingViterbi
from casklake.operators.frames import create_small_df
from tests.llm.texts import create_documents_df, collect_sorted_by_id, read_sample_table
from tests.support import get_query_plan

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a" * 300,
    "=" * 77 + " " * 50,
    "tab\tline\n\0",
]
EDGE_CASE_TEXTS += ["🦘🦘 é ﬁ Ａ 梦", f"a{SPACE_MARK}b"]


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model(
    model: PieceModel, extra_piece_type: PieceType = PieceType.CONTROL
) -> bytes:
    """Build a serialized unigram model without byte fallback. Its synthetic scores sum without rounding error."""
    rng = random.Random(3)
    pieces = [
        (piece.text, piece.kind)
        for piece in model.pieces
        if piece.kind != PieceType.BYTE
    ] + [("<extra>", extra_piece_type)]
    scores = [b"\x15" + struct.pack("<f", -rng.randint(4, 12)) for _ in pieces]
    records = [
        field(1, text.replace(" ", SPACE_MARK).encode()) + bytes([0x18, piece_type])
        for text, piece_type in pieces
    ]
    return b"".join(field(1, record + score) for record, score in zip(records, scores))


@pytest.fixture(scope="module", params=["bpe", "unigram", "normalizing unigram"])
def coders(request, piece_model):
    serialized = (
        piece_model.serialized
        if request.param == "bpe"
        else make_unigram_model(piece_model)
    )
    if request.param == "normalizing unigram":
        flags = {
            "add_dummy_prefix": True,
            "escape_whitespaces": True,
            "remove_extra_whitespaces": True,
        }
        serialized += sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc", **flags
        ).serialized_model_proto()
    model = PieceModel.parse(serialized)
    return (
        Encoder(model),
        Decoder(model),
        sentencepiece.SentencePieceProcessor(model_proto=serialized),
    )


def test_encode_and_decode_match_sentencepiece(coders, data_root):
    encoder, decoder, reference = coders
    texts = EDGE_CASE_TEXTS + [
        doc["text"]
        for doc in read_sample_table(str(data_root / "sf0.001"), "documents")
    ]
    ids = encoder.encode(texts)
    assert ids.to_pylist() == reference.encode(texts)
    assert decoder.decode(ids) == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text(max_size=30) | st.text("aeinrst -=\n", max_size=120))
def test_encode_matches_sentencepiece_for_arbitrary_text(coders, text):
    encoder, _, reference = coders
    assert encoder.encode([text]).to_pylist() == [reference.encode(text)]


@pytest.mark.parametrize("is_bpe", [True, False])
def test_user_defined_pieces_match_sentencepiece(piece_model, is_bpe):
    # Synthetic user-defined symbols. Some overlap each other or learned pieces, or span word boundaries.
    symbols = [
        "<turn>",
        "<turn>>",
        "n><",
        "\n\n",
        f"end.{SPACE_MARK}of",
        f"{SPACE_MARK}[x]",
        "natio",
    ]
    serialized_symbols = b"".join(
        field(1, field(1, symbol.encode()) + bytes([0x18, PieceType.USER_DEFINED]))
        for symbol in symbols
    )
    serialized = (
        piece_model.serialized if is_bpe else make_unigram_model(piece_model)
    ) + serialized_symbols
    model = PieceModel.parse(serialized)
    reference = sentencepiece.SentencePieceProcessor(model_proto=serialized)

    rng = random.Random(4)
    fragments = [
        "<turn>",
        "<turn",
        ">",
        "<",
        "\n",
        " ",
        "the end.",
        " of",
        "[x]",
        " nation",
        "natio",
        "n><",
        "梦",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(1000)]
    ids = Encoder(model).encode(texts)
    assert ids.to_pylist() == reference.encode(texts)
    assert Decoder(model).decode(ids) == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]
    assert set(reference.piece_to_id(symbols)) <= set(ids.flatten().to_pylist())


def test_streaming_viterbi_encodes_infinite_word_with_bounded_lookahead(piece_model):
    consumed_chars = []

    def generate_infinite_word():
        for character in cycle("thereisnospaceinthisinterminablestream"):
            consumed_chars.append(character)
            yield character

    encoded_length = 0
    max_piece_length = max(len(piece.text) for piece in piece_model.pieces)
    for token_id in islice(
        StreamingViterbi(piece_model).stream(generate_infinite_word()), 2000
    ):
        encoded_length += len(piece_model.pieces[token_id].text)
        assert len(consumed_chars) - encoded_length <= 2 * max_piece_length


def test_documents_round_trip_through_token_ids(spark, piece_model):
    texts = [None, "word " * 50_000, *EDGE_CASE_TEXTS]
    encoded_df = piece_encoding.encode(create_documents_df(spark, texts), piece_model)
    rows = collect_sorted_by_id(
        encoded_df.withColumn("decoded", piece_encoding.decode("ids", piece_model))
    )
    assert [row.decoded for row in rows] == [*texts[:-1], "a b"]
    assert [row.round_trip for row in rows] == [True] * (len(texts) - 1) + [False]
    assert [(row.ids, row.n_tokens) for row in rows if not row.text] == [
        (None, 0),
        ([], 0),
    ]


def test_decode_handles_control_ids_and_invalid_input(spark, piece_model):
    word_id = Encoder(piece_model).encode(["the"])[0][0].as_py()
    invalid_byte_id = piece_model.byte_ids[0xFF]
    ids_df = create_small_df(
        spark,
        [([1, word_id, word_id, 2],), ([None, -5, 10**6],), ([invalid_byte_id],)],
        "ids array<int>",
    )
    decoded = ids_df.select(piece_encoding.decode("ids", piece_model)).collect()
    assert [text for (text,) in decoded] == ["the the", " ⁇ " * 3, "�"]


def test_parse_rejects_unsupported_piece_type(piece_model):
    with pytest.raises(ValueError, match="supported"):
        PieceModel.parse(make_unigram_model(piece_model, PieceType.UNUSED))


def test_piece_ids_query_encodes_once_and_round_trips(spark, data_root):
    result_df = queries.piece_ids(spark, str(data_root / "sf0.001"))
    assert get_query_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(result_df)
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 0
        for row in result_df.collect()
    )
