"""Tests that the transducer-based tokenizer encodes and decodes identically to the ``sentencepiece`` package."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, random_text, add_conflicting_columns
from tillstar.errors import RequestError
from tillstar.llm.pieces import DEFAULT_MODEL, compile_model, decode, encode, load_model
from tillstar.llm.queries import sentencepiece_tokens
from tillstar.llm.tables import read_corpus_table

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "\n\t",
    "<s></s><unk><0x41>",
    "a▁b",
    "🦩🦩 x",
    "\0",
    "ﬁ Ａ①e\u0301",
    "梦の中",
    "=" * 77,
]


def shipped_model():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )


def unigram_variant():
    """Build a unigram variant of the default model: random log probabilities, NFKC normalisation, no byte fallback."""
    proto, rng = shipped_model(), random.Random(1)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    del proto.pieces[3:259]
    for entry in proto.pieces[3:]:
        entry.score = -rng.randrange(2000, 15000) / 1024
    nfkc_spec = NormalizerSpec.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    )
    proto.normalizer_spec.precompiled_charsmap = nfkc_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    return proto


@pytest.fixture(scope="module", params=[shipped_model, unigram_variant])
def pair(request):
    proto = request.param()
    return compile_model(proto), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


@pytest.fixture(scope="module")
def model():
    return load_model()


def assert_tokenizers_match(tokenizers, texts):
    tokenizer, reference = tokenizers
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == reference.encode(texts)
    assert tokenizer.decode(token_ids).to_pylist() == [
        reference.decode(row) for row in token_ids.to_pylist()
    ]


def test_matches_reference_on_edge_cases_and_repeated_characters(pair):
    assert_tokenizers_match(
        pair,
        [
            *EDGE_CASE_TEXTS,
            *(character * count for character in " a-" for count in range(50)),
        ],
    )


def test_matches_reference_on_random_piece_sequences(pair):
    rng = random.Random(2)
    pieces = [entry.piece.replace("▁", " ") for entry in shipped_model().pieces[259:]]
    assert_tokenizers_match(
        pair, [*pieces, *("".join(rng.choices(pieces, k=8)) for _ in range(3000))]
    )


@settings(deadline=None, max_examples=50, derandomize=True)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_matches_reference_on_arbitrary_unicode(pair, texts):
    assert_tokenizers_match(pair, texts)


def test_round_trip_with_nulls_duplicates_long_text_and_conflicting_columns(
    spark, model
):
    rows = [
        (1, None),
        (2, ""),
        *[(3, " twice\n")] * 2,
        (4, random_text(500_000, seed=3)),
        (None, "a" * 20_000),
    ]
    encoded_df = encode(
        add_conflicting_columns(
            spark.createDataFrame(rows, DOCS_SCHEMA), "n_tokens", "0"
        ),
        model,
        keep_text=False,
    )
    assert collect_sorted_rows(decode(encoded_df, model), "doc_id", "text", "`0`") == [
        (*row, "mine") for row in rows
    ]


def test_round_trip_verification_flags_literal_whitespace_marker(spark, model):
    docs = spark.createDataFrame(
        [(1, "a b"), (2, "a▁b"), (3, None), (4, "")], DOCS_SCHEMA
    )
    actual = collect_sorted_rows(
        encode(docs, model, verify=True), "doc_id", "n_tokens", "round_trip"
    )
    assert actual == [(1, 2, True), (2, 2, False), (3, None, None), (4, 0, True)]


def test_decode_handles_control_tokens_and_invalid_ids(model):
    token_ids = pa.array(
        [[1, None, 2], [-1], [10**6], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert model.decode(token_ids).to_pylist() == ["", " ⁇ ", " ⁇ ", "\ufffd"]


def test_handles_empty_input(spark, model):
    assert (
        decode(encode(spark.createDataFrame([], DOCS_SCHEMA), model), model).collect()
        == []
    )


def test_rejects_model_with_user_defined_pieces():
    proto = shipped_model()
    proto.pieces[300].type = ModelProto.SentencePiece.USER_DEFINED
    with pytest.raises(RequestError, match="user-defined"):
        compile_model(proto)


def test_query_matches_sentencepiece(spark, medium_data):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_corpus_table(spark, medium_data, "documents"), "doc_id", "text"
        )
    )
    expected = SentencePieceProcessor(
        model_proto=shipped_model().SerializeToString()
    ).encode(list(texts))
    assert collect_sorted_rows(
        sentencepiece_tokens(spark, medium_data), "doc_id", "token_ids"
    ) == list(zip(doc_ids, expected))
