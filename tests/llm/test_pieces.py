"""Test that token IDs, offsets and decoded text match the sentencepiece library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from mirrorproof.llm.corpus import load_sentencepiece_model
from mirrorproof.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    count_shuffles,
)

# Whitespace variants, characters that normalisation removes, expands or composes, and out-of-vocabulary ones.
EDGE_CASE_CHARS = "ab A\t\n　 ​\x01\0ẹ́´¨ﬁ㍿ｶﾞ①ß각▁😀𐍈<>"

TOKENIZER_VARIANTS = [
    "as shipped",
    "nmt_nfkc",
    "nfkc_cf",
    "spaces kept",
    "suffix",
    "symbols",
    "unknowns",
]


@pytest.fixture(scope="module", params=TOKENIZER_VARIANTS)
def models(request):
    """Return a PieceModel and a reference processor for each variant of the bundled tokenizer."""
    serialized = load_sentencepiece_model().serialized
    variant = request.param
    if variant != "as shipped":
        model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
        model = model_pb2.ModelProto.FromString(serialized)
        normalizer = SentencePieceNormalizer(
            rule_name=variant if "nfkc" in variant else "nmt_nfkc"
        )
        spec = model_pb2.ModelProto.FromString(
            normalizer.serialized_model_proto()
        ).normalizer_spec
        model.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = variant != "spaces kept"
        model.trainer_spec.treat_whitespace_as_suffix = variant == "suffix"
        for symbol in ("<ﬁ>", "<ﬁ", "①") if variant == "symbols" else ():
            if all(piece.piece != symbol for piece in model.pieces):
                model.pieces.add(piece=symbol, type="USER_DEFINED")
        if variant == "unknowns":
            model.trainer_spec.byte_fallback = False
            del model.pieces[3:259]
        serialized = model.SerializeToString()
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


@settings(deadline=None, database=None, max_examples=400)
@given(st.text(EDGE_CASE_CHARS, max_size=14) | st.sampled_from(EDGE_CASE_TEXTS[1:]))
def test_ids_and_byte_offsets_match_sentencepiece(models, text):
    model, reference = models
    ids, offsets = model.encode(text)
    expected = reference.encode(text, return_type="offset_mapping", return_bytes=True)
    assert ids.tolist() == expected["ids"]
    assert list(zip(offsets, offsets[1:])) == expected["offsets"]


def test_encodes_and_decodes_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(7), 150_000)]
    reference = SentencePieceProcessor(
        model_proto=load_sentencepiece_model().serialized
    )
    ids = [reference.encode(text or "") for text in texts]
    expected = [(token_ids, reference.decode(token_ids) or "") for token_ids in ids]
    one_step_df = encode_pieces(
        documents(spark, texts), load_sentencepiece_model(), with_decoded=True
    )
    two_step_df = decode_pieces(
        encode_pieces(documents(spark, texts), load_sentencepiece_model()),
        load_sentencepiece_model(),
    )
    assert count_shuffles(two_step_df) == 0
    assert (
        collect_by_id(one_step_df, "ids", "decoded")
        == collect_by_id(two_step_df, "ids", "decoded")
        == expected
    )
    byte_ranges = [
        (offsets[0], offsets[-1]) for offsets in collect_by_id(one_step_df, "offsets")
    ]
    assert byte_ranges == [(0, len((text or "").encode())) for text in texts]


def test_null_ids_decode_to_empty_string(spark):
    ids = load_sentencepiece_model().encode("a b")[0].tolist()
    rows = [(0, None), (1, []), (2, [ids[0], None, ids[1]])]
    df = spark.createDataFrame(rows, "doc_id int, ids array<bigint>")
    assert collect_by_id(decode_pieces(df, load_sentencepiece_model()), "decoded") == [
        "",
        "",
        "a b",
    ]
