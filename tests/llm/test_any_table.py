"""Tests that every operator handles empty tables, edge-case rows and column name collisions."""

from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from mirrorproof.llm import warc
from mirrorproof.llm.corpus import load_byte_vocabulary, load_sentencepiece_model
from mirrorproof.llm.decontamination import Benchmark, drop_contaminated
from mirrorproof.llm.lexicon import Lexicon
from mirrorproof.llm.minhash import near_duplicate_classes
from mirrorproof.llm.pieces import encode_pieces
from mirrorproof.llm.pii import find_pii, redact_pii
from mirrorproof.llm.quality import QualityModel, grade_quality
from mirrorproof.llm.sharding import assign_shards, text_bytes
from mirrorproof.llm.simhash import simhash_components
from mirrorproof.llm.skip_chain import build_seed_crf
from mirrorproof.llm.token_counts import count_by_delimiter
from mirrorproof.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.texts import DOCUMENTS_SCHEMA
from tests.support import frame

CONFLICTING_COLUMNS = """result key id node SCORE hits ids spans n_tokens expected_grade shard size major piece
    base leaks bands count word_0 _salt _given_0 with.dot""".split()

EMPTY_LEXICON_MODEL = ToxicityModel(Lexicon({}))

# Operators that preserve input columns, each paired with the columns its output overwrites.
COLUMN_PRESERVING_OPERATORS = {
    "score_toxicity": (
        lambda df: score_toxicity(df, EMPTY_LEXICON_MODEL),
        {"SCORE", "hits"},
    ),
    "drop_toxic": (lambda df: drop_toxic(df, EMPTY_LEXICON_MODEL), set()),
    "encode_pieces": (
        lambda df: encode_pieces(df, load_sentencepiece_model()),
        {"ids"},
    ),
    "count_tokens": (
        lambda df: count_by_delimiter(df, load_byte_vocabulary()),
        {"n_tokens"},
    ),
    "find_pii": (lambda df: find_pii(df, build_seed_crf()), {"spans"}),
    "redact_pii": (lambda df: redact_pii(df, build_seed_crf()), set()),
    "grade_quality": (
        lambda df: grade_quality(df, QualityModel(np.ones(8), np.zeros(1)), 1),
        {"expected_grade"},
    ),
    "assign_shards": (
        lambda df: assign_shards(df, 3, xxhash64("text"), text_bytes()),
        {"shard"},
    ),
    "drop_contaminated": (
        lambda df: drop_contaminated(df, Benchmark(df, "id", "key")),
        set(),
    ),
}

FIXED_SCHEMA_OPERATORS = {
    "near_duplicate_classes": near_duplicate_classes,
    "simhash_components": simhash_components,
    "response_records": lambda df: warc.response_records(
        df, datetime.now(UTC), "doc_id", "key", "text"
    ),
}

ROWS = {
    "odd": [(1, "a b c"), (1, "a b c"), (None, None), (2, ""), (3, "not text")],
    "empty": [],
}


def make_conflicting_columns_df(spark, rows):
    # Replace one document's text with invalid UTF-8.
    text_column = expr("if(doc_id = 3, string(X'61FF20C3'), text)").alias("text")
    extra_columns = (lit("the caller's").alias(name) for name in CONFLICTING_COLUMNS)
    return frame(spark, rows, DOCUMENTS_SCHEMA).select(
        "doc_id", text_column, *extra_columns
    )


@pytest.mark.parametrize("rows", ROWS)
@pytest.mark.parametrize("name", COLUMN_PRESERVING_OPERATORS)
def test_preserves_input_rows_and_columns(spark, name, rows):
    operator, overwritten_columns = COLUMN_PRESERVING_OPERATORS[name]
    result_df = operator(make_conflicting_columns_df(spark, ROWS[rows])).drop("text")
    preserved_columns = [
        column for column in CONFLICTING_COLUMNS if column not in overwritten_columns
    ]
    assert result_df.columns[: 1 + len(preserved_columns)] == [
        "doc_id",
        *preserved_columns,
    ]
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    expected = [
        (doc_id, *["the caller's"] * len(preserved_columns)) for doc_id, _ in ROWS[rows]
    ]
    assert Counter(
        row[: 1 + len(preserved_columns)] for row in result_df.collect()
    ) == Counter(expected)


@pytest.mark.parametrize("rows", ROWS)
@pytest.mark.parametrize("name", FIXED_SCHEMA_OPERATORS)
def test_returns_one_result_per_input_row(spark, name, rows):
    result_df = FIXED_SCHEMA_OPERATORS[name](
        make_conflicting_columns_df(spark, ROWS[rows])
    )
    assert Counter(row[0] for row in result_df.collect()) == Counter(
        row[0] for row in ROWS[rows]
    )
