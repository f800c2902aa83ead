"""Tests for block-max WAND against exhaustive scoring, and for detection of injected leaks."""

import math
import random

import numpy as np
import pytest

from mirrorproof.llm import wand
from mirrorproof.llm.decontamination import (
    INDEX_WORD_LIMIT,
    Benchmark,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    count_shuffles,
)
from tests.support import assert_records, frame, settings

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("block", [1, 3, 16])
@pytest.mark.parametrize("threshold", [0.01, 0.5, 1.25, 2.5, 99])
def test_wand_search_matches_exhaustive_scoring(monkeypatch, block, threshold):
    monkeypatch.setattr(wand, "BLOCK_POSTINGS", block)
    rng = np.random.default_rng(block)
    posting_mask = rng.random((60, 150)) < 1 / np.arange(1, 61)[:, None]
    weights = posting_mask * rng.integers(1, 9, posting_mask.shape) ** 2 / 64
    terms, entry_ids = np.nonzero(weights)
    index = wand.InvertedIndex(
        terms.astype(np.uint64) * 977, entry_ids, weights[posting_mask]
    )

    query_mask = rng.random((80, 70)) < rng.random((80, 1)) / 2
    query_ids, query_terms = np.tile(np.nonzero(query_mask), 2)
    in_index, term_ids = index.look_up(query_terms.astype(np.uint64) * 977)
    scores = query_mask[:, :60] @ weights
    expected = [(*pair, scores[pair]) for pair in zip(*np.nonzero(scores >= threshold))]
    assert (
        sorted(zip(*index.search(query_ids[in_index], term_ids, threshold))) == expected
    )


@pytest.mark.parametrize("index_words", [10**6, 400])
def test_finds_injected_items_at_any_offset(spark, index_words):
    rng = random.Random(9)
    items = [
        generate_text(rng, num_words) for num_words in (10, 15, 40, 64, 65, 300, 50, 50)
    ]
    items += [items[2], None, "", "word"]
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 3000)]
    expected_leaks = []

    def add_document(text: str, *leaked_item_ids: int) -> None:
        expected_leaks.extend((len(texts), item_id) for item_id in leaked_item_ids)
        texts.append(text)

    for offset in range(0, 140, 7):
        for item_id in (0, 1, 3, 4, 5):
            add_document(
                f"{generate_text(rng, offset)} {items[item_id]} {generate_text(rng, offset % 3 * 50)}",
                item_id,
            )
    add_document(items[2].upper().replace(" ", ",\n"), 2, 8)
    add_document(
        f"{edited(rng, items[6], 2)} {generate_text(rng, 150_000)} {items[7]} {items[7]}",
        6,
        7,
    )
    add_document(" ".join(items[6].split()[:12]))
    add_document(
        " ".join(
            reversed([" ".join(items[3].split()[n : n + 4]) for n in range(0, 64, 4)])
        )
    )

    benchmark = Benchmark(frame(spark, list(enumerate(items)) * 2, ITEMS_SCHEMA))
    with settings(spark, {INDEX_WORD_LIMIT.setting: index_words}):
        leaks_df = find_leaks(documents(spark, texts), benchmark)
    assert count_shuffles(leaks_df) == 0
    assert_records(leaks_df.select("doc_id", "item_id"), expected_leaks)


def test_verifies_question_and_answer_separately(spark):
    rng = random.Random(10)
    question = generate_text(rng, 20)
    items_df = frame(
        spark,
        [("q1", question, "Forty two")],
        "name string, asked string, right string",
    )
    texts = [
        f"Q: {question}? The answer is forty-two.",
        f"{question} Nobody knows. {generate_text(rng, 900)} forty two",
        "forty two",
    ]
    leaks_df = find_leaks(
        documents(spark, texts), Benchmark(items_df, "name", "asked", "right")
    )
    assert_records(leaks_df.drop("score"), [(0, "q1", 1.0, 1.0), (1, "q1", 1.0, 0.0)])


def test_score_is_normalized_by_item_bm25_self_score(spark):
    benchmark = Benchmark(frame(spark, [(0, "a a b c"), (1, "c d")], ITEMS_SCHEMA))
    config = LeakSearchConfig(term_words=1, min_score=0.01, min_overlap=0)
    leak = find_leaks(documents(spark, ["a"]), benchmark, config).first()

    def bm25(term_freq: int, doc_freq: int) -> float:
        saturation = term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * 4 / 3))
        return math.log(1 + (2 - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation

    assert leak.score == pytest.approx(
        bm25(2, 1) / (bm25(2, 1) + bm25(1, 1) + bm25(1, 2)), 1e-4
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(spark, any_limits):
    item = generate_text(random.Random(11), 20)
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    df = frame(
        spark, [*clean_rows, (1, item), (None, item), (None, item)], DOCUMENTS_SCHEMA
    )
    assert_records(
        drop_contaminated(df, Benchmark(frame(spark, [(None, item)], ITEMS_SCHEMA))),
        clean_rows,
    )


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        documents(spark, EDGE_CASE_TEXTS), Benchmark(frame(spark, [], ITEMS_SCHEMA))
    ).isEmpty()
