"""Test MinHash estimates and near-duplicate clusters against exact Jaccard similarity."""

import random

import pytest
import regex
from pyspark.sql.functions import col

from mirrorproof.llm import minhash
from mirrorproof.llm.minhash import (
    BLOCK_BYTES,
    MinHash,
    estimate_jaccard,
    near_duplicate_classes,
)
from mirrorproof.llm.words import WORD_PATTERN
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    generate_text,
    brute_force_components,
)
from tests.support import assert_records, frame, settings


def shingles(text: str | None) -> set:
    words = regex.findall(WORD_PATTERN, (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_clusters(texts) -> list[int]:
    shingle_sets = [shingles(text) for text in texts]
    return brute_force_components(
        len(texts), lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )


def make_near_duplicate_texts() -> list:
    rng = random.Random(3)
    original = generate_text(rng, 150)
    chain = [generate_text(rng, 150)]
    for _ in range(12):
        chain.append(edited(rng, chain[-1], 2))
    outliers = [edited(rng, original, 5) for _ in range(6)]
    texts = (
        [edited(rng, original, rng.randint(0, 4)) for _ in range(60)] + chain + outliers
    )
    texts += [edited(rng, text, 1) for text in outliers] + [
        generate_text(rng, 30) for _ in range(20)
    ]
    return rng.sample(texts + EDGE_CASE_TEXTS, len(texts) + len(EDGE_CASE_TEXTS))


def test_minhash_estimate_approximates_exact_jaccard(spark):
    rng = random.Random(4)
    text = generate_text(rng, 400)
    long_text = generate_text(rng, 150_000)
    pairs = [(text, edited(rng, text, num_edits)) for num_edits in (0, 4, 15, 40, 400)]
    pairs += [
        (None, ""),
        ("Two words", "two, WORDS!"),
        (long_text, long_text[: len(long_text) // 2]),
    ]
    df = frame(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        f"{DOCUMENTS_SCHEMA}, other string",
    )
    signatures_df = df.select(
        "doc_id", *(MinHash().fingerprint(c).alias(c) for c in ("text", "other"))
    )
    estimates = collect_by_id(
        signatures_df.withColumn("near", estimate_jaccard(col("text"), col("other"))),
        "near",
    )
    assert estimates == pytest.approx(
        [jaccard(*map(shingles, pair)) for pair in pairs], abs=0.13
    )
    assert [estimates[n] for n in (0, 4, 5, 6)] == [1, 0, 1, 1]


def test_jaccard_threshold_is_inclusive_with_small_matrix_limit(monkeypatch):
    monkeypatch.setattr(minhash, "MATRIX_CELLS", 300)
    words = [f"w{n}" for n in range(104)]
    assert minhash.cluster_by_jaccard(
        [" ".join(words), " ".join(words[:84])], 5, 0.8
    ).tolist() == [0, 0]
    assert minhash.cluster_by_jaccard(
        [" ".join(words), " ".join(words[:83])], 5, 0.8
    ).tolist() == [0, 1]
    texts = [text or "" for text in make_near_duplicate_texts()]
    assert minhash.cluster_by_jaccard(texts, 5, 0.8).tolist() == brute_force_clusters(
        texts
    )


def test_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    clusters_df = near_duplicate_classes(documents(spark, texts))
    assert collect_by_id(clusters_df, "class_id") == brute_force_clusters(texts)


def test_splitting_skewed_group_into_blocks_preserves_clusters(spark, tight_limits):
    texts = make_near_duplicate_texts()
    with settings(spark, {BLOCK_BYTES.setting: 6000}):
        clusters_df = near_duplicate_classes(documents(spark, texts))
    assert collect_by_id(clusters_df, "class_id") == brute_force_clusters(texts)


def test_texts_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    rng = random.Random(5)
    boilerplate = generate_text(rng, 150)
    texts = [f"{boilerplate} {generate_text(rng, 50)}" for _ in range(300)]
    texts += [edited(rng, text, 1) for text in texts[:3]]
    compared_counts = []
    original_compare = minhash._CandidateVerifier._compare

    def compare_spy(verifier, tiles):
        compared_counts.append(tiles.select("text_key").distinct().count())
        return original_compare(verifier, tiles)

    monkeypatch.setattr(minhash._CandidateVerifier, "_compare", compare_spy)
    with settings(spark, {BLOCK_BYTES.setting: 20_000}):
        clusters_df = near_duplicate_classes(documents(spark, texts))
    assert collect_by_id(clusters_df, "class_id") == brute_force_clusters(texts)
    within_block_count, cross_block_count = compared_counts
    assert within_block_count > 290 and cross_block_count <= 6


def test_candidate_at_threshold_is_not_pruned(spark):
    # The base text has 80 shingles; every other text adds 20 or 21 unique shingles.
    base_text = " ".join(f"w{n}" for n in range(84))
    texts = [base_text] + [
        base_text + "".join(f" t{t}x{n}" for n in range(20 + t % 2)) for t in range(120)
    ]
    with settings(spark, {BLOCK_BYTES.setting: 6000}):
        clusters_df = near_duplicate_classes(documents(spark, texts))
    assert collect_by_id(clusters_df, "class_id") == [0] + [
        t % 2 * (t + 1) for t in range(120)
    ]


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "A b!"), (5, "c d"), (2, "c d"), (None, "e")]
    assert_records(
        near_duplicate_classes(frame(spark, rows, DOCUMENTS_SCHEMA)),
        [(5, 5, 3), (5, 5, 3), (None, 5, 3), (5, 2, 2), (2, 2, 2), (None, None, 1)],
    )
