"""Test SimHash fingerprints and the trie self-join against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from mirrorproof.llm import hamming
from mirrorproof.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    generate_text,
    brute_force_components,
)
from tests.support import assert_records, frame


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def clustered(count: int) -> list[int]:
    rng = random.Random(5)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = [1 << bit for bit in range(64)]
    flip_masks = (sum(rng.sample(bits, rng.randint(0, 5))) for _ in range(count))
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks} | {1 << 63, 1})


@pytest.mark.parametrize("budget", [0, 1, 3, 7])
def test_find_close_pairs_yields_each_pair_within_a_subtrie_once(monkeypatch, budget):
    monkeypatch.setattr(hamming, "PAIRS_PER_STEP", 500)
    values = clustered(300)
    leaves = np.array(values[::2] + values[1::2], np.uint64)
    split_index = len(values[::2])
    pair_batches = hamming.find_close_pairs(
        leaves, np.array([0, split_index, len(values)]), budget
    )
    assert sorted(
        pair for left, right in pair_batches for pair in zip(left, right)
    ) == [
        (a, b)
        for a, b in combinations(range(len(values)), 2)
        if (a < split_index) == (b < split_index)
        and int(leaves[a] ^ leaves[b]).bit_count() <= budget
    ]


def test_subtrie_is_not_split_across_batches(monkeypatch):
    monkeypatch.setattr(hamming, "LEAVES_PER_WALK", 3)
    prefixes = [1, 1, 1, 1, 1, 2, 3, 3, 4, 5, 5]
    table = pa.table({"mask": [7] * 11, "prefix": prefixes, "node": range(11)})
    batches = hamming._iter_complete_subtries(iter(table.to_batches(4)))
    subtries = [
        subtrie.tolist()
        for leaves, bounds in batches
        for subtrie in np.split(leaves, bounds[1:-1])
    ]
    assert subtries == [[0, 1, 2, 3, 4], [5], [6, 7], [8], [9, 10]]


def test_splitting_oversized_subtries_preserves_components(spark, any_limits):
    values = np.array(clustered(130), np.uint64).view(np.int64).tolist()
    edges = hamming.find_hamming_edges(
        frame(spark, zip(values), "node bigint"), 3
    ).collect()
    edges = {frozenset(edge) for edge in edges}
    assert brute_force_components(
        len(values), lambda a, b: {values[a], values[b]} in edges
    ) == brute_force_components(
        len(values), lambda a, b: ((values[a] ^ values[b]) % 2**64).bit_count() <= 3
    )


def test_fingerprints_and_components_match_reference(spark):
    rng = random.Random(6)
    chain = [generate_text(rng, 300)]
    for _ in range(40):
        chain.append(edited(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *rng.sample(chain, 41),
        chain[0].upper(),
        "la " * 70_000 + "end",
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    labels = brute_force_components(
        len(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    actual = collect_by_id(
        simhash_components(documents(spark, texts)), "fingerprint", "component_id"
    )
    assert [(value % 2**64, label) for value, label in actual] == list(
        zip(fingerprints, labels)
    )
    assert len(set(labels)) < len(set(fingerprints))


def test_drop_near_duplicates_keeps_one_row_per_component(spark, any_limits):
    rows = [
        (4, "a b", "second"),
        (4, "a b", "first"),
        (9, "A  b", None),
        (None, "a b", None),
        (4, "c d", None),
        (None, "e f", None),
        (None, "e f", None),
        (7, None, None),
        (8, "", None),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(spark, rows, f"{DOCUMENTS_SCHEMA}, key string")
    )
    assert_records(deduplicated_df, [rows[1], rows[4], rows[5], rows[7]])
