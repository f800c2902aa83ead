"""Test token attribution against a token-by-token reference implementation."""

import base64
import random
from itertools import accumulate, pairwise

import pytest
import tiktoken

from mirrorproof.llm.corpus import load_byte_vocabulary
from mirrorproof.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_by_delimiter,
    count_by_fields,
    count_by_sections,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    count_shuffles,
)
from tests.support import frame

GPT2_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id int, text string, sections array<struct<start: int, end: int>>"
)


@pytest.fixture(scope="module")
def encoding():
    lines = map(bytes.split, load_byte_vocabulary().rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "t", pat_str=GPT2_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def attribute_tokens_to_sections(
    encoding, text: str, sections, rule: str
) -> tuple[int, list[float]]:
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    token_lengths = map(
        len, encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
    )
    counts, unattributed = [0.0] * len(sections), 0
    for start, end in pairwise(accumulate(token_lengths, initial=0)):
        overlaps = [
            len(set(byte_to_char[start:end]) & set(range(*section)))
            for section in sections
        ]
        overlapping_sections = sorted(
            (n for n, size in enumerate(overlaps) if size), key=sections.__getitem__
        )
        if not overlapping_sections:
            unattributed += 1
        elif rule == "proportional":
            counts = [
                count + size / sum(overlaps) for count, size in zip(counts, overlaps)
            ]
        else:
            majority_section = max(overlapping_sections, key=overlaps.__getitem__)
            counts[
                {
                    "first": overlapping_sections[0],
                    "last": overlapping_sections[-1],
                    "majority": majority_section,
                }[rule]
            ] += 1
    return unattributed, counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_reference_for_unordered_sections_with_gaps(
    spark, encoding, rule
):
    rng, rows = random.Random(8), []
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "the international understanding isn't there",
    ] * 4:
        boundaries = sorted(rng.choices(range(len(text) + 1), k=9))
        rows.append((len(rows), text, rng.sample(list(pairwise(boundaries)), 6)))
    df = spark.createDataFrame(rows, SECTIONED_DOCUMENTS_SCHEMA)
    counts_df = count_by_sections(df, load_byte_vocabulary(), "sections", rule)
    for row, actual in zip(
        rows, collect_by_id(counts_df, "unattributed_tokens", "section_tokens.tokens")
    ):
        unattributed, counts = attribute_tokens_to_sections(
            encoding, row[1], row[2], rule
        )
        assert actual == (unattributed, pytest.approx(counts))


def test_sections_are_clipped_and_overlaps_are_assigned_to_earliest_section(spark):
    sections = [(3, 99), (-5, 7), (None, 9), (2, None), None, (9, 4)]
    rows = [(0, "one two three", sections), (1, "one two", None), (2, None, [(0, 5)])]
    df = spark.createDataFrame(rows, SECTIONED_DOCUMENTS_SCHEMA)
    counts_df = count_by_sections(df, load_byte_vocabulary(), "sections")
    assert collect_by_id(
        counts_df, "n_tokens", "unattributed_tokens", "section_tokens.tokens"
    ) == [
        (3, 0, [1, 2, 0, 0, 0, 0]),
        (2, 2, []),
        (0, 0, [0]),
    ]


def test_fields_are_tokenized_after_concatenation(spark):
    rows = [(0, "under", "standing"), (1, None, "one two")]
    df = frame(spark, rows, "doc_id bigint, title string, body string")
    space_separated_df = count_by_fields(
        df, load_byte_vocabulary(), ["title", "body"], " "
    )
    assert collect_by_id(
        space_separated_df, "section_tokens.tokens", "section_tokens.crossing_tokens"
    ) == [
        ([1, 1], [0, 1]),
        ([0, 2], [0, 1]),
    ]
    newline_separated_df = count_by_fields(
        df, load_byte_vocabulary(), ["title", "body"]
    )
    assert collect_by_id(newline_separated_df, "unattributed_tokens") == [1, 1]


def test_line_token_counts_sum_to_document_total_without_shuffle(spark, encoding):
    multiline_text = "\n\n".join(
        generate_text(random.Random(n), 40) for n in range(3000)
    )
    texts = [*EDGE_CASE_TEXTS, multiline_text, "a" + " " * 60_000 + "b" + "\n" * 60_001]
    counts_df = count_by_delimiter(documents(spark, texts), load_byte_vocabulary())
    assert count_shuffles(counts_df) == 0
    for text, (total, line_counts) in zip(
        texts, collect_by_id(counts_df, "n_tokens", "section_tokens.tokens")
    ):
        assert total == sum(line_counts) == len(encoding.encode_ordinary(text or ""))


def test_long_whitespace_run_does_not_overflow_pretokenizer():
    assert len(load_byte_vocabulary().encode(" " * 2_000_000 + "a")) == 2_000_000
