"""Test PII patterns against reference regexes, CRF inference against brute force, and tagging.

All names, addresses, numbers and credentials here are made up for the tests.
"""

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mirrorproof.llm.crf import Field, Graph
from mirrorproof.llm.pii import (
    SPANS_SCHEMA,
    bootstrap_pii,
    find_pii,
    fit_pii,
    redact_pii,
    tag_pii_spans,
)
from mirrorproof.llm.pii_patterns import pattern_spans
from mirrorproof.llm.skip_chain import Edge, build_seed_crf
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    count_shuffles,
    numerical_gradient,
)

FRAGMENTS = [
    *"a0.@-+ (_é\n",
    "1",
    "25",
    "256",
    "0007",
    "4111 1111",
    "1111",
    "x@y.z",
    "1.2.",
    "+49",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match: str) -> bool:
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def extract_tagged_entities(
    text: str, model: Field | None = None
) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in tag_pii_spans(model or build_seed_crf(), [text])[0]
    ]


def make_small_crf(edges: list[tuple[int, int]]) -> tuple[Field, Graph]:
    rng = np.random.default_rng(1)
    edge_types = np.arange(len(edges)) % 2
    graph = Graph(
        rng.integers(0, 6, (2, 5)), rng.random((2, 5)), np.array(edges).T, edge_types
    )
    return Field(rng.normal(size=(3, 6)), np.array([0.4, 0.9])), graph


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_and_appear_in_model_output(text):
    assert pattern_spans(text) == reference_pii_spans(text)
    assert set(reference_pii_spans(text)) <= set(
        tag_pii_spans(build_seed_crf(), [text])[0]
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "@a.b ", "+1 ", "Aa ", "password="]
)
def test_repeated_near_matches_take_linear_time(unit):
    text = unit * 100_000 + "\n\nx@example.com"
    assert ("email", "x@example.com") in extract_tagged_entities(text)


@pytest.mark.parametrize(
    "ends, error",
    [
        ([(0, 1), (1, 2), (1, 3)], 2e-3),
        ([(0, 1), (1, 2), (2, 3), (0, 3), (3, 4), (0, 4)], 0.03),
    ],
)
def test_marginals_are_exact_on_trees_and_approximate_on_loopy_graphs(ends, error):
    crf, graph = make_small_crf(ends)
    labellings = np.array(list(product(range(3), repeat=5)))
    labels_differ = labellings[:, graph.ends[0]] != labellings[:, graph.ends[1]]
    scores = crf.potentials(graph)[labellings, np.arange(5)].sum(axis=1)
    weights = np.exp(scores - labels_differ @ crf.penalties[graph.kinds])
    beliefs = crf.infer(graph)
    exact_marginals = np.array(
        [weights @ (labellings == label) / weights.sum() for label in range(3)]
    )
    assert beliefs.labels == pytest.approx(exact_marginals, abs=error)
    assert beliefs.log_partition == pytest.approx(np.log(weights.sum()), abs=2 * error)


def test_crf_gradient_matches_numerical_gradient():
    crf, graph = make_small_crf([(0, 1), (1, 2), (2, 3), (0, 3)])
    labels = np.array([0, 0, 2, 1, 1])
    params = crf.flat()
    expected = numerical_gradient(
        lambda x: crf.with_parameters(x).loss(graph, labels)[0], params, 1e-3
    )
    assert crf.loss(graph, labels)[1] == pytest.approx(expected, abs=5e-3)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Quill left. Ask Dr. Ada Quill, or QUILL's aide.",
            ["Quill", "Ada Quill", "QUILL"],
        ),
        ("Mail orla77@example.com. Then Orla replies.", ["orla77@example.com", "Orla"]),
        ("Mail info@example.com for more Info.", ["info@example.com"]),
        ("Mail rose@example.com. Rose oil needs a rose.", ["rose@example.com"]),
        ("password=sesame-7 so type sesame now", ["sesame-7", "sesame"]),
        ('token = "9f8e7d" and XKQ7PLM2ZZT4WWR8AB', ["9f8e7d", "XKQ7PLM2ZZT4WWR8AB"]),
        ("My passport number is 55-0123, not 77.", ["55-0123"]),
        ("The key to the Apache License is the name of Version 2.", []),
    ],
)
def test_entity_label_propagates_to_other_mentions(text, expected):
    assert [mention for _, mention in extract_tagged_entities(text)] == expected


def test_skip_edges_propagate_labels_only_within_a_document():
    text = f"Mrs Vance {generate_text(random.Random(15), 5000)}" + " and Vance" * 300
    assert len(extract_tagged_entities(text)) == 301
    chain_only_penalties = build_seed_crf().penalties * [
        edge_type < Edge.REPEATED for edge_type in Edge
    ]
    assert (
        len(
            extract_tagged_entities(
                text, replace(build_seed_crf(), penalties=chain_only_penalties)
            )
        )
        == 1
    )
    assert tag_pii_spans(build_seed_crf(), ["Mrs Vance", "and Vance", "Mrs", "Vance"])[
        1:
    ] == [[], [], []]


def test_trained_model_generalises_new_cue_to_unseen_names(spark):
    rng = random.Random(16)

    def make_example() -> tuple[str, list[tuple]]:
        name, place = (
            f"{generate_text(rng, 2)}n".replace(" ", "").title() for _ in range(2)
        )
        text = f"{generate_text(rng, 9)} patient {name} {generate_text(rng, 9)} in {place} {generate_text(rng, 9)} {name}"
        return text, [
            ("name", *match.span()) for match in re.finditer(rf"\b{name}\b", text)
        ]

    annotated = [make_example() for _ in range(150)] + [
        (None, None),
        ("", [(None, None, None), None]),
    ]
    model = fit_pii(
        spark.createDataFrame(annotated, f"text string, spans {SPANS_SCHEMA}")
    )
    texts, spans = zip(*(make_example() for _ in range(100)))
    assert not any(tag_pii_spans(build_seed_crf(), texts))
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(tag_pii_spans(model, texts), spans)
            ]
        )
        >= 0.95
    )


def test_tags_and_redacts_without_shuffle(spark):
    pii_text = "😀 Dear Ada, 10.0.0.1@example.com pays +4111 1111 1117 today."
    df = documents(spark, [*EDGE_CASE_TEXTS, pii_text])
    model = bootstrap_pii(df)
    assert count_shuffles(redact_pii(df, model)) == 0
    *edge_case_spans, spans = collect_by_id(find_pii(df, model), "spans")
    assert not any(edge_case_spans)
    assert [tuple(span) for span in spans] == [
        ("name", 7, 10),
        ("email", 12, 32),
        ("ip", 12, 20),
        ("phone", 38, 53),
        ("card", 39, 53),
    ]
    redacted = "😀 Dear [NAME], [EMAIL] pays [PHONE] today."
    assert collect_by_id(redact_pii(df, model), "text") == [*EDGE_CASE_TEXTS, redacted]
