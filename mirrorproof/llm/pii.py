"""PII detection and redaction using regex patterns and a skip-chain CRF.

The CRF detects names, secrets and account numbers, which the patterns do not cover. Once a mention
is recognised, e.g. after "Dr." or "password:" or in an email address, message passing propagates
the evidence to the other mentions in the document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct, transform

from mirrorproof.llm.crf import Field
from mirrorproof.llm.frames import with_struct_fields
from mirrorproof.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from mirrorproof.llm.skip_chain import Label, SkipChain, build_seed_crf
from mirrorproof.llm.tasks import (
    broadcast_model,
    make_text_udf,
    text_or_empty,
    iter_text_slices,
)
from mirrorproof.llm.training import bounded_sample, fit_in_shards, minimize
from mirrorproof.plans.staging import Scratch

PII_KINDS = (*PATTERN_KINDS, *(label.name for label in Label if label))

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)

# Pseudo-labels are weak evidence, so regularize strongly towards the seed weights.
SELF_TRAINING_PENALTY = 100.0


def find_pii(documents: DataFrame, model: Field, text: str = "text") -> DataFrame:
    """Add a ``spans`` column with the PII detected in each full text, without a shuffle.

    Each span has a kind from ``PII_KINDS``, a start and an exclusive end in code points. Spans are
    sorted by start, then in ``PII_KINDS`` order. Spans of different kinds may overlap, and the
    model never removes a regex match. Null or empty texts have no spans.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def detect_spans(texts: list[str]) -> pa.Array:
        return pa.array(
            tag_pii_spans(model_broadcast.value, texts), pa.list_(SPAN_ARROW_TYPE)
        )

    return with_struct_fields(
        documents,
        struct(make_text_udf(detect_spans, SPANS_SCHEMA)(text).alias("spans")),
    )


def redact_pii(documents: DataFrame, model: Field, text: str = "text") -> DataFrame:
    """Replace each PII span in the text with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null, and
    other columns are unchanged.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def redact_or_null(texts: list[str]) -> pa.Array:
        tagged_texts = zip(texts, tag_pii_spans(model_broadcast.value, texts))
        return pa.array(
            [_redact_spans(*pair) if pair[1] else None for pair in tagged_texts],
            pa.string(),
        )

    return documents.withColumn(
        text, coalesce(make_text_udf(redact_or_null, "string")(text), text)
    )


def fit_pii(
    annotated: DataFrame,
    text: str = "text",
    spans: str = "spans",
    max_examples: int = 5_000,
    penalty: float = 0.1,
    steps: int = 40,
) -> Field:
    """Train the CRF on up to ``max_examples`` sampled texts with spans in ``find_pii`` format.

    Each task runs up to ``steps`` L-BFGS iterations to maximize the likelihood, with an L2
    ``penalty`` on deviation from the seed weights. Null spans mean that a text has no PII. Returns
    the seed model if there are no examples.
    """
    seed_model = build_seed_crf()

    def fit_shard(examples: pa.Table) -> np.ndarray:
        labelled_graphs = []
        for rows, texts in iter_text_slices(examples["text"]):
            chain = SkipChain.of(texts, list(map(pattern_spans, texts)))
            annotations = examples["spans"][rows].to_pylist()
            labels = chain.labels(
                [[tuple(s.values()) for s in row or () if s] for row in annotations]
            )
            labelled_graphs.append((chain.graph, labels))

        def compute_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            crf = seed_model.with_parameters(parameters)
            losses, gradients = zip(
                *(crf.loss(*example) for example in labelled_graphs)
            )
            return sum(losses), sum(gradients)

        return minimize(compute_loss, seed_model.flat(), penalty, steps)

    span_structs = transform(
        spans, lambda span: struct(*(span[name] for name in SPAN_ARROW_TYPE.names))
    )
    examples = annotated.select(
        text_or_empty(text), span_structs.cast(SPANS_SCHEMA)
    ).toDF("text", "spans")
    with Scratch(annotated.sparkSession) as scratch:
        sample = scratch.stage(bounded_sample(examples, "text", max_examples))
        return seed_model.with_parameters(
            fit_in_shards(sample, fit_shard, seed_model.flat())
        )


def bootstrap_pii(
    documents: DataFrame, text: str = "text", max_examples: int = 2_000
) -> Field:
    """Self-train the CRF on up to ``max_examples`` texts pseudo-labelled by the seed model.

    The model learns which words and contexts in the corpus are not PII, but cannot learn cues that
    the seed weights lack. For that, annotate some texts and use ``fit_pii``.
    """
    texts = documents.select(text_or_empty(text).alias("text"))
    with Scratch(documents.sparkSession) as scratch:
        pseudo_labelled = scratch.stage(
            find_pii(bounded_sample(texts, "text", max_examples), build_seed_crf())
        )
        return fit_pii(
            pseudo_labelled.frame,
            max_examples=max_examples,
            penalty=SELF_TRAINING_PENALTY,
            steps=10,
        )


def tag_pii_spans(model: Field, texts: list[str]) -> list[list[Span]]:
    """Return sorted spans per text, from regex matches and each word's most likely CRF label."""
    spans_by_text = list(map(pattern_spans, texts))
    chain = SkipChain.of(texts, spans_by_text)
    for row, span in chain.spans(model.infer(chain.graph).labels.argmax(axis=0)):
        spans_by_text[row].append(span)
    return [
        sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))
        for spans in spans_by_text
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
