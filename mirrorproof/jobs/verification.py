"""Core jobs that verify a table against one peer: in full, by key span or by sampling."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from mirrorproof.model import COUNTERS, VERDICTS
from mirrorproof.operators.estimates import extrapolate, sample_verdicts
from mirrorproof.operators.families import Families
from mirrorproof.operators.scope import FULL_SCOPE, KeySpan, Scope
from mirrorproof.operators.verdicts import explain_rows, verdict_count_aggs
from mirrorproof.sources.cells import Replicas
from mirrorproof.sources.tables import save_table


def verify_table(
    spark: SparkSession,
    replicas: Replicas,
    peer_id: str,
    folder: str,
    scope: Scope = FULL_SCOPE,
    families: Families | None = None,
) -> DataFrame:
    """Verify the source against one peer; save the counters to ``<folder>/totals`` and return them.

    The key, verdict and reason of every bad or missing row are saved to ``<folder>/problems``.
    These rows do not fail the job. It does fail if the peer is unknown or unreadable, or if
    ``families`` is given and does not declare a column family in the scope.
    """
    if families and scope.families:
        families.require_declared(scope.families)
    verdicts = explain_rows(*replicas.open(spark, peer_id), scope)
    counts = _save_mismatches(verdicts, folder, verdict_count_aggs())
    total_columns = (
        lit(count).cast("long").alias(name) for name, count in counts.items()
    )
    return save_table(
        spark.range(1, numPartitions=1).select(*total_columns), f"{folder}/totals"
    )


def verify_spans(
    spark: SparkSession,
    replicas: Replicas,
    peer_id: str,
    spans: Sequence[KeySpan],
    folder: str,
) -> DataFrame:
    """Verify only the rows in the given key spans, saving the same tables as ``verify_table``.

    The totals have one record per span, with ``missing_rows`` in addition to the counters. Spans
    may overlap: a row is compared once and counted in every span that contains it.
    """
    if not spans:
        raise ValueError("name at least one span of keys")
    source, peer = replicas.open(spark, peer_id)
    span_filters = {
        span: span.condition(source.schema["row_key"].dataType) for span in spans
    }
    in_any_span = reduce(operator.or_, span_filters.values())
    counter_filters = {
        name: col("verdict") == verdict for name, verdict in zip(COUNTERS, VERDICTS)
    }
    counter_filters["missing_rows"] = ~col("on_peer")
    metrics = [
        count_if(span_filter & counter_filter).alias(f"{name}_{index}")
        for index, span_filter in enumerate(span_filters.values())
        for name, counter_filter in counter_filters.items()
    ]
    verdicts = explain_rows(source.where(in_any_span), peer.where(in_any_span))
    counts = _save_mismatches(verdicts, folder, metrics)
    span_totals = [
        struct(
            *(lit(key).alias(name) for name, key in vars(span).items()),
            *(
                lit(counts[f"{name}_{index}"]).cast("long").alias(name)
                for name in counter_filters
            ),
        )
        for index, span in enumerate(span_filters)
    ]
    totals_df = spark.range(1, numPartitions=1).select(inline(array(*span_totals)))
    return save_table(totals_df, f"{folder}/totals")


def spot_check(
    source: DataFrame, peer: DataFrame, folder: str, every: int
) -> DataFrame:
    """Estimate the counters from a one-in-``every`` row sample, saved to ``<folder>/sample``."""
    return extrapolate(
        save_table(sample_verdicts(source, peer, every), f"{folder}/sample"), every
    )


def _save_mismatches(
    verdicts: DataFrame, folder: str, metrics: Sequence[Column]
) -> dict[str, int]:
    """Save the bad and missing rows, and return ``metrics`` aggregated over all rows.

    Observing the metrics during the write avoids both a second pass and saving the good rows.
    """
    observation = Observation()
    mismatches = verdicts.observe(observation, *metrics).where(
        "verdict = 'BAD' OR NOT on_peer"
    )
    save_table(mismatches.drop("on_peer"), f"{folder}/problems")
    return observation.get
