"""Validate a table of verification requests and run them in batches."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import COUNTERS
from mirrorproof.operators.breakdowns import verify_scopes
from mirrorproof.operators.families import Families
from mirrorproof.operators.scope import Scope
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.staging import stage

# Maximum number of distinct requests per pass over the tables. The rest run in additional passes.
RUNS_PER_PASS = 16


def validate_requests(
    requests: DataFrame, peer_ids: Iterable[str], families: Families
) -> DataFrame:
    """Return each ``request_id`` with its ``status`` and, if that is OK, the requested ``run``.

    Requests contain ``peer_id, start_ms, end_ms, families``, following the conventions of ``Scope.of``.
    The status is UNKNOWN_PEER, BAD_RANGE, UNKNOWN_FAMILY or OK. A run is a normalized JSON
    string, so equivalent requests have the same run.
    """
    normalized = requests.selectExpr(
        "request_id",
        "peer_id",
        "nullif(start_ms, 0) AS start_ms",
        "if(start_ms <> 0, nullif(end_ms, 0), NULL) AS end_ms",
        """sort_array(array_distinct(split(nullif(trim(TRAILING ',' FROM families), ''), ',')))
           AS families""",
    )
    unknown_family_requests = (
        families.attach(
            normalized.selectExpr("request_id", "explode(families) AS family")
        )
        .where("declared IS NULL")
        .selectExpr("request_id", "true AS unknown_family")
        .distinct()
    )
    status_expr = """
        CASE WHEN known_peer IS NOT TRUE THEN 'UNKNOWN_PEER'
             WHEN end_ms < start_ms THEN 'BAD_RANGE'
             WHEN unknown_family THEN 'UNKNOWN_FAMILY'
             ELSE 'OK' END"""
    run_expr = (
        "if(status = 'OK', to_json(struct(peer_id, start_ms, end_ms, families)), NULL)"
    )
    return (
        normalized.join(unknown_family_requests, "request_id", "left")
        .withColumn("known_peer", col("peer_id").isin(list(peer_ids)))
        .withColumn("status", expr(status_expr))
        .select("request_id", "status", *aliased_columns(run=run_expr))
    )


def verify_requests(
    requests: DataFrame,
    source: DataFrame,
    peers: Mapping[str, DataFrame],
    families: Families,
) -> DataFrame:
    """Return each ``request_id`` with its ``status`` and counters (null unless the status is OK)."""
    validated = stage(validate_requests(requests, peers, families)).frame
    distinct_runs = validated.where("status = 'OK'").select("run").distinct()
    runs = (row.run for row in distinct_runs.toLocalIterator())
    batch_results = [
        validated.limit(0).select(
            "run", *aliased_columns(**dict.fromkeys(COUNTERS, "0L"))
        )
    ]
    while batch := list(islice(runs, RUNS_PER_PASS)):
        batch_results.append(_verify_run_batch(batch, source, peers))
    counter_exprs = {
        name: f"if(status = 'OK', coalesce({name}, 0), NULL)" for name in COUNTERS
    }
    results = join_lookup(
        validated, reduce(DataFrame.unionByName, batch_results), ["run"], "left"
    )
    return results.select("request_id", "status", *aliased_columns(**counter_exprs))


def _verify_run_batch(
    runs: list[str], source: DataFrame, peers: Mapping[str, DataFrame]
) -> DataFrame:
    peer_scopes = [
        (options.pop("peer_id"), Scope.of(**options))
        for options in map(json.loads, runs)
    ]
    counters = verify_scopes(source, peers, peer_scopes)
    return counters.select(get(lit(runs), "run_no").alias("run"), *COUNTERS)
