"""Connected components by iterative graph contraction."""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame

from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.running import group_max, group_sum, with_running_measures
from mirrorproof.plans.staging import stage

PASSES_PER_TABLE = 8


def find_connected_components(edges: DataFrame, item: str, token: str) -> DataFrame:
    """Label items that share a token, directly or transitively, and return ``item, component``.

    Each iteration picks one of every item's tokens at random as its parent (``head``). The tokens
    then become the items of the next iteration, linked to the parents of their adjacent items.
    Items with a single token connect nothing and are dropped. Paths shrink by a constant factor per
    iteration and high-degree nodes are contracted in two. The record count never grows, because
    items that share a token are never paired with each other.
    """
    graph = stage(edges.selectExpr(f"{item} AS item", f"{token} AS token").distinct())
    parent_mappings = []
    for iteration in count(1):
        max_hash_token = group_max(f"struct(xxhash64({iteration}, token), token)")
        edges_with_parent = stage(
            with_running_measures(
                graph, ["item"], ["token"], lot=max_hash_token, tokens=group_sum("1")
            ).selectExpr("item", "token", "lot.token AS head", "tokens"),
            as_table=iteration % PASSES_PER_TABLE == 0,
        )
        if parent_mappings and not edges_with_parent.rows:
            break
        parent_mappings.append(
            edges_with_parent.frame.where("token = head").select("item", "head")
        )
        contracted_edges = edges_with_parent.frame.where("tokens > 1").selectExpr(
            "token AS item", "head AS token"
        )
        graph = replace(edges_with_parent, frame=contracted_edges.distinct())

    # Propagate labels in reverse order, so each join is only as large as the iteration it resolves.
    labels = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        resolved = labels.selectExpr("item AS head", "head AS component")
        labels = join_lookup(parents, resolved, ["head"], "left").selectExpr(
            "item", "coalesce(component, head) AS head"
        )
    return labels.selectExpr(f"item AS {item}", "head AS component")
