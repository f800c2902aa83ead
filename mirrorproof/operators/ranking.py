"""Top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number


def rank_top_n(
    df: DataFrame, top_n: int, most: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    """Return the ``top_n`` records by ``most`` descending, then ``ties`` ascending.

    ``place`` is the 1-based rank. Each task keeps only its local top N, and only the final
    records are ranked.
    """
    sort_order = [*map(desc, most), *map(asc, ties)]
    rank = row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(top_n).select(rank.alias("place"), "*")
