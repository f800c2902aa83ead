"""Save table summaries that clusters can exchange instead of the full data.

Each function reads a single replica and returns the saved summary. Compare summaries with
``compare_checksums``, ``find_keys_not_in_filter`` and ``estimate_jaccard_similarities``.
"""

from pyspark.sql import DataFrame

from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.summaries import (
    cell_sketch,
    key_filter,
    compute_range_checksums,
)
from mirrorproof.sources.tables import save_table


def save_checksums(cells: DataFrame, ranges: KeyRanges, folder: str) -> DataFrame:
    """Save one checksum per key range to ``<folder>/checksums``."""
    return save_table(compute_range_checksums(cells, ranges), f"{folder}/checksums")


def save_key_filter(cells: DataFrame, folder: str) -> DataFrame:
    """Save a Bloom filter of the row keys to ``<folder>/key_filter``."""
    return save_table(key_filter(cells), f"{folder}/key_filter")


def save_cell_sketch(cells: DataFrame, folder: str) -> DataFrame:
    """Save a fixed-size sketch of the latest cell versions to ``<folder>/cell_sketch``."""
    return save_table(cell_sketch(cells), f"{folder}/cell_sketch")
