"""Distributed Bloom filters, stored as one record per block so they need not fit on one machine."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.plans.staging import FIELD_BYTES, RECORD_OVERHEAD_BYTES

WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
BLOCK_BYTES = RECORD_OVERHEAD_BYTES + FIELD_BYTES * (1 + len(WORD_COLUMNS))


@dataclass(frozen=True)
class BloomFilterLayout:
    """A blocked Bloom filter over the ``keys`` columns. A key sets two bits in each word of one block.

    The false positive rate is about 1 in 2,000 with 12 keys per block, and 1 in 30 with 32.
    """

    keys: Sequence[str]
    blocks: int

    def block(self) -> Column:
        """Return the ``bloom_block`` index for a record's key."""
        return expr(f"pmod({self._hash('block')}, {self.blocks}) AS bloom_block")

    def fill(self, df: DataFrame) -> DataFrame:
        """Build the filter from the keys in ``df``: each non-empty ``bloom_block`` with its words."""
        word_aggs = {
            word: f"bit_or({self._bits(n)})" for n, word in enumerate(WORD_COLUMNS)
        }
        return df.groupBy(self.block()).agg(*aliased_columns(**word_aggs))

    def passes(self) -> Column:
        """Test membership for a record joined with its block; false means definitely absent."""
        all_bits_set = " AND ".join(
            f"(~{word} & ({self._bits(n)})) = 0" for n, word in enumerate(WORD_COLUMNS)
        )
        return expr(f"({all_bits_set}) IS TRUE")

    def _bits(self, word_index: int) -> str:
        """Return SQL for a key's two-bit mask in one word, using six hash bits per bit position."""
        positions = (
            f"shiftright({self._hash('bits')}, {12 * word_index + 6 * n}) & 63"
            for n in (0, 1)
        )
        return " | ".join(f"shiftleft(1L, int({position}))" for position in positions)

    def _hash(self, salt: str) -> str:
        return f"xxhash64('{salt}', {', '.join(self.keys)})"
