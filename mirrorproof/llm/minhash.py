"""MinHash fingerprints and near-duplicate clustering with exact Jaccard verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.llm.arrays import (
    counts_to_offsets,
    merge_roots,
    to_list_array,
    find_run_offsets,
    splitmix64,
    expand_run_lengths,
)
from mirrorproof.llm.frames import with_connected_components
from mirrorproof.llm.tasks import make_text_udf, text_or_empty, iter_text_slices
from mirrorproof.llm.words import Words
from mirrorproof.plans.joins import join_lookup, filter_by_keys
from mirrorproof.plans.limits import IntConf
from mirrorproof.plans.staging import Scratch, stage

VALUE_BYTES = 4

# Approximate size of the blocks of text compared in one task. Short texts count as
# ``MIN_TEXT_BYTES``, which also bounds the number of pairs.
BLOCK_BYTES = IntConf("spark.mirrorproof.blockBytes", 1 << 20)
MIN_TEXT_BYTES = 1024

# Approximate number of texts replicated to every block of a large group to link the blocks.
ANCHORS = 8

MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with ``bands * band_rows`` permutations over shingles of ``shingle_words`` words.

    With the defaults, the probability that two texts with similarity 0.8 share no band is below
    1 in 10,000. A text with fewer than ``shingle_words`` words, or with none, has one shingle.
    """

    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5
    seed: int = 0

    def signatures(self, texts: list[str]) -> np.ndarray:
        """Return each text's minimum shingle hash per permutation (``a * x + b`` mod 2**32, a odd)."""
        hashes, offsets = Words.of(texts).ngrams(self.shingle_words)
        shingles = (hashes >> 32).astype(np.uint32)
        num_perm = self.bands * self.band_rows
        random_bits = splitmix64(
            np.arange(1, num_perm + 1, dtype=np.uint64)
            + np.uint64(self.seed * num_perm)
        )
        multipliers = (random_bits >> 32).astype(np.uint32) | 1
        increments = random_bits.astype(np.uint32)
        permuted = (a * shingles + b for a, b in zip(multipliers, increments))
        return np.column_stack(
            [np.minimum.reduceat(values, offsets[:-1]) for values in permuted]
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the signature of the full text as bytes. Null is treated as an empty string."""

        def compute_fingerprints(texts: list[str]) -> pa.Array:
            return pa.array(
                [row.tobytes() for row in self.signatures(texts).astype(">u4")]
            )

        return make_text_udf(compute_fingerprints, "binary")(text)

    def band_keys(self, text: Column | str) -> Column:
        """Return one 64-bit key per LSH band of the text's signature."""

        def compute_band_keys(texts: list[str]) -> pa.Array:
            values = self.signatures(texts).reshape(
                len(texts), self.bands, self.band_rows
            )
            hashes = splitmix64(np.arange(1, self.bands + 1, dtype=np.uint64))
            for row in range(self.band_rows):
                hashes = splitmix64(hashes + values[:, :, row])
            return to_list_array(
                np.arange(len(texts) + 1) * self.bands, hashes.ravel().view(np.int64)
            )

        return make_text_udf(compute_band_keys, "array<bigint>")(text)

    def shingles(self, text: Column | str) -> Column:
        """Return the hashes of the text's distinct shingles."""

        def hash_distinct_shingles(texts: list[str]) -> pa.Array:
            hashes, offsets = Words.of(texts).ngrams(self.shingle_words)
            return pa.array(
                [
                    np.unique(row)
                    for row in np.split(hashes.view(np.int64), offsets[1:-1])
                ]
            )

        return make_text_udf(hash_distinct_shingles, "array<bigint>")(text)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two fingerprints agree."""
    width = lit(VALUE_BYTES)
    positions = sequence(lit(1), length(left), width)
    matches = F.filter(
        positions, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return F.size(matches) / F.size(positions)


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning only the id, ``class_id`` and ``class_size`` of each row.

    LSH candidates are linked if the exact Jaccard similarity of their shingles is at least
    ``threshold``. Each class is a connected component, labelled with its smallest id (null if it
    has none). Identical texts always share a class, as do all null, empty and wordless texts.
    Duplicate rows are each counted and returned. Sharing an id does not link two rows.
    """
    text_col = text_or_empty(text)
    with Scratch(documents.sparkSession) as scratch:
        sketches = scratch.stage(
            documents.select(
                col(identifier).alias("id"),
                _text_digest(text_col),
                xxhash64(text_col).alias("text_key"),
                greatest(octet_length(text_col), lit(MIN_TEXT_BYTES)).alias("size"),
                minhash.band_keys(text).alias("bands"),
            )
        ).frame
        candidates = scratch.stage(_find_candidate_groups(sketches, scratch)).frame
        texts = documents.select(
            xxhash64(text_col).alias("text_key"), text_col.alias("text")
        )
        texts = scratch.stage(
            filter_by_keys(texts, candidates.select("text_key").distinct()).distinct()
        )
        edges = _CandidateVerifier(texts.frame, minhash, threshold, scratch).links(
            candidates
        )
        classes = with_connected_components(sketches.select("id", "node"), edges)
        classes = stage(classes.select("id", "class_id", "class_size"), as_table=True)
    return classes.frame.withColumnRenamed("id", identifier)


def cluster_by_jaccard(
    texts: list[str], shingle_words: int, threshold: float
) -> np.ndarray:
    """Link texts with similarity >= ``threshold`` and label each with its component's lowest index."""
    shingles, offsets = Words.of(texts).ngrams(shingle_words)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    rows = expand_run_lengths(np.diff(offsets))[0][order]
    unique_indices = find_run_offsets(shingles, rows)[:-1]
    shingles = shingles[unique_indices]
    rows = rows[unique_indices]
    sizes = np.bincount(rows, minlength=len(texts))

    # Multiply the text-by-shared-shingle matrix by its transpose to get the intersection sizes.
    doc_freqs = np.diff(find_run_offsets(shingles))
    rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = expand_run_lengths(doc_freqs)[0]
    column_offsets = counts_to_offsets(doc_freqs)
    similarity = np.zeros((len(texts), len(texts)))
    chunk_width = max(MATRIX_CELLS // len(texts), 1)
    for start in range(0, len(doc_freqs), chunk_width):
        end = min(start + chunk_width, len(doc_freqs))
        cells = slice(column_offsets[start], column_offsets[end])
        matrix = np.zeros((len(texts), end - start), np.float32)
        matrix[rows[cells], columns[cells] - start] = 1
        similarity += matrix @ matrix.T
    for size, row in zip(sizes, similarity):
        row /= size + sizes - row
    return merge_roots(
        np.arange(len(texts)), *np.nonzero(np.triu(similarity >= threshold, 1))
    )


def _text_digest(text: Column) -> Column:
    """Return a 128-bit digest identifying a text. The shorter ``text_key`` only selects candidates."""
    return unhex(sha2(text, 256).substr(1, 32)).alias("node")


def _find_candidate_groups(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``pivot, text_key, size`` for the texts that share an LSH bucket with a pivot.

    A bucket's pivot is its text with the smallest key. Buckets with the same pivot form one
    candidate group, so a text is shuffled once per group and pairs are never materialised.
    """
    banded = sketches.select("text_key", "size", explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(
        *aliased_columns(pivot="min(text_key)", last="max(text_key)")
    )
    pivots = scratch.stage(pivots.where("pivot < last").drop("last"))
    return join_lookup(banded, pivots, ["band"]).drop("band").distinct()


@dataclass(frozen=True)
class _CandidateVerifier:
    """Compares the distinct ``texts`` of each candidate group, in tiles of bounded size."""

    texts: DataFrame
    minhash: MinHash
    threshold: float
    scratch: Scratch

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return ``node, root`` edges with the same components as all similar candidate pairs.

        Large groups are split into blocks. Near-identical texts link to the anchors in their own
        block, and texts that only share boilerplate are pruned by shingle counts, so both cases
        scale linearly. The remaining texts are compared with every block.
        """
        large_groups = self._divided(
            candidates, "blocks", anchor_step=f"ceil(count(*) / {ANCHORS})"
        )
        large_groups = self.scratch.stage(large_groups.where("blocks > 1"))
        assignments = join_lookup(candidates, large_groups, ["pivot"], "left").fillna(
            1, ["blocks", "anchor_step"]
        )
        assignments = assignments.select(
            "*",
            *aliased_columns(
                block="pmod(xxhash64('block', text_key), blocks)",
                anchor="text_key = pivot OR pmod(xxhash64('anchor', text_key), anchor_step) = 0",
            ),
        )
        tile_col = expr(
            "explode(if(anchor, sequence(0, blocks - 1), array(block))) AS tile"
        )
        intra_block_edges = self._compare(
            assignments.select("pivot", "text_key", "anchor", tile_col)
        )
        if not large_groups.rows:
            return intra_block_edges.select("node", "root")
        cross_block_edges = self._compare(
            self._remaining_tiles(assignments.where("blocks > 1"), intra_block_edges)
        )
        return intra_block_edges.union(cross_block_edges).select("node", "root")

    def _remaining_tiles(self, assignments: DataFrame, within: DataFrame) -> DataFrame:
        """Build tiles that pair each block with the texts outside its group's largest class."""
        class_sizes = within.groupBy("pivot", "root").count()
        largest_classes = class_sizes.groupBy("pivot").agg(
            *aliased_columns(root="max(struct(count, root)).root")
        )
        resolved = (
            filter_by_keys(within, largest_classes)
            .select("pivot", "text_key")
            .distinct()
        )
        unresolved = self.scratch.stage(
            assignments.join(resolved, ["pivot", "text_key"], "left_anti")
        ).frame
        assignments = filter_by_keys(assignments, unresolved.select("pivot").distinct())
        singletons = self.scratch.stage(self._loners(assignments))
        unresolved, assignments = (
            join_lookup(df, singletons, ["text_key"], "left_anti")
            for df in (unresolved, assignments)
        )
        shard_counts = self.scratch.stage(self._divided(unresolved, "parties"))

        def explode_tiles(df: DataFrame, tiles_sql: str) -> DataFrame:
            return join_lookup(df, shard_counts, ["pivot"]).selectExpr(
                "pivot", "text_key", "anchor", f"explode({tiles_sql}) AS tile"
            )

        shard_sql = "pmod(xxhash64('party', text_key), parties)"
        block_tiles = explode_tiles(
            assignments, "sequence(block * parties, (block + 1) * parties - 1)"
        )
        return block_tiles.union(
            explode_tiles(
                unresolved, f"sequence({shard_sql}, blocks * parties - 1, parties)"
            )
        )

    def _loners(self, candidates: DataFrame) -> DataFrame:
        """Return the ``text_key`` of each candidate that cannot reach the threshold with any other.

        The fraction of a text's shingles found in other candidates is an upper bound on its
        similarity. Partial aggregation combines frequent shingles before the shuffle.
        """
        texts = filter_by_keys(self.texts, candidates.select("text_key").distinct())
        return (
            texts.select("text_key", self.minhash.shingles("text").alias("shingles"))
            .selectExpr(
                "text_key", "size(shingles) AS total", "explode(shingles) AS shingle"
            )
            .groupBy("shingle")
            .agg(
                *aliased_columns(
                    holders="count(*)", text_key="max(text_key)", total="max(total)"
                )
            )
            .where("holders = 1")
            .groupBy("text_key")
            .agg(*aliased_columns(shared="(max(total) - count(*)) / max(total)"))
            .where(col("shared") < self.threshold)
            .select("text_key")
        )

    def _divided(
        self, candidates: DataFrame, output_col: str, **extra_aggs: str
    ) -> DataFrame:
        num_splits_sql = (
            f"least(ceil(sum(size) / {BLOCK_BYTES.of(candidates)}), count(*))"
        )
        return candidates.groupBy("pivot").agg(
            *aliased_columns(**{output_col: num_splits_sql}, **extra_aggs)
        )

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Return ``pivot, text_key, node, root`` for each text with a near duplicate in its tile."""
        shingle_words = self.minhash.shingle_words
        threshold = self.threshold

        def cluster_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("anchor", "descending"), ("node", "ascending")])
            texts = [
                text for _, batch in iter_text_slices(tile["text"]) for text in batch
            ]
            roots = cluster_by_jaccard(texts, shingle_words, threshold)
            tile_edges = tile.select(["pivot", "text_key", "node"])
            tile_edges = tile_edges.append_column("root", tile["node"].take(roots))
            return tile_edges.filter(np.bincount(roots)[roots] > 1)

        edges = (
            tiles.distinct()
            .join(self.texts.hint("merge"), "text_key")
            .select("*", _text_digest(col("text")))
            .groupBy("pivot", "tile")
            .applyInArrow(
                cluster_tile, "pivot bigint, text_key bigint, node binary, root binary"
            )
        )
        return self.scratch.stage(edges).frame
