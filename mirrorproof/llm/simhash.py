"""SimHash fingerprinting and near-duplicate document removal."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.llm.frames import row_key, drop_rows_by_key, with_connected_components
from mirrorproof.llm.hamming import BITS, find_hamming_edges
from mirrorproof.llm.tasks import make_text_udf
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.staging import stage

HASH_SEED = 42

# Bit counts are summed as uint16, so cap the batch size to avoid overflow.
SHINGLES_PER_BATCH = (1 << 16) - 1


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of each full text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeats.
    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle; null or blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return make_text_udf(compute_fingerprints, "bigint")(text)


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only the id, ``fingerprint``, ``component_id`` and ``component_size`` of every row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Each connected
    component is labelled by its smallest id (null if it has none). Empty texts have fingerprint 0,
    which is linked like any other. Duplicate rows are each counted and returned; sharing an id
    does not link rows.
    """
    return _find_components(
        documents, shingle_words, max_distance, identifier, text
    ).select(
        col("id").alias(identifier),
        *aliased_columns(
            fingerprint="node", component_id="class_id", component_size="class_size"
        ),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per connected component, keeping the smallest id.

    Null ids sort last, and ties on id are broken by content. Columns are unchanged.
    """
    members = _find_components(documents, shingle_words, max_distance, identifier, text)
    members = members.where("class_size > 1").groupBy("component", "key").count()
    members = stage(members, as_table=True).frame
    min_key_expr = "min(struct(key.id IS NULL, key)).key"
    canonical_keys = members.groupBy("component").agg(
        *aliased_columns(survivor=min_key_expr)
    )
    duplicate_keys = (
        join_lookup(members, canonical_keys, ["component"])
        .where("key != survivor OR count > 1")
        .selectExpr("key", "key = survivor AS keep_one")
    )
    return drop_rows_by_key(documents, row_key(identifier, text), duplicate_keys)


def _find_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    identifier: str,
    text: str,
) -> DataFrame:
    """Find the connected components of near-duplicate documents.

    Shuffles fingerprints rather than texts, and deduplicates them before building the trie.
    """
    key = row_key(identifier, text).alias("key")
    node = simhash(text, shingle_words).alias("node")
    fingerprints = stage(documents.select(key, node), as_table=True).frame
    nodes = stage(fingerprints.select("node").distinct(), as_table=True).frame
    return with_connected_components(
        fingerprints.select("key.id", "*"), find_hamming_edges(nodes, max_distance)
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), SHINGLES_PER_BATCH):
        hash_bytes = hashes[offset : offset + SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
