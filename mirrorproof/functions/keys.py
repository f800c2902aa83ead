"""Column expressions for keys and opaque values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

SHA256_BYTES = 32


def hash_sample_predicate(n: int, keys: Sequence[str], salt: str) -> Column:
    """Return a predicate matching about one in ``n`` keys by hash, so retries are deterministic.

    Samples with different salts are independent. With the same salt, the sample for a multiple
    of ``n`` is a subset of the sample for ``n``.
    """
    return expr(f"pmod(xxhash64('{salt}', {', '.join(keys)}), {n}) = 0")


def fingerprint(value: str) -> Column:
    """Return a fingerprint of at most 33 bytes for comparing values for equality.

    Values of up to 32 bytes are used as is. Longer ones become a marker byte plus their SHA-256.
    """
    return expr(
        f"""CASE WHEN octet_length({value}) <= {SHA256_BYTES} THEN binary({value})
                 ELSE concat(X'00', unhex(sha2({value}, 256))) END"""
    )


def common_prefix_length(left: str, right: str) -> Column:
    """Return the common prefix length in characters (bytes if binary); null if either key is null.

    Uses binary search, so the number of comparisons is logarithmic in the key length.
    """
    candidate_length = "shared + shiftleft(1, bit)"
    return expr(f"""CASE WHEN {left} IS NOT NULL AND {right} IS NOT NULL THEN aggregate(
                sequence(int(log2(length({left}) + 1)), 0, -1), 0,
                (shared, bit) -> if(
                    {candidate_length} <= length({left})
                        AND substr({left}, 1, {candidate_length}) = substr({right}, 1, {candidate_length}),
                    {candidate_length}, shared)) END""")
