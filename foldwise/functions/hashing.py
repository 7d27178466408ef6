"""Deterministic, hash-based randomness.

Random values are derived by hashing a seed and a row key. Unlike `rand()`, they do not depend on
partitioning, so task retries and reruns on another cluster produce the same results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """Return the MD5 hex digest of `<seed>:<col>:<col>...`. Sorting by it gives a pseudorandom row order."""
    return md5(concat_ws(":", lit(seed), *cols))


def hash_to_bucket(digest: Column, n_buckets: int) -> Column:
    """Map a hex digest to a uniformly distributed bucket from 0 to `n_buckets - 1`."""
    return (conv(substring(digest, 1, 12), 16, 10).cast("long") % n_buckets).cast("int")
