"""Data skew handling: hot key detection, salted joins and partition sizing."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from foldwise.functions.arrays import array_literal
from foldwise.workspace import settings

# Groups up to this many rows are not worth splitting. The config key overrides the limit per session.
MAX_GROUP_ROWS = 100_000
GROUP_ROWS_CONF_KEY = "spark.foldwise.groupRows"
# Broadcast threshold in rows for a table with a few narrow columns: tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
BROADCAST_ROWS_CONF_KEY = "spark.foldwise.broadcastRows"
# Target number of narrow rows for a task that sorts and aggregates whole groups: a few hundred megabytes.
MAX_TASK_ROWS = 500_000
TASK_ROWS_CONF_KEY = "spark.foldwise.taskRows"

_BUCKETS_PER_PARTITION = 32
# Number of feature values that use about as much task memory as one narrow row.
_CELLS_PER_NARROW_ROW = 32


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows from one group that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_CONF_KEY, str(MAX_GROUP_ROWS)))


def fits_one_task(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a group of `n_rows` narrow rows fits in a single task."""
    return n_rows <= get_group_row_limit(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager:
    """Return a context manager that increases the shuffle partition count if `n_rows` narrow rows require it."""
    n_partitions = _required_sort_partitions(spark, n_rows)
    if not n_partitions or n_partitions <= get_shuffle_partitions(spark):
        return nullcontext()
    return settings(spark, {"spark.sql.shuffle.partitions": n_partitions})


def add_join_hint(narrow_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a join hint to a narrow table of known size: broadcast if it is small, otherwise sort-merge.

    Size estimates ignore array lengths, so without a hint Spark may broadcast the feature table.
    """
    return narrow_df.hint(
        "broadcast" if _fits_broadcast(narrow_df.sparkSession, n_rows) else "merge"
    )


def join_wide(
    wide_df: DataFrame, narrow_df: DataFrame, join_key: str, n_rows: int, width: int
) -> DataFrame:
    """Join a narrow table one-to-one with rows of `width` values, bounding the data sorted per task.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count, so without
    repartitioning, the feature data decompressed by each sort-merge join task would grow with the table.
    """
    spark = wide_df.sparkSession
    n_partitions = _required_sort_partitions(
        spark, n_rows * math.ceil(width / _CELLS_PER_NARROW_ROW)
    )
    if n_partitions and not _fits_broadcast(spark, n_rows):
        wide_df, narrow_df = (
            df.repartition(n_partitions, join_key) for df in (wide_df, narrow_df)
        )
    return wide_df.join(add_join_hint(narrow_df, n_rows), join_key)


def ensure_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of `keys`: those with more rows than a single task should process.

    Keys are counted in hash buckets, so the size of the statistics is independent of key cardinality, and
    there are always fewer hot buckets than shuffle partitions. A key that shares a bucket with a
    hot key is also treated as hot, which adds a little overhead but never changes a result.
    `n_rows` is the row count of the non-skewed keys, or 0 if counting was skipped.
    """

    keys: Sequence[str]
    bucket: Column
    tasks_needed: dict[int, int]
    n_rows: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], max_group_size: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by counting rows per bucket in one pass. Skipped if `max_group_size` fits in one task."""
        n_partitions = get_shuffle_partitions(df.sparkSession)
        bucket = pmod(xxhash64(*keys), lit(n_partitions * _BUCKETS_PER_PARTITION))
        if max_group_size is not None and fits_one_task(
            df.sparkSession, max_group_size
        ):
            return cls(keys, bucket, {})
        bucket_sizes = dict(df.groupBy(bucket).count().collect())
        threshold = max(
            get_group_row_limit(df.sparkSession),
            sum(bucket_sizes.values()) / n_partitions,
        )
        hot_buckets = {
            idx: math.ceil(2 * size / threshold)
            for idx, size in bucket_sizes.items()
            if size > threshold
        }
        return cls(
            keys,
            bucket,
            hot_buckets,
            sum(size for idx, size in bucket_sizes.items() if idx not in hot_buckets),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split into non-skewed and hot-key rows. The latter is None if there are no hot keys."""
        if not self.tasks_needed:
            return df, None
        is_hot = self.bucket.isin(*self.tasks_needed)
        return df.filter(~is_hot), df.filter(is_hot)

    def gather(self, non_skewed_df: DataFrame) -> DataFrame:
        """Repartition non-skewed rows by key, scaling the partition count with the row count.

        Spark sizes tasks by compressed bytes, which greatly underestimates the memory used by narrow rows.
        """
        n_partitions = _required_sort_partitions(
            non_skewed_df.sparkSession, self.n_rows
        )
        return (
            non_skewed_df.repartition(n_partitions, *self.keys)
            if n_partitions
            else non_skewed_df.repartition(*self.keys)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, salt_columns: Sequence[str]
    ) -> DataFrame:
        """Inner-join a lookup table with one row per key, salting hot keys with a hash of `salt_columns`."""
        if not self.tasks_needed:
            return df.join(lookup_df, list(self.keys))
        tasks_by_bucket = map_from_arrays(
            array_literal(self.tasks_needed, "long"),
            array_literal(self.tasks_needed.values(), "long"),
        )
        n_salts = coalesce(try_element_at(tasks_by_bucket, self.bucket), lit(1))
        salted_df = df.withColumn("salt", pmod(xxhash64(*salt_columns), n_salts))
        replicated_df = lookup_df.withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "salt"]).drop("salt")


def _fits_broadcast(spark: SparkSession, n_rows: int) -> bool:
    return n_rows <= int(
        spark.conf.get(BROADCAST_ROWS_CONF_KEY, str(MAX_BROADCAST_ROWS))
    )


def _required_sort_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count needed to sort `n_rows` narrow rows, or None if Spark already uses enough."""
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_CONF_KEY, str(MAX_TASK_ROWS)))
    )
    return (
        n_partitions
        if n_partitions
        > min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
        else None
    )
