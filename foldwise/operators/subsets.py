"""Random feature subsets and row limits."""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, size

from foldwise.defaults import SEED
from foldwise.errors import UnusableData
from foldwise.functions.arrays import array_literal, select_elements
from foldwise.operators.ranking import OrderedGroups
from foldwise.operators.samples import Samples
from foldwise.operators.skew import fits_one_task


def validate_feature_counts(width: int, feature_counts: Sequence[int]) -> None:
    """Raise if `feature_counts` is empty, contains duplicates or has a value outside `[1, width]`."""
    if not feature_counts or len(set(feature_counts)) < len(feature_counts):
        raise ValueError(
            f"feature counts must be given and must differ: {list(feature_counts)}"
        )
    for n_features in feature_counts:
        if not 1 <= n_features <= width:
            raise UnusableData(
                f"cannot draw {n_features} features from a table that has {width}"
            )


def sample_feature_indices(width: int, n_features: int, seed: int = SEED) -> list[int]:
    """Sample feature indices without replacement and return them in sampling order.

    `n_features` is part of the hash, so subsets of different sizes are independent rather than nested.
    The selection depends on the table's width, not on its rows.
    """
    validate_feature_counts(width, [n_features])

    def hash_index(idx: int) -> bytes:
        return hashlib.md5(
            f"{seed}:{n_features}:{idx}".encode(), usedforsecurity=False
        ).digest()

    return sorted(range(width), key=hash_index)[:n_features]


def select_features(samples: Samples, indices: Sequence[int]) -> Samples:
    """Select the features at `indices` from every sample, keeping each label in the same row."""
    features = select_elements(col("features"), array_literal(indices, "int"))
    return replace(
        samples, rows=samples.rows.withColumn("features", features), width=len(indices)
    )


def drop_unused_features(
    samples: Samples, subsets: Iterable[Sequence[int]]
) -> tuple[Samples, np.ndarray]:
    """Prune features that no subset uses, before the samples are shuffled, checkpointed or sent to Python.

    Returns the samples and an array that maps each selected index to its new index. Selecting a feature
    costs more than passing it through, so nothing is pruned unless most features are unused.
    """
    used_indices = np.unique(np.concatenate(list(subsets))).tolist()
    index_map = np.arange(samples.width)
    if len(used_indices) > samples.width // 3:
        return samples, index_map
    index_map[used_indices] = np.arange(len(used_indices))
    return select_features(samples, used_indices), index_map


def build_feature_subsets(
    samples: Samples, subsets: Sequence[Sequence[int]]
) -> DataFrame:
    """Build rows `(n_features, row_id, label, features)` for each feature subset in one pass over the samples."""
    exploded_df = samples.rows.withColumn(
        "draw", explode(array_literal(subsets, "array<int>"))
    )
    features = select_elements(col("features"), col("draw"))
    return exploded_df.select(
        size("draw").alias("n_features"), "row_id", "label", features.alias("features")
    )


def limit_by_row_id(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the `n_rows` rows with the smallest `row_id`.

    Only the ids are ranked. The full rows are then filtered without a shuffle, whereas `orderBy().limit()`
    would move them into a single partition.
    """
    if n_rows < 1:
        raise ValueError(f"the row limit must be positive, not {n_rows}")
    ids_df = df.select("row_id").dropna()
    if fits_one_task(df.sparkSession, n_rows):
        selected_ids_df = ids_df.orderBy("row_id").limit(n_rows)
    else:
        ranked_df = OrderedGroups.sliced_by_range(ids_df, [], ["row_id"]).ranked(
            "place"
        )
        selected_ids_df = ranked_df.filter(col("place") <= n_rows)
    max_id = selected_ids_df.agg(F.max("row_id")).first()[0]
    return df.filter(col("row_id") <= lit(max_id))
