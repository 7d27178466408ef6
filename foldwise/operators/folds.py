"""Deterministic cross-validation fold assignment, independent of input order and partitioning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    format_string,
    lit,
    raise_error,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from foldwise.defaults import N_FOLDS, SEED
from foldwise.errors import UnusableData
from foldwise.functions.arrays import collect_sorted_list
from foldwise.functions.hashing import hash_to_bucket, seeded_hash
from foldwise.operators.ranking import OrderedGroups
from foldwise.operators.samples import Samples
from foldwise.operators.skew import get_group_row_limit, add_join_hint, join_wide

FOLD_METHODS = ("stratified", "random")
# Sentinel in a sample's `folds` array for a split that excludes the sample.
EXCLUDED_FOLD = -1


@dataclass(frozen=True)
class FoldPlan:
    """Cross-validation settings: `n_repeats` repeats, each with a new assignment to `n_folds` folds.

    `stratified` assigns folds round-robin per label, so a label's fold sizes differ by at most one. `random`
    assigns each sample independently: it avoids a shuffle, but preserves the class ratio only on average.
    """

    n_folds: int = N_FOLDS
    n_repeats: int = 1
    seed: int = SEED
    method: str = "stratified"

    def __post_init__(self):
        if self.n_folds < 2:
            raise ValueError(f"at least two folds are needed, not {self.n_folds}")
        if self.n_repeats < 1:
            raise ValueError(f"at least one repeat is needed, not {self.n_repeats}")
        if self.method not in FOLD_METHODS:
            raise ValueError(
                f"the method must be one of {FOLD_METHODS}, not {self.method!r}"
            )

    def largest_fold(self, n_samples: int) -> int:
        """Return an upper bound on the size of a fold."""
        return (
            n_samples // self.n_folds + 2 if self.method == "stratified" else n_samples
        )

    def held_out_folds(self) -> list[tuple[int, int]]:
        """Every `(repeat_no, fold_no)`."""
        return [
            (repeat, fold)
            for repeat in range(self.n_repeats)
            for fold in range(self.n_folds)
        ]


def assign_stratified_folds(
    df: DataFrame,
    strata: Sequence[str],
    repeat_no: Column,
    plan: FoldPlan,
    max_stratum_size: int,
) -> DataFrame:
    """Add `fold_no`, assigned round-robin within each stratum in order of a seeded hash of `row_id`."""
    ranked_df = shuffle_within_groups(
        df, strata, seeded_hash(plan.seed, repeat_no, "row_id"), max_stratum_size
    )
    return ranked_df.select(
        *df.columns, ((col("place") - 1) % plan.n_folds).cast("int").alias("fold_no")
    )


def shuffle_within_groups(
    df: DataFrame, keys: Sequence[str], digest: Column, max_group_size: int
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, ordered by a hex digest and then by `row_id`.

    Groups too large for one task are bucketed by digest prefix, which preserves the sort order.
    """
    hashed_df = df.withColumn("digest", digest)
    order = ["digest", "row_id"]
    n_buckets = max_group_size / get_group_row_limit(df.sparkSession)
    if n_buckets > 1:
        digest_prefix = substring("digest", 1, math.ceil(math.log(n_buckets, 16)))
        groups = OrderedGroups.sliced_by(hashed_df, keys, order, digest_prefix)
    else:
        groups = OrderedGroups.whole(hashed_df, keys, order)
    return groups.ranked("place").select(*df.columns, "place")


def assign_folds(samples: Samples, plan: FoldPlan) -> DataFrame:
    """Return one `(repeat_no, row_id, label, fold_no)` row per repeat and sample."""
    df = samples.labels.select(
        explode(_index_sequence(plan.n_repeats)).alias("repeat_no"), "row_id", "label"
    )
    if plan.method == "random":
        return df.withColumn("fold_no", _random_fold(plan, col("repeat_no")))
    samples.require(plan.n_folds)
    return assign_stratified_folds(
        df, ["repeat_no", "label"], col("repeat_no"), plan, max(samples.counts)
    )


def with_folds(
    samples: Samples, plan: FoldPlan, n_partitions: int | None = None
) -> Samples:
    """Add a `folds` array column with each sample's fold number per repeat.

    Rejects data that would leave a fold missing a label. If `n_partitions` is set, the rows are also
    repartitioned and sorted by `row_id`. This shuffles the features once, and the fold join reuses that shuffle.
    """

    def maybe_repartition(df: DataFrame) -> DataFrame:
        return df.repartition(n_partitions, "row_id") if n_partitions else df

    if plan.method == "stratified":
        # Repartition before grouping: a sort-merge join directly over two shuffles uses the session's partition count.
        folds = _collect_folds_by_sample(
            maybe_repartition(assign_folds(samples, plan)), "repeat_no", plan.n_repeats
        )
        if not n_partitions:
            return attach_folds(samples, folds)
        df = maybe_repartition(samples.rows).join(
            add_join_hint(folds, samples.size), "row_id"
        )
    else:
        n_fold_labels = (
            assign_folds(samples, plan)
            .select("repeat_no", "fold_no", "label")
            .distinct()
            .count()
        )
        if n_fold_labels < 2 * plan.n_folds * plan.n_repeats:
            raise UnusableData(
                "a random fold lacks one of the labels; use stratified folds or more samples"
            )
        folds = transform(
            _index_sequence(plan.n_repeats),
            lambda repeat_no: _random_fold(plan, repeat_no),
        )
        df = maybe_repartition(samples.rows).withColumn("folds", folds)
    return replace(
        samples, rows=df.sortWithinPartitions("row_id") if n_partitions else df
    )


def with_nested_folds(samples: Samples, plan: FoldPlan) -> Samples:
    """Add a `folds` array column for nested cross-validation.

    `folds[0]` is the outer fold. `folds[1 + k]` is the inner fold when outer fold `k` is held out:
    the remaining samples are reassigned using the hash order of a second repeat.
    """
    # The largest outer fold holds ceil(m / k) of a label's m samples, and at least k must remain for the inner folds.
    samples.require(math.ceil(plan.n_folds**2 / (plan.n_folds - 1)))
    max_stratum_size = max(samples.counts)
    outer_df = assign_stratified_folds(
        samples.labels, ["label"], lit(0), plan, max_stratum_size
    )
    train_df = outer_df.withColumnRenamed("fold_no", "outer_fold").withColumn(
        "held_out",
        explode(array_remove(_index_sequence(plan.n_folds), col("outer_fold"))),
    )
    inner_df = assign_stratified_folds(
        train_df, ["held_out", "label"], lit(1), plan, max_stratum_size
    )
    folds_df = _collect_folds_by_sample(
        inner_df, "held_out", plan.n_folds - 1, F.min("outer_fold").alias("outer_fold")
    )
    inner_folds = array_insert("folds", col("outer_fold") + 1, EXCLUDED_FOLD)
    folds = concat(array("outer_fold"), inner_folds)
    return attach_folds(samples, folds_df.select("row_id", folds.alias("folds")))


def attach_folds(samples: Samples, folds_df: DataFrame) -> Samples:
    """Join `(row_id, folds)` rows to the samples. This is the only step that may shuffle features."""
    return replace(
        samples,
        rows=join_wide(samples.rows, folds_df, "row_id", samples.size, samples.width),
    )


def split_train_validation(
    df: DataFrame, fold_no: int, fold_col: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation rows for one fold. `fold_col` defaults to the `fold_no` column."""
    fold_col = col("fold_no") if fold_col is None else fold_col
    return df.filter(fold_col != fold_no), df.filter(fold_col == fold_no)


def count_leaked_samples(samples: Samples, plan: FoldPlan) -> DataFrame:
    """Count held-out samples whose features are duplicated in the training set, per repeat and fold.

    A duplicate with the same label inflates a model's score (`n_leaked`), and one with the opposite label
    misleads the model (`n_contradicted`). Samples are pre-aggregated by 128-bit fingerprint, fold and label,
    so no features are shuffled and any number of duplicates reduces to a few rows.
    """
    hashes_df = samples.rows.selectExpr(
        "row_id", "xxhash64(features) AS high", "xxhash64(1, features) AS low"
    )
    hash_keys = ["repeat_no", "high", "low"]
    counts_df = (
        assign_folds(samples, plan)
        .join(hashes_df, "row_id")
        .groupBy(*hash_keys, "fold_no", "label")
        .count()
    )
    occurrences = collect_list(struct("fold_no", "label")).over(
        Window.partitionBy(*hash_keys)
    )

    def count_duplicated(label_operator: str) -> Column:
        is_duplicate = (
            f"other.fold_no != fold_no AND other.label {label_operator} label"
        )
        return expr(f"sum(if(exists(others, other -> {is_duplicate}), count, 0))")

    return (
        counts_df.withColumn("others", occurrences)
        .groupBy("repeat_no", "fold_no")
        .agg(
            F.sum("count").alias("n_samples"),
            count_duplicated("=").alias("n_leaked"),
            count_duplicated("!=").alias("n_contradicted"),
        )
    )


def _collect_folds_by_sample(
    df: DataFrame, order_col: str, n_expected: int, *extra_aggs: Column
) -> DataFrame:
    duplicate_id_error = raise_error(format_string("row_id %s is not unique", "row_id"))
    folds = when(
        count("*") == n_expected, collect_sorted_list("fold_no", order_col)
    ).otherwise(duplicate_id_error)
    return df.groupBy("row_id").agg(folds.alias("folds"), *extra_aggs)


def _random_fold(plan: FoldPlan, repeat_no: Column) -> Column:
    return hash_to_bucket(seeded_hash(plan.seed, repeat_no, "row_id"), plan.n_folds)


def _index_sequence(length: int) -> Column:
    return sequence(lit(0), lit(length - 1))
