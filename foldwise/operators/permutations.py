"""Cross-validated label permutation tests and permutation feature importance."""

import math
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from foldwise.functions.arrays import collect_sorted_list
from foldwise.functions.hashing import seeded_hash
from foldwise.functions.metrics import accuracy_agg
from foldwise.functions.numbers import round_for_comparison, zero_if_negligible
from foldwise.operators.bayes_studies import BayesValidation
from foldwise.operators.classifiers import (
    MAX_PARTITION_CELLS,
    to_dense_vectors,
    run_concurrently,
    score_with_models,
)
from foldwise.operators.folds import (
    FoldPlan,
    attach_folds,
    assign_stratified_folds,
    shuffle_within_groups,
)
from foldwise.operators.naive_bayes import FoldTotals
from foldwise.operators.samples import Samples
from foldwise.operators.skew import scale_shuffle_partitions
from foldwise.operators.validation import TaggedModels, Validator
from foldwise.workspace import materialize

N_SHUFFLES = 99

# Permutations are validated in chunks whose class totals contain at most this many values (16 MB).
_TOTALS_PER_PASS = 2_000_000
_MAX_CONCURRENT_PASSES = 3
_BASELINE_FEATURE_IDX = -1


def compute_permuted_label_accuracy(
    samples: Samples, n_shuffles: int = N_SHUFFLES, plan: FoldPlan = FoldPlan()
) -> DataFrame:
    """Compute cross-validated naive Bayes `accuracy` for each label permutation (`shuffle_no`).

    `n_changed` counts the samples whose label changed. Permutation 0 keeps the original labels and holds
    the `p_value`: the fraction of all permutations, including itself, with equal or higher accuracy.
    """
    samples.require(plan.n_folds)
    shuffle_no = col("shuffle_no")
    exploded_df = samples.labels.withColumn(
        "shuffle_no", explode(sequence(lit(0), lit(n_shuffles)))
    )
    digest = seeded_hash(plan.seed, lit("shuffle"), shuffle_no, "row_id")
    ranked_df = shuffle_within_groups(exploded_df, ["shuffle_no"], digest, samples.size)
    label = when(shuffle_no == 0, col("label")).otherwise(
        (col("place") <= samples.counts[1]).cast("int")
    )
    permuted_df = ranked_df.withColumns(
        {"label": label, "is_changed": label != col("label")}
    ).drop("place")
    with scale_shuffle_partitions(
        exploded_df.sparkSession, samples.size * (n_shuffles + 1)
    ):
        folds_df = materialize(
            assign_stratified_folds(
                permuted_df, ["shuffle_no", "label"], lit(0), plan, max(samples.counts)
            )
        )
        by_sample_df = folds_df.groupBy("row_id").agg(
            collect_sorted_list("fold_no", "shuffle_no").alias("folds"),
            collect_sorted_list("label", "shuffle_no").alias("labels"),
        )
        df = materialize(attach_folds(samples, by_sample_df).rows)

    # Coalesce because every partition emits totals of the same size, regardless of its row count.
    df = df.coalesce(
        math.ceil(samples.size * (samples.width + n_shuffles) / MAX_PARTITION_CELLS)
    )
    chunk_size = max(1, _TOTALS_PER_PASS // (2 * plan.n_folds * samples.width))

    def validate_chunk(start: int) -> DataFrame:
        chunk_cols = {
            "folds": F.slice("folds", start + 1, chunk_size),
            "label": F.slice("labels", start + 1, chunk_size),
        }
        chunk_samples = replace(samples, rows=df.withColumns(chunk_cols))
        validation = BayesValidation(
            chunk_samples, plan, FoldTotals.measure(chunk_samples)
        )
        perm_ids = range(n_shuffles + 1)[start : start + chunk_size]
        fits = [
            fit
            for split, perm_id in enumerate(perm_ids)
            for fit in validation.fits(split, shuffle_no=perm_id)
        ]
        return materialize(validation.fold_accuracy(fits))

    chunk_dfs = run_concurrently(
        df.sparkSession,
        validate_chunk,
        range(0, n_shuffles + 1, chunk_size),
        _MAX_CONCURRENT_PASSES,
    )
    accuracy_df = materialize(
        reduce(DataFrame.union, chunk_dfs)
        .groupBy("shuffle_no")
        .agg(avg("accuracy").alias("accuracy"))
    )
    accuracies = dict(
        accuracy_df.select("shuffle_no", round_for_comparison("accuracy")).collect()
    )
    p_value = sum(value >= accuracies[0] for value in accuracies.values()) / len(
        accuracies
    )
    count_aggs = count("*").alias("n_samples"), count_if("is_changed").alias(
        "n_changed"
    )
    counts_df = folds_df.groupBy("shuffle_no").agg(*count_aggs)
    return counts_df.join(accuracy_df, "shuffle_no").withColumn(
        "p_value", when(shuffle_no == 0, p_value)
    )


def compute_permutation_importance(samples: Samples, validator: Validator) -> DataFrame:
    """Compute `importance` per model and `feature_idx`: the drop in held-out accuracy when that feature is permuted.

    `accuracy` is the model's mean over the unpermuted folds, and `place` is the feature's 1-based importance rank.
    """
    evaluate_fold = partial(
        _accuracy_per_permuted_feature, samples.width, validator.plan.seed
    )
    per_fold_df = validator.map_folds(validator.training_set(samples), evaluate_fold)
    accuracy_df = per_fold_df.groupBy("model_name", "feature_idx").agg(
        avg("accuracy").alias("scrambled")
    )
    model_window = Window.partitionBy("model_name")
    baseline = F.max(
        when(col("feature_idx") == _BASELINE_FEATURE_IDX, col("scrambled"))
    ).over(model_window)
    features_df = accuracy_df.withColumn("accuracy", baseline).filter(
        col("feature_idx") != _BASELINE_FEATURE_IDX
    )
    importance_df = features_df.withColumn(
        "importance", zero_if_negligible(col("accuracy") - col("scrambled"))
    ).drop("scrambled")
    rank_window = model_window.orderBy(
        round_for_comparison("importance").desc(), "feature_idx"
    )
    return importance_df.withColumn("place", row_number().over(rank_window))


def _accuracy_per_permuted_feature(
    width: int, seed: int, held_out: DataFrame, models: TaggedModels
) -> DataFrame:
    """Compute accuracy with each feature in turn replaced by the next sample's value in a random ordering.

    A sample's variants are generated, scored and counted within its partition, so they are never shuffled.
    """
    n_rows = held_out.count()
    df = held_out.select(
        lit(0).alias("whole"),
        "row_id",
        "label",
        vector_to_array("features").alias("own"),
    )
    ranked_df = materialize(
        shuffle_within_groups(
            df, ["whole"], seeded_hash(seed, lit("scramble"), "row_id"), n_rows
        )
    )
    shifted_df = ranked_df.select(
        (pmod(col("place") - 2, lit(n_rows)) + 1).alias("place"),
        col("own").alias("borrowed"),
    )
    pairs_df = ranked_df.join(shifted_df.hint("merge"), "place")
    variants_df = pairs_df.withColumn(
        "feature_idx", explode(sequence(lit(_BASELINE_FEATURE_IDX), lit(width - 1)))
    )
    idx = col("feature_idx")
    permuted = concat(
        F.slice("own", 1, idx),
        F.slice("borrowed", idx + 1, 1),
        F.slice("own", idx + 2, width),
    )
    features = (
        when(idx == _BASELINE_FEATURE_IDX, col("own"))
        .otherwise(permuted)
        .alias("features")
    )
    scored_df = score_with_models(
        to_dense_vectors(variants_df.select("label", "feature_idx", features)), models
    )
    return scored_df.groupBy("model_name", "feature_idx").agg(
        accuracy_agg().alias("accuracy")
    )
