"""Aggregation of per-fit metrics and timings into a study report.

Fits are keyed by `repeat_no`, `model_name`, `param_idx` and `fold_no` within a `scope`: the columns
that identify a study, such as the run and the feature count. The same operators therefore
summarize both a live study and historical logs.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from foldwise.defaults import METRICS
from foldwise.functions.arrays import collect_sorted_list
from foldwise.functions.metrics import n_scored
from foldwise.functions.numbers import round_for_comparison, zero_if_negligible
from foldwise.functions.text import feature_list_text, mean_spread_text

NO_PARAMS = "-"


def mean_over_folds(fold_metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's scored sample count and the unweighted mean of each metric across folds."""
    n_samples = F.sum(n_scored()).alias("n_samples")
    return fold_metrics_df.groupBy(*keys).agg(
        n_samples, *(avg(name).alias(name) for name in METRICS)
    )


def aggregate_fold_metrics(
    fold_metrics_df: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return one row per group and `metric`, with the count, mean, min and max across folds.

    Folds are weighted equally regardless of size, and null values are excluded.
    """
    summaries = [
        struct(
            lit(name).alias("metric"),
            count(name).alias("n_folds"),
            avg(name).alias("mean_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in metrics
    ]
    aggregated_df = fold_metrics_df.groupBy(*keys).agg(
        array(*summaries).alias("summaries")
    )
    return aggregated_df.select(*keys, inline("summaries"))


def flag_best_params(
    means_df: DataFrame, keys: Sequence[str], smaller_is_better: Collection[str] = ()
) -> DataFrame:
    """Add `is_best` to flag the grid entry with the best `mean_value` per group and `metric`.

    Ties are broken by the smallest `param_idx`, and null values rank last.
    `n_candidates` counts the entries with a non-null value.
    """
    value = round_for_comparison("mean_value")
    sort_key = when(col("metric").isin(*smaller_is_better), -value).otherwise(value)
    rank_window = Window.partitionBy(*keys, "metric").orderBy(
        sort_key.desc_nulls_last(), "param_idx"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return means_df.withColumns(
        {
            "is_best": row_number().over(rank_window) == 1,
            "n_candidates": count("mean_value").over(full_window),
        }
    )


def get_best_metrics_by_repeat(
    fold_metrics_df: DataFrame, scope: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return the highest fold mean across the grid per model and repeat, with one column per metric."""
    repeat_keys = [*scope, "model_name", "repeat_no"]
    means_df = fold_metrics_df.groupBy(*repeat_keys, "param_idx").agg(
        *(avg(name).alias(name) for name in metrics)
    )
    return means_df.groupBy(*repeat_keys).agg(
        *(F.max(name).alias(name) for name in metrics)
    )


def summarize_repeats(
    fold_metrics_df: DataFrame, scope: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return each repeat's best value per model and metric, with their mean and population standard deviation."""
    model_keys = [*scope, "model_name"]
    best_df = get_best_metrics_by_repeat(fold_metrics_df, scope, metrics)
    values_df = best_df.unpivot(
        [*model_keys, "repeat_no"], list(metrics), "metric", "value"
    ).dropna(subset="value")
    return values_df.groupBy(*model_keys, "metric").agg(
        sort_array(collect_list("repeat_no")).alias("repeat_nos"),
        collect_sorted_list("value", "repeat_no").alias("repeat_values"),
        avg("value").alias("mean_value"),
        _denoised_stddev("value").alias("std_value"),
    )


def fold_times(fits_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the fit count and fit time in seconds per model and fold, summed over the parameter grid."""
    return fits_df.groupBy(*scope, "model_name", "repeat_no", "fold_no").agg(
        count("*").alias("n_fits"), F.sum("fit_seconds").alias("fit_seconds")
    )


def summarize_fit_times(fits_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return `t4` (each repeat's mean seconds per fold) and `t5` (their mean and standard deviation) per model."""
    model_keys = [*scope, "model_name"]
    repeat_times_df = (
        fold_times(fits_df, scope)
        .groupBy(*model_keys, "repeat_no")
        .agg(F.sum("n_fits").alias("n_fits"), avg("fit_seconds").alias("seconds"))
    )
    summary_df = repeat_times_df.groupBy(*model_keys).agg(
        F.sum("n_fits").alias("n_fits"),
        collect_sorted_list("seconds", "repeat_no").alias("t4"),
        avg("seconds").alias("t5_mean"),
        _denoised_stddev("seconds").alias("t5_std"),
    )
    return summary_df.withColumn("t5", mean_spread_text(col("t5_mean"), col("t5_std")))


def build_study_report(
    fold_metrics_df: DataFrame,
    fits_df: DataFrame,
    subsets_df: DataFrame,
    scope: Sequence[str],
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Build a report of each model's features, timings and per-repeat metric values.

    `scope` must include `n_features`. `subsets_df` has one row per scope with `feature_names`, `draw_seconds`
    (reported as `t1`) and `build_seconds` (`t2`). Missing subsets or timings produce nulls.
    """
    model_keys = [*scope, "model_name"]
    model_metrics_df = (
        get_best_metrics_by_repeat(fold_metrics_df, scope, metrics)
        .groupBy(*model_keys)
        .agg(
            *(
                collect_sorted_list(zero_if_negligible(col(name)), "repeat_no").alias(
                    name
                )
                for name in metrics
            )
        )
    )
    subset_details_df = subsets_df.select(
        *scope,
        feature_list_text(col("n_features"), col("feature_names")).alias("features"),
        col("draw_seconds").alias("t1"),
        col("build_seconds").alias("t2"),
    )
    # Avoid a broadcast join: the feature lists are far larger than Spark's size estimate.
    joined_df = model_metrics_df.join(
        summarize_fit_times(fits_df, scope), model_keys, "left"
    ).join(subset_details_df.hint("merge"), list(scope), "left")
    timing_columns = ["t1", "t2", "t4", "t5_mean", "t5_std", "t5"]
    return joined_df.select(
        *model_keys,
        lit(NO_PARAMS).alias("params"),
        "features",
        *timing_columns,
        *metrics,
    )


def _denoised_stddev(name: str) -> Column:
    return zero_if_negligible(stddev_pop(name))
