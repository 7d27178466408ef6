"""Comparisons of evaluation results across models and feature counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    getbit,
    greatest,
    lag,
    length,
    lit,
    posexplode,
    rank,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from foldwise.defaults import MODEL_NAMES
from foldwise.functions.numbers import (
    FLOAT_TOLERANCE,
    round_for_comparison,
    zero_if_negligible,
)
from foldwise.keys import STEP_KEYS
from foldwise.operators.outcomes import build_outcome_bitmaps

MAX_ACCURACY_SHORTFALL = 0.01

# Critical values at the 5% level for four models: chi-squared with three degrees of freedom, and Nemenyi's q.
_FRIEDMAN_CRITICAL_VALUE = 7.815
_NEMENYI_Q = 2.569


def build_leaderboard(
    metrics: DataFrame, model_names: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Return the mean value, mean rank and win count across runs for each feature count, metric and model.

    `metrics` has a `mean_value` per run, feature count, metric and model. Only comparisons that include
    every model are counted. Tied models get their average rank, and all models tied for first get a win.
    """
    rounded_value = round_for_comparison("mean_value")
    rank_window = Window.partitionBy(*STEP_KEYS, "metric").orderBy(rounded_value.desc())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = metrics.filter(col("model_name").isin(*model_names)).withColumns(
        {
            "first_rank": rank().over(rank_window),
            "last_rank": count("*").over(rank_window),
            "n_models": count("*").over(full_window),
        }
    )
    return (
        ranked.filter(col("n_models") == len(model_names))
        .groupBy("n_features", "metric", "model_name")
        .agg(
            count("*").alias("n_contests"),
            avg("mean_value").alias("mean_value"),
            avg((col("first_rank") + col("last_rank")) / 2).alias("mean_rank"),
            count_if(col("first_rank") == 1).alias("n_wins"),
        )
    )


def friedman_nemenyi_test(leaderboard: DataFrame) -> DataFrame:
    """Run the Friedman test, followed by the Nemenyi post-hoc test against the top-ranked model.

    `leaderboard` is the output of `build_leaderboard` for the four standard models. `is_behind` is true when the
    Friedman test is significant and the model's `rank_gap` exceeds `critical_difference`.
    No tie correction is applied, which makes the test conservative.
    """
    n_models = len(MODEL_NAMES)
    metric_window = Window.partitionBy("n_features", "metric")
    variance = n_models * (n_models + 1) / (12 * col("n_contests"))
    test_stats = leaderboard.select(
        "n_features", "metric", "model_name", "n_contests", "mean_rank"
    ).withColumns(
        {
            "friedman": F.sum((col("mean_rank") - (n_models + 1) / 2) ** 2).over(
                metric_window
            )
            / variance,
            "rank_gap": col("mean_rank") - F.min("mean_rank").over(metric_window),
            "critical_difference": _NEMENYI_Q * sqrt(2 * variance),
        }
    )
    is_gap_significant = col("rank_gap") > col("critical_difference")
    return test_stats.withColumn(
        "is_behind", (col("friedman") > _FRIEDMAN_CRITICAL_VALUE) & is_gap_significant
    )


def paired_accuracy_test(fits: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Run a paired t-test on `accuracy` over the shared folds of each model pair in each group.

    `fits` must contain one grid entry per model.
    """
    difference = col("a.accuracy") - col("b.accuracy")
    mean = zero_if_negligible(avg(difference))
    stddev = stddev_samp(difference)
    return (
        _build_model_pairs(fits, [*group_keys, "repeat_no", "fold_no"], ["accuracy"])
        .groupBy(*group_keys, "model_a", "model_b")
        .agg(
            count("*").alias("n_pairs"),
            count_if(difference > 0).alias("wins_a"),
            count_if(difference < 0).alias("wins_b"),
            mean.alias("mean_diff"),
            when(stddev >= FLOAT_TOLERANCE, mean * sqrt(count("*")) / stddev).alias(
                "t_value"
            ),
        )
    )


def compute_model_disagreement(
    predictions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the contingency table and McNemar's statistic per group and model pair, over the samples both scored.

    `predictions` must contain one grid entry per model. Models are compared using bitmaps, 64 samples at a time.
    """
    fold_keys = [*group_keys, "fold_no"]
    bitmaps = build_outcome_bitmaps(predictions, [*fold_keys, "model_name"]).selectExpr(
        "*", "tp | tn AS hit", "fp | fn AS miss"
    )
    cell_exprs = {
        "both_right": "a.hit & b.hit",
        "only_a": "a.hit & b.miss",
        "only_b": "a.miss & b.hit",
        "both_wrong": "a.miss & b.miss",
    }
    contingency_table = (
        _build_model_pairs(bitmaps, [*fold_keys, "word_no"], ["hit", "miss"])
        .groupBy(*group_keys, "model_a", "model_b")
        .agg(
            *(
                expr(f"sum(bit_count({bits})) AS {name}")
                for name, bits in cell_exprs.items()
            )
        )
        .filter(greatest(*cell_exprs) > 0)
    )
    only_a, only_b = col("only_a"), col("only_b")
    return contingency_table.withColumn(
        "mcnemar", try_divide((only_a - only_b) ** 2, only_a + only_b)
    )


def evaluate_majority_vote(
    predictions: DataFrame,
    group_keys: Sequence[str],
    model_names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Compare the accuracy of the majority vote with that of the best single model in each group.

    `predictions` must contain one grid entry per model, and may contain duplicates. Only samples scored by every
    model in the same fold are counted. A tied vote counts as half correct, and ties for the best model are broken
    by the order of `model_names`.
    """
    is_correct = (col("label") == col("prediction")).cast("int")
    hits = array(
        *(F.max(when(col("model_name") == name, is_correct)) for name in model_names)
    )
    sample_hits = predictions.groupBy(*group_keys, "fold_no", "row_id").agg(
        hits.alias("hits")
    )
    hit_cols = [col("hits")[model_idx] for model_idx in range(len(model_names))]
    vote_margin = 2 * col("n_right") - len(model_names)
    totals = (
        sample_hits.withColumn("n_right", sum(hit_cols))
        .dropna(subset="n_right")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_samples"),
            count_if(vote_margin == 0).alias("n_tied"),
            count_if(col("n_right") == 0).alias("n_all_wrong"),
            avg((signum(vote_margin) + 1) / 2).alias("vote_accuracy"),
            array(*map(avg, hit_cols)).alias("accuracies"),
        )
    )
    best_accuracy = array_max("accuracies")
    best_model = array(*map(lit, model_names))[
        array_position("accuracies", best_accuracy) - 1
    ]
    comparison_cols = {
        "best_model": best_model,
        "best_accuracy": best_accuracy,
        "gain": col("vote_accuracy") - best_accuracy,
    }
    return totals.withColumns(comparison_cols).drop("accuracies")


def with_pareto_frontier(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add `n_better` and `on_frontier` to candidates that have `accuracy` and `fit_seconds` columns.

    A candidate is dominated by any other in its group that is at least as accurate and as fast, and not
    equal in both. Dominating candidates are counted without pairwise comparison. With accuracies dense-ranked
    in descending order, the most significant bit at which two ranks differ is always 0 in the smaller
    rank. So one running count per bit, ordered by fit time, counts each more accurate candidate exactly
    once, using O(n log n) rows instead of O(n^2).
    """
    fit_seconds = round_for_comparison("fit_seconds")
    accuracy_window = Window.partitionBy(*group_keys).orderBy(
        round_for_comparison("accuracy").desc()
    )
    ranked = candidates.withColumn("tier", dense_rank().over(accuracy_window) - 1)
    ranked = ranked.withColumns(
        {
            "n_faster_equals": rank().over(
                Window.partitionBy(*group_keys, "tier").orderBy(fit_seconds)
            )
            - 1,
            "n_digits": length(
                F.bin(F.max("tier").over(Window.partitionBy(*group_keys)))
            ),
        }
    )
    exploded = ranked.withColumn(
        "digit", explode(sequence(lit(0), col("n_digits") - 1))
    )
    rank_bit = getbit("tier", "digit")
    prefix_window = Window.partitionBy(
        *group_keys, "digit", expr("shiftright(tier, digit + 1)")
    ).orderBy(fit_seconds)
    counts = exploded.withColumn(
        "n_more_accurate", rank_bit * F.sum(1 - rank_bit).over(prefix_window)
    )
    n_better = F.sum("n_more_accurate") + F.max("n_faster_equals")
    return counts.groupBy(*candidates.columns).agg(
        n_better.alias("n_better"), (n_better == 0).alias("on_frontier")
    )


def with_accuracy_gains(
    steps: DataFrame,
    sweep_keys: Sequence[str],
    tolerance: float = MAX_ACCURACY_SHORTFALL,
) -> DataFrame:
    """Add each feature count's `accuracy` gain over the next smaller count in its sweep.

    `is_enough` flags the smallest feature count whose accuracy is within `tolerance` of the sweep's best.
    """
    sweep_window = Window.partitionBy(*sweep_keys).orderBy("n_features")
    full_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_within_tolerance = (
        round_for_comparison(F.max("accuracy").over(full_window) - col("accuracy"))
        <= tolerance
    )
    gains = steps.withColumns(
        {
            "previous_n_features": lag("n_features").over(sweep_window),
            "gain": zero_if_negligible(
                col("accuracy") - lag("accuracy").over(sweep_window)
            ),
            "close_count": when(is_within_tolerance, col("n_features")),
        }
    )
    is_enough = col("n_features") == F.min("close_count").over(full_window)
    return gains.withColumn("is_enough", is_enough).drop("close_count")


def _build_model_pairs(
    results: DataFrame, group_keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per model pair in each group, as structs `a` and `b` ordered by model name.

    Each group has one pre-aggregated row per model, so the collected list does not grow with the data.
    """
    model_struct = struct("model_name", *value_cols)
    model_lists = results.groupBy(*group_keys).agg(
        sort_array(collect_list(model_struct)).alias("models")
    )
    exploded = model_lists.select("*", posexplode("models").alias("place", "a"))
    pairs = exploded.withColumn(
        "b", explode(F.slice("models", col("place") + 2, size("models")))
    )
    return pairs.selectExpr("*", "a.model_name AS model_a", "b.model_name AS model_b")
