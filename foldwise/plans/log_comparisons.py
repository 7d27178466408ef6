"""Jobs that compare models and feature counts across logged runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from foldwise.keys import MODEL_SELECTION_KEYS, FIT_KEYS, REPEAT_KEYS, STEP_KEYS
from foldwise.operators.comparisons import (
    compute_model_disagreement,
    with_pareto_frontier,
    build_leaderboard,
    paired_accuracy_test,
    friedman_nemenyi_test,
    with_accuracy_gains,
    evaluate_majority_vote,
)
from foldwise.operators.outcomes import confusion_counts
from foldwise.operators.summaries import get_best_metrics_by_repeat
from foldwise.plans.log_metrics import metrics_by_repeat
from foldwise.plans.log_timing import fit_time_summary
from foldwise.sources.logs import is_standard_setting, read_predictions


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the standard classifiers by aggregating the results of all logged runs.

    Returns one row per feature count, metric and model. Runs are weighted equally; see `build_leaderboard`.
    """
    return build_leaderboard(metrics_by_repeat(spark, data_dir))


def model_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the rank differences in `model_leaderboard` for significance, treating runs as independent trials.

    Returns one row per feature count, metric and model, with its `rank_gap` to the top-ranked model; see
    `friedman_nemenyi_test`.
    """
    return friedman_nemenyi_test(model_leaderboard(spark, data_dir))


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test on the fold accuracies of each pair of models.

    Returns one row per run, feature count and model pair, using standard settings. Differences are `model_a`
    minus `model_b`, and `t_value` is null if they have zero variance.
    """
    predictions_df = read_predictions(spark, data_dir).filter(is_standard_setting())
    return paired_accuracy_test(confusion_counts(predictions_df, FIT_KEYS), STEP_KEYS)


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples that only one model of a pair classified correctly, to identify complementary models.

    Returns one row per run, feature count, repeat and model pair, using standard settings.
    """
    predictions_df = read_predictions(spark, data_dir).filter(is_standard_setting())
    return compute_model_disagreement(predictions_df, REPEAT_KEYS)


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a majority vote of the four standard models with the best single model, without retraining.

    Returns one row per run, feature count and repeat. The best model is selected post hoc, so `gain` is conservative.
    """
    return evaluate_majority_vote(
        read_predictions(spark, data_dir).filter(is_standard_setting()), REPEAT_KEYS
    )


def accuracy_time_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Pareto frontier of accuracy versus fit time, over models and feature counts.

    Returns one row per configuration with predictions and fit times. `n_better` counts those that dominate it.
    """
    fit_times_df = fit_time_summary(spark, data_dir).select(
        *MODEL_SELECTION_KEYS, col("t5_mean").alias("fit_seconds")
    )
    return with_pareto_frontier(
        _compute_mean_accuracy(spark, data_dir).join(
            fit_times_df, list(MODEL_SELECTION_KEYS)
        ),
        ["run_id"],
    )


def feature_count_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy gain at each successive feature count of a logged sweep, to show where it plateaus.

    `is_enough` flags, per run and model, the smallest count within one percentage point of the best accuracy.
    """
    accuracy_df = _compute_mean_accuracy(spark, data_dir).select(
        "run_id", "model_name", "n_features", "accuracy"
    )
    return with_accuracy_gains(accuracy_df, ["run_id", "model_name"])


def _compute_mean_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same mean accuracy as `metrics_by_repeat`, avoiding the score sort that AUC requires."""
    counts_df = confusion_counts(read_predictions(spark, data_dir), FIT_KEYS)
    return (
        get_best_metrics_by_repeat(counts_df, STEP_KEYS, ["accuracy"])
        .groupBy(*MODEL_SELECTION_KEYS)
        .agg(avg("accuracy").alias("accuracy"))
    )
