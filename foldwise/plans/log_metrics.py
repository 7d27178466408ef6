"""Jobs that evaluate the held-out predictions logged by earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.keys import (
    CROSS_VALIDATION_KEYS,
    FIT_KEYS,
    PREDICTION_KEYS,
    REPEAT_KEYS,
    STEP_KEYS,
)
from foldwise.operators.evaluation import (
    compute_auc_by_score,
    compute_binned_auc,
    evaluate,
    compute_roc_points,
)
from foldwise.operators.outcomes import rates_by_class
from foldwise.operators.summaries import (
    flag_best_params,
    aggregate_fold_metrics,
    summarize_repeats,
)
from foldwise.sources.logs import prediction_rejection_reason, read_predictions
from foldwise.sources.tables import read_table, write_table
from foldwise.workspace import resolve_job_dir


def fold_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate logged predictions to one row per fit, with its confusion counts and the six metrics.

    `auc` is null for a fold that lacks either label, and `specificity` for one without label 1. Rows with
    an invalid label, prediction or score are excluded and written to `quarantine`.
    """
    predictions_df = read_table(spark, data_dir, "fold_predictions")
    rejected_df = (
        predictions_df.withColumn("reason", prediction_rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )
    write_table(
        rejected_df, f"{resolve_job_dir(spark, 'fold_metrics', output_dir)}/quarantine"
    )
    return _evaluate_logged_predictions(spark, data_dir)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged fit's AUC with the AUC obtained by ranking on the margin `raw_1 - raw_0`.

    A large gap between `auc_raw` and `auc_margin` means that the reported AUC understates model performance.
    """
    return compute_auc_by_score(
        read_predictions(spark, data_dir), FIT_KEYS, PREDICTION_KEYS
    )


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged fit's AUC from at most 1,000 ROC points, comparable with MLlib's default evaluator.

    `n_bins` is the number of points kept. The AUC is exact if the fit has no more distinct scores than that.
    """
    return compute_binned_auc(
        read_predictions(spark, data_dir), FIT_KEYS, PREDICTION_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ROC points of each logged cross-validation, pooled across folds, for threshold selection.

    Thresholds apply to `raw_1 - raw_0`, and `tp` and `fp` count the rows at or above them. See
    `compute_roc_points` for `is_best`.
    """
    return compute_roc_points(
        read_predictions(spark, data_dir), CROSS_VALIDATION_KEYS, PREDICTION_KEYS
    )


def per_class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class rates, since weighted metrics can hide poor performance on one class.

    Returns two rows per logged cross-validation, pooled across folds, each with `metric_label` as the positive class.
    """
    return rates_by_class(read_predictions(spark, data_dir), CROSS_VALIDATION_KEYS)


def cv_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate `fold_metrics` to one row per cross-validation and metric, with the fold count, mean, min and max."""
    return aggregate_fold_metrics(
        _evaluate_logged_predictions(spark, data_dir), CROSS_VALIDATION_KEYS
    )


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best hyperparameter setting of each logged grid search, per repeat, model and metric.

    `n_candidates` counts the grid entries with a non-null metric. An entry missing from `param_grid` can
    still be selected, with a null name and value.
    """
    group_keys = [*REPEAT_KEYS, "model_name"]
    flagged_df = flag_best_params(cv_mean_metrics(spark, data_dir), group_keys)
    best_df = flagged_df.filter(col("is_best") & (col("n_candidates") > 0))
    best_params_df = best_df.join(
        read_table(spark, data_dir, "param_grid"), ["model_name", "param_idx"], "left"
    )
    return best_params_df.select(
        *group_keys,
        "metric",
        "n_candidates",
        "param_idx",
        "mean_value",
        "param_name",
        "param_value",
    )


def metrics_by_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best grid entry's metric value in each repeat, to show how reproducible logged results are.

    Returns one row per run, feature count, model and metric. Repeats in which a metric is undefined are skipped.
    """
    return summarize_repeats(_evaluate_logged_predictions(spark, data_dir), STEP_KEYS)


def _evaluate_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(read_predictions(spark, data_dir), FIT_KEYS, PREDICTION_KEYS)
