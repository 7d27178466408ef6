"""Jobs that fit, cross-validate and tune naive Bayes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, explode, lit, stddev_pop

from foldwise.defaults import METRICS, N_REPEATS
from foldwise.operators.bayes_studies import (
    BayesValidation,
    compute_learning_curve,
    compute_nested_cv_accuracy,
    compute_repeated_cv_metrics,
    tune_smoothing,
)
from foldwise.operators.folds import FOLD_METHODS, FoldPlan
from foldwise.operators.naive_bayes import compute_label_totals, build_weight_table
from foldwise.sources.datasets import (
    read_param_grids,
    read_specimen_samples,
    read_spectra_csv,
)
from foldwise.sources.wide_csv import read_samples

TRAIN_PERCENTS = (1, 5, 10, 25, 50, 100)
STABILITY_REPEATS = 10


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on all spectra features and return the log prior and log weight per label and feature.

    A sample's score for a label is the log prior plus the dot product of its features and the log weights.
    """
    source = read_spectra_csv(spark, data_dir)
    samples = read_samples(source)
    samples.require(1)
    weights_df = build_weight_table(compute_label_totals(samples), samples.size)
    return weights_df.select(
        "label", *source.header.describe(col("feature_idx")), "log_prior", "log_weight"
    )


def naive_bayes_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold naive Bayes scores for each specimen, using the totals of the other folds.

    `raw_0` and `raw_1` are unnormalized joint log probabilities.
    """
    validation = BayesValidation.prepare(read_specimen_samples(spark, data_dir))
    return validation.predictions(validation.fits())


def repeated_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate naive Bayes on the specimens with two repeats, to assess metric stability.

    Returns one row per repeat and fold, with the training size, confusion matrix counts and six metrics.
    """
    return compute_repeated_cv_metrics(
        read_specimen_samples(spark, data_dir), FoldPlan(n_repeats=N_REPEATS)
    )


def fold_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric's variability under random and stratified folds.

    Over ten repeats, `fold_std` is the population standard deviation of the per-fold values, and
    `repeat_std` that of the per-repeat means, which indicates the reliability of a single cross-validation.
    """
    samples = read_specimen_samples(spark, data_dir)
    stratified_df, random_df = (
        compute_repeated_cv_metrics(
            samples, FoldPlan(n_repeats=STABILITY_REPEATS, method=name)
        ).withColumn("method", lit(name))
        for name in FOLD_METHODS
    )
    values_df = stratified_df.unionByName(random_df).unpivot(
        ["method", "repeat_no"], list(METRICS), "metric", "value"
    )
    repeat_mean = avg("value").over(Window.partitionBy("method", "metric", "repeat_no"))
    return (
        values_df.withColumn("repeat_mean", repeat_mean)
        .groupBy("method", "metric")
        .agg(
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("fold_std"),
            stddev_pop("repeat_mean").alias("repeat_std"),
        )
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best naive Bayes smoothing value on the specimens for each metric.

    Returns one row per stored grid entry and metric. On a tie, `is_best` marks the first entry.
    """
    return tune_smoothing(
        read_specimen_samples(spark, data_dir), _read_smoothing_values(spark, data_dir)
    )


def refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit naive Bayes on all samples with the best `grid_search` smoothing value for each metric.

    Returns one row per metric, label and feature.
    """
    samples = read_specimen_samples(spark, data_dir)
    best_params_df = tune_smoothing(
        samples, _read_smoothing_values(spark, data_dir)
    ).filter("is_best")
    label_params_df = best_params_df.withColumn("label", explode(lit([0, 1])))
    totals_df = label_params_df.join(compute_label_totals(samples), "label")
    weights_df = build_weight_table(totals_df, samples.size, col("smoothing"))
    return weights_df.select(
        "metric",
        "label",
        "feature_idx",
        "param_idx",
        "smoothing",
        "log_prior",
        "log_weight",
    )


def nested_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate smoothing tuning with nested cross-validation, to avoid selection bias.

    Returns one row per outer fold: the value selected on five inner folds, with its inner and outer accuracy.
    """
    return compute_nested_cv_accuracy(
        read_specimen_samples(spark, data_dir), _read_smoothing_values(spark, data_dir)
    )


def row_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes learning curve, to check whether a study could use fewer rows.

    Returns one row per fold and percentage. Training uses that percentage of each label's rows, rounded up and
    taken in id order; the held-out fold is always scored in full.
    """
    return compute_learning_curve(
        read_specimen_samples(spark, data_dir), TRAIN_PERCENTS
    )


def _read_smoothing_values(spark: SparkSession, data_dir: str) -> list[float]:
    return [value for _, value in read_param_grids(spark, data_dir)["naive_bayes"]]
