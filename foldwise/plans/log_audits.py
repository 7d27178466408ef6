"""Jobs that audit the folds, samples and feature subsets of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.audits import (
    audit_class_balance,
    describe_draws,
    audit_draw_coverage,
    audit_fold_integrity,
    find_most_misclassified,
)
from foldwise.sources.datasets import read_spectra_header
from foldwise.sources.logs import read_predictions
from foldwise.sources.tables import read_table

HARD_SAMPLES_PER_RUN = 10


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged folds that are missing a class or whose class distribution is far from their repeat's.

    Returns one row per fold. Each sample is counted once, regardless of how many models scored it.
    """
    return audit_class_balance(read_predictions(spark, data_dir))


def fold_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged repeats whose results are not comparable: a sample is in multiple folds or skipped by a model.

    Returns one row per run, feature count and repeat. Includes invalid predictions, since only fold membership matters.
    """
    return audit_fold_integrity(read_table(spark, data_dir, "fold_predictions"))


def hard_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently misclassified samples per run, as candidates for label review.

    Samples are ranked by error rate, then by error count, then by id.
    """
    return find_most_misclassified(
        read_predictions(spark, data_dir), HARD_SAMPLES_PER_RUN
    )


def feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged subset as the report's `features` text, and flag truncated lists and duplicate names."""
    return describe_draws(read_table(spark, data_dir, "feature_draws"))


def feature_draw_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feature was sampled and the mean accuracy of the logged subsets that contain it.

    Returns one row per spectra feature and logged feature count. `n_scored` counts the subsets that have
    predictions, over which `mean_accuracy` is computed.
    """
    return audit_draw_coverage(
        read_table(spark, data_dir, "feature_draws"),
        read_predictions(spark, data_dir),
        read_spectra_header(spark, data_dir).feature_names,
    )
