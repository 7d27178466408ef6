"""Jobs that prepare the tall, typed specimens dataset for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from foldwise.defaults import N_REPEATS
from foldwise.functions.arrays import array_sum
from foldwise.operators.folds import (
    FoldPlan,
    assign_folds,
    count_leaked_samples,
    with_folds,
)
from foldwise.operators.profiles import compute_quantile_edges
from foldwise.operators.samples import get_rejected_rows
from foldwise.sources.datasets import read_specimen_samples
from foldwise.sources.tables import read_table, write_table
from foldwise.workspace import resolve_job_dir


def training_frame(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the specimens for training: keep those with a class and valid features, and encode the label.

    Feature values pass through unchanged. Writes the tables `training_rows` and `classes`.
    """
    job_dir = resolve_job_dir(spark, "training_frame", output_dir)
    samples = read_specimen_samples(spark, data_dir)
    write_table(samples.class_table(), f"{job_dir}/classes")
    training_df = samples.rows.withColumn("label", col("label").cast("double"))
    return write_table(training_df, f"{job_dir}/training_rows")


def specimen_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the specimens that `training_frame` rejects and why, so that they can be fixed at the source.

    `reason` is the first failed check. For an invalid value, `feature_idx` gives its position. The full
    records are written to `quarantine`.
    """
    job_dir = resolve_job_dir(spark, "specimen_quarantine", output_dir)
    rejected_df = get_rejected_rows(
        read_table(spark, data_dir, "specimens"), read_specimen_samples(spark, data_dir)
    )
    return write_table(rejected_df, f"{job_dir}/quarantine").drop("features")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each specimen to one of five folds in each of two repeats, stratified by label."""
    return assign_folds(
        read_specimen_samples(spark, data_dir), FoldPlan(n_repeats=N_REPEATS)
    )


def random_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each specimen to a random fold in each of two repeats. Class ratios may vary between folds."""
    return assign_folds(
        read_specimen_samples(spark, data_dir),
        FoldPlan(n_repeats=N_REPEATS, method="random"),
    )


def fold_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the held-out samples that are duplicated under another ID in their fold's training set."""
    return count_leaked_samples(
        read_specimen_samples(spark, data_dir), FoldPlan(n_repeats=N_REPEATS)
    )


def train_validation_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five train/validation splits and return their sizes by label, computed from the saved table.

    The `folds` table stores each sample once, partitioned by `fold_no`, so `split_train_validation` can
    use partition pruning to read any training or validation set.
    """
    job_dir = resolve_job_dir(spark, "train_validation_split", output_dir)
    plan = FoldPlan()
    assigned_df = with_folds(read_specimen_samples(spark, data_dir), plan).rows
    folds_df = assigned_df.withColumn("fold_no", col("folds")[0]).drop("folds")
    saved_df = write_table(folds_df, f"{job_dir}/folds", partition_by=["fold_no"])

    fold_stats_df = saved_df.groupBy(col("fold_no").alias("own_fold"), "label").agg(
        count("*").alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        F.sum(array_sum(col("features"))).alias("feature_sum"),
    )
    exploded_df = fold_stats_df.withColumn(
        "fold_no", explode(lit(list(range(plan.n_folds))))
    )
    split_name = when(col("fold_no") == col("own_fold"), "validation").otherwise(
        "train"
    )
    return exploded_df.groupBy("fold_no", split_name.alias("split_name"), "label").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_row_id").alias("first_row_id"),
        F.sum("feature_sum").alias("feature_sum"),
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per specimen feature and label, as the 31 edges of 32 equal-frequency bins.

    Each edge is an observed value with at most 0.1% rank error.
    """
    return compute_quantile_edges(read_specimen_samples(spark, data_dir))
