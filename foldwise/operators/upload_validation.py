"""Cross-validation of the four standard classifiers on each uploaded dataset.

All files use the same code path regardless of size: fold assignment, training and evaluation run as
aggregations keyed by file. See `grouped_models`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from foldwise.defaults import MAX_ITERATIONS, METRICS
from foldwise.operators.evaluation import evaluate
from foldwise.operators.folds import FoldPlan, assign_stratified_folds
from foldwise.operators.grouped_descent import descent_scores
from foldwise.operators.grouped_forest import forest_scores
from foldwise.operators.grouped_models import GroupedSamples, bayes_scores
from foldwise.operators.summaries import mean_over_folds
from foldwise.operators.uploads import READY, Uploads
from foldwise.workspace import materialize, settings

_TRAINING_CONF = {
    # Training runs hundreds of shuffles, whose files are no longer needed once each step is checkpointed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Training is compute-heavy for its data size, so AQE must not coalesce small partitions into too few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def compare_on_uploads(
    uploads: Uploads,
    file_status_df: DataFrame,
    plan: FoldPlan = FoldPlan(),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the sample count, majority class share and six fold-averaged metrics per ready file and model."""
    if plan.n_repeats != 1 or plan.method != "stratified":
        raise ValueError("uploads are compared on a single set of stratified folds")
    ready_df = file_status_df.filter(col("verdict") == READY).withColumnRenamed(
        "n_usable", "n_samples"
    )
    max_samples = ready_df.agg(F.max("n_samples")).first()[0] or 0
    valid_df = (
        uploads.checked_lines()
        .dropna(subset="class_name")
        .withColumnRenamed("line_no", "row_id")
    )
    joined_df = uploads.hot_files.join(
        valid_df, ready_df.select("file_id", "first_class", "n_samples"), ["row_id"]
    )
    label = (col("class_name") != col("first_class")).cast("int").alias("label")
    labelled_df = joined_df.select("file_id", "row_id", label, "features", "n_samples")
    folds_df = materialize(
        assign_stratified_folds(
            labelled_df, ["file_id", "label"], lit(0), plan, max_samples
        )
    )

    samples = GroupedSamples(folds_df, plan.n_folds, uploads.hot_files)
    with settings(file_status_df.sparkSession, _TRAINING_CONF):
        scores_df = materialize(
            descent_scores(samples, max_iterations)
            .unionByName(
                bayes_scores(samples).withColumn("model_name", lit("naive_bayes"))
            )
            .unionByName(
                forest_scores(samples, plan.seed).withColumn(
                    "model_name", lit("random_forest")
                )
            )
        )
    predictions_df = scores_df.withColumn(
        "prediction", (col("raw_1") > col("raw_0")).cast("int")
    )
    model_keys = ["file_id", "model_name"]
    means_df = mean_over_folds(
        evaluate(
            predictions_df,
            [*model_keys, "fold_no"],
            largest_group=plan.largest_fold(max_samples),
        ),
        model_keys,
    )
    majority_share_df = ready_df.selectExpr(
        "file_id", "(n_samples - n_smallest) / n_samples AS majority_share"
    )
    return means_df.join(majority_share_df, "file_id").select(
        *model_keys, "n_samples", "majority_share", *METRICS
    )
