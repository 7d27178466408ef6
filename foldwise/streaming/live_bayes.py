"""Naive Bayes on a stream of specimens: incremental training, and scoring with a fixed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from foldwise.operators.naive_bayes import (
    compute_label_totals,
    raw_scores,
    build_weight_table,
)
from foldwise.operators.samples import (
    Samples,
    feature_rejection_reason,
    has_class,
    predicted_class,
)
from foldwise.sources.datasets import SPECIMEN_WIDTH, read_specimen_samples
from foldwise.sources.tables import stream_table
from foldwise.sources.versioned import AppendTable
from foldwise.streaming.runner import start
from foldwise.workspace import resolve_job_dir

_MODEL_COLUMNS = (
    "label",
    "feature_idx",
    "class_name",
    "n_samples",
    "log_prior",
    "log_weight",
)
_MODEL_SCHEMA = "label int, feature_idx int, class_name string, n_samples long, log_prior double, log_weight double"
_SCORES_SCHEMA = (
    "row_id long, status string, raw_0 double, raw_1 double, predicted_class string"
)


def get_model_table(spark: SparkSession, job_dir: str) -> AppendTable:
    """Return the table of published models. Each version is a full model; `read_latest` returns the current one."""
    return AppendTable(spark, f"{job_dir}/model", _MODEL_SCHEMA)


def start_training(
    specimens_df: DataFrame, n_features: int, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """After each micro-batch, publish a model trained on all labelled specimens seen so far.

    The state is one row of totals per class. All classes are aggregated, because a late specimen with a
    low `row_id` can change which two classes are used as labels.
    """
    sums_sql = ", ".join(f"sum(features[{index}])" for index in range(n_features))
    totals_df = (
        specimens_df.filter(has_class() & feature_rejection_reason(n_features).isNull())
        .groupBy("class_name")
        .agg(
            F.min("row_id").alias("first"),
            count("*").alias("n_samples"),
            expr(f"array({sums_sql})").alias("sums"),
        )
    )
    model_table = get_model_table(specimens_df.sparkSession, job_dir)

    def publish_model(class_totals_df: DataFrame, batch_id: int) -> None:
        class_struct = struct("first", "class_name", "n_samples", "sums")
        first_two_classes_df = (
            class_totals_df.orderBy("first")
            .limit(2)
            .agg(
                sort_array(collect_list(class_struct)).alias("classes"),
                F.sum("n_samples").alias("n_trained"),
            )
        )
        labelled_df = first_two_classes_df.select(
            "n_trained", posexplode("classes").alias("label", "totals")
        )
        weights_df = build_weight_table(
            labelled_df.select("n_trained", "label", "totals.*"), col("n_trained")
        )
        model_table.append(weights_df.select(*_MODEL_COLUMNS), batch_id)

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(publish_model)
    return start(specimens_df.sparkSession, writer, job_dir, every)


def stream_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train naive Bayes on the specimen stream and return the latest model, with one row per label and feature."""
    job_dir = resolve_job_dir(spark, "stream_naive_bayes", output_dir)
    start_training(
        stream_table(spark, data_dir, "specimens"), SPECIMEN_WIDTH, job_dir
    ).awaitTermination()
    return get_model_table(spark, job_dir).read_latest()


def fit_batch_model(samples: Samples) -> DataFrame:
    """Fit a model on static samples and return it, with class names, in the `get_model_table` schema."""
    samples.require(1)
    weights_df = build_weight_table(compute_label_totals(samples), samples.size)
    class_name = lit(list(samples.classes))[col("label")]
    return weights_df.withColumn("class_name", class_name).select(*_MODEL_COLUMNS)


def start_scoring(
    specimens_df: DataFrame, model_df: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each unlabelled specimen to the `scores` table with status `scored` or `refused`."""
    labels = sorted(
        model_df.groupBy("label", "class_name").agg(count("*").alias("width")).collect()
    )
    can_score = feature_rejection_reason(labels[0].width).isNull()
    scored_df = specimens_df.filter(~has_class()).select(
        "row_id",
        when(can_score, "scored").otherwise("refused").alias("status"),
        *(
            when(can_score, score).alias(name)
            for name, score in raw_scores(model_df).items()
        ),
    )
    predictions_df = scored_df.withColumn(
        "predicted_class", predicted_class([row.class_name for row in labels])
    )
    writer = predictions_df.writeStream.format("parquet").option(
        "path", f"{job_dir}/scores"
    )
    return start(specimens_df.sparkSession, writer, job_dir, every)


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a naive Bayes model, then predict a class for each unlabelled specimen in the stream.

    A resumed job reloads the saved model instead of refitting, so all scores stay comparable.
    """
    job_dir = resolve_job_dir(spark, "stream_scoring", output_dir)
    model_table = get_model_table(spark, job_dir)
    if not model_table.versions():
        model_table.append(fit_batch_model(read_specimen_samples(spark, data_dir)), 0)
    start_scoring(
        stream_table(spark, data_dir, "specimens"), model_table.read_latest(), job_dir
    ).awaitTermination()
    return spark.read.schema(_SCORES_SCHEMA).parquet(f"{job_dir}/scores")
