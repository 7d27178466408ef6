"""Monitoring tables updated incrementally from the logs of running studies.

Watermarks are deliberately not used, so late rows are counted and duplicates are detected no matter
how late they arrive. Each micro-batch writes only the result rows that it changed.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when
from pyspark.sql.streaming import StreamingQuery

from foldwise.functions.metrics import OUTCOMES, metrics_from_counts
from foldwise.keys import CANDIDATE_KEYS, FIT_KEYS
from foldwise.operators.outcomes import bitmap_count_aggs, build_outcome_bitmaps
from foldwise.operators.skew import HotKeys
from foldwise.operators.timing import planned_fits, run_plans
from foldwise.sources.logs import (
    is_standard_setting,
    has_valid_duration,
    timed_fits,
    filter_valid_predictions,
)
from foldwise.sources.tables import FIT_FIELDS, read_table, stream_table
from foldwise.sources.versioned import N_BUCKETS, KeyedTable
from foldwise.streaming.runner import start
from foldwise.workspace import resolve_job_dir, materialize

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_DAILY_KEYS = ("fit_day", "model_name")


def get_metrics_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table maintained by `start_model_metrics`."""
    schema = (
        "run_id long, n_features int, model_name string, param_idx int, tp long, fp long, fn long, "
        "tn long, accuracy double, f1 double, last_logged_at string"
    )
    return KeyedTable(spark, f"{job_dir}/model_metrics", schema, CANDIDATE_KEYS)


def start_model_metrics(
    predictions_df: DataFrame,
    job_dir: str,
    every: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> StreamingQuery:
    """Incrementally update each model's confusion counts, accuracy and F1, pooled over repeats and folds.

    The state stores one bit per prediction (see `build_outcome_bitmaps`) rather than one key per prediction.
    The stream cannot chain two aggregations, so each batch upserts its changed bitmap words into a table with
    `n_buckets` buckets by run. Only the buckets of the affected models are read back.
    """
    spark = predictions_df.sparkSession
    bitmap_schema = f"{FIT_FIELDS}, word_no long, tp long, fp long, fn long, tn long, latest timestamp_ntz"
    bitmap_table = KeyedTable(
        spark,
        f"{job_dir}/words",
        bitmap_schema,
        [*FIT_KEYS, "word_no"],
        n_buckets=n_buckets,
    )
    metrics_table = get_metrics_table(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        bitmap_table.upsert(batch_df, batch_id)
        metrics_table.upsert(
            _compute_pooled_metrics(
                bitmap_table.read_matching(batch_df.select(*CANDIDATE_KEYS))
            ),
            batch_id,
        )

    bitmaps_df = build_outcome_bitmaps(
        filter_valid_predictions(predictions_df),
        FIT_KEYS,
        F.max("logged_at").alias("latest"),
    )
    return start(
        spark,
        bitmaps_df.writeStream.outputMode("update").foreachBatch(process_batch),
        job_dir,
        every,
    )


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute running accuracy and F1 for each model as its predictions are logged.

    Returns one row per run, feature count, model and grid entry, with the time of its latest prediction.
    """
    job_dir = resolve_job_dir(spark, "stream_model_metrics", output_dir)
    start_model_metrics(
        stream_table(spark, data_dir, "fold_predictions"), job_dir
    ).awaitTermination()
    return get_metrics_table(spark, job_dir).read()


def get_daily_fit_times_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table maintained by `start_daily_fit_times`."""
    schema = (
        "fit_day date, model_name string, n_fits long, n_untimed long, n_late long, "
        "total_seconds double, mean_seconds double, max_seconds double"
    )
    return KeyedTable(spark, f"{job_dir}/days", schema, _DAILY_KEYS)


def start_daily_fit_times(
    fit_log_df: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update daily training time per model. A late-arriving fit updates the day it started on."""
    valid_seconds = when(has_valid_duration(), col("fit_seconds"))
    daily_df = (
        _deduplicate_fits(fit_log_df)
        .withColumn("fit_day", col("started_at").cast("date"))
        .groupBy(*_DAILY_KEYS)
        .agg(
            count("*").alias("n_fits"),
            count_if(~has_valid_duration()).alias("n_untimed"),
            count_if(
                col("logged_at") > col("started_at") + expr(LATENESS_THRESHOLD)
            ).alias("n_late"),
            F.sum(valid_seconds).alias("total_seconds"),
            avg(valid_seconds).alias("mean_seconds"),
            F.max(valid_seconds).alias("max_seconds"),
        )
    )
    writer = daily_df.writeStream.outputMode("update").foreachBatch(
        get_daily_fit_times_table(fit_log_df.sparkSession, job_dir).upsert
    )
    return start(fit_log_df.sparkSession, writer, job_dir, every)


def stream_daily_fit_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate cluster time, in seconds, per model and UTC start date as fits are logged.

    `n_untimed` counts fits without a valid duration, and `n_late` counts fits logged more than a day
    after they started.
    """
    job_dir = resolve_job_dir(spark, "stream_daily_fit_times", output_dir)
    start_daily_fit_times(
        stream_table(spark, data_dir, "fit_log"), job_dir
    ).awaitTermination()
    return get_daily_fit_times_table(spark, job_dir).read()


def get_progress_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table maintained by `start_run_progress`."""
    schema = (
        "run_id long, n_planned long, n_done long, spent_seconds double, status string"
    )
    return KeyedTable(spark, f"{job_dir}/progress", schema, ["run_id"])


def start_run_progress(
    fit_log_df: DataFrame,
    read_runs: Callable[[], DataFrame],
    job_dir: str,
    every: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> StreamingQuery:
    """Track each run's completed fit count against its plan.

    Every timed fit is upserted by key, even if its plan is not known yet, so the query itself is
    stateless. Plans are reloaded at startup and in each micro-batch. Progress for new runs and runs
    with new fits is then recomputed from the saved fits, which makes replays idempotent.
    """
    spark = fit_log_df.sparkSession
    fits_table = KeyedTable(
        spark,
        f"{job_dir}/fits",
        f"{FIT_FIELDS}, fit_seconds double",
        FIT_KEYS,
        n_buckets=n_buckets,
    )
    progress_table = get_progress_table(spark, job_dir)

    def refresh_progress(up_to_date_df: DataFrame) -> None:
        plans_df = materialize(
            run_plans(read_runs()).join(up_to_date_df, "run_id", "anti")
        )
        if not plans_df.isEmpty():
            progress_table.upsert(
                _compute_run_progress(
                    plans_df, fits_table.read_matching(plans_df.select("run_id"))
                ),
                progress_table.next_version(),
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fits_df = materialize(timed_fits(batch_df.filter(is_standard_setting())))
        fits_table.upsert(fits_df, batch_id)
        refresh_progress(
            progress_table.read().join(
                fits_df.select("run_id").distinct(), "run_id", "anti"
            )
        )

    refresh_progress(progress_table.read())
    return start(
        spark, fit_log_df.writeStream.foreachBatch(process_batch), job_dir, every
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the progress of all runs: completed and planned fit counts, and total fit time in seconds.

    `status` is `not_started`, `partial` or `finished`. Fits that are not in any plan are ignored.
    """
    job_dir = resolve_job_dir(spark, "stream_run_progress", output_dir)
    fit_log_df = stream_table(spark, data_dir, "fit_log")
    start_run_progress(
        fit_log_df, lambda: read_table(spark, data_dir, "study_runs"), job_dir
    ).awaitTermination()
    return get_progress_table(spark, job_dir).read()


def _compute_pooled_metrics(bitmaps_df: DataFrame) -> DataFrame:
    counts_df = bitmaps_df.groupBy(*CANDIDATE_KEYS).agg(
        *bitmap_count_aggs(), F.max("latest").alias("latest")
    )
    # Cast to string because the formatting functions would apply the session time zone.
    last_logged_at = expr("substring_index(string(latest), '.', 1) AS last_logged_at")
    return counts_df.withColumns(metrics_from_counts()).select(
        *CANDIDATE_KEYS, *OUTCOMES, "accuracy", "f1", last_logged_at
    )


def _deduplicate_fits(fit_log_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of fits, emitting each in the micro-batch where it first arrives.

    Streaming `dropDuplicates` shuffles every duplicate to the task that owns its key. Each Arrow batch is
    therefore deduplicated before the shuffle, so a logger that keeps repeating one row cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return fit_log_df.mapInArrow(deduplicate_batches, fit_log_df.schema).dropDuplicates(
        list(FIT_KEYS)
    )


def _compute_run_progress(plans_df: DataFrame, fits_df: DataFrame) -> DataFrame:
    """Return one progress row per plan. `fits_df` must contain all distinct fits of those runs."""
    planned_df = planned_fits(fits_df, plans_df, HotKeys.measure(fits_df, ["run_id"]))
    completed_df = planned_df.groupBy("run_id").agg(
        count("*").alias("n_done"), F.sum("fit_seconds").alias("spent_seconds")
    )
    progress_df = (
        plans_df.select("run_id", "n_planned")
        .join(completed_df, "run_id", "left")
        .fillna(0)
    )
    n_done = col("n_done")
    status = when(n_done == col("n_planned"), "finished").when(
        n_done == 0, "not_started"
    )
    return progress_df.withColumn("status", status.otherwise("partial"))
