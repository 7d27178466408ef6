"""Streaming ingestion of wide CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from foldwise.functions.arrays import with_pushdown_barrier
from foldwise.operators.skew import add_join_hint, ensure_min_parallelism
from foldwise.sources.datasets import read_spectra_header
from foldwise.sources.tables import stream_table, wide_row_options
from foldwise.sources.versioned import AppendTable
from foldwise.sources.wide_csv import Header, parse_lines
from foldwise.streaming.runner import start
from foldwise.workspace import resolve_job_dir


def get_ingest_tables(
    spark: SparkSession, job_dir: str
) -> tuple[AppendTable, AppendTable]:
    """Return the samples and quarantine tables of an ingestion job."""
    samples_schema = (
        "row_id long, class_name string, features array<double>, feature_sum double"
    )
    quarantine_schema = "row_id long, status string, line_text string"
    return AppendTable(spark, f"{job_dir}/samples", samples_schema), AppendTable(
        spark, f"{job_dir}/quarantine", quarantine_schema
    )


def start_ingest(
    lines_df: DataFrame, header: Header, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each line exactly once to either the samples table or the quarantine table.

    Labels are not encoded here, because lines may arrive out of file order. Parsed features are many times
    larger than the raw text, so they are written directly to the samples table; only lines missing from it are reparsed.
    """
    samples_table, quarantine_table = get_ingest_tables(lines_df.sparkSession, job_dir)
    is_valid = col("status").isNull()

    def parse(df: DataFrame) -> DataFrame:
        return (
            parse_lines(df, header)
            .select(with_pushdown_barrier(struct("*")).alias("line"))
            .select("line.*")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = parse(ensure_min_parallelism(batch_df, "row_id")).filter(is_valid)
        accepted_df = valid_df.select("row_id", "class_name", "features", "feature_sum")
        samples_table.append(accepted_df, batch_id, **wide_row_options(header.width))
        _, latest_write = next(samples_table.newest_first(before=batch_id + 1))
        rejected_df = parse(
            _find_unmatched_lines(batch_df, samples_table.read([latest_write]))
        ).filter(~is_valid)
        quarantine_table.append(
            rejected_df.select("row_id", "status", "line_text"), batch_id
        )

    return start(
        lines_df.sparkSession,
        lines_df.writeStream.foreachBatch(process_batch),
        job_dir,
        every,
    )


def stream_spectra_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest spectra lines into the `samples` and `quarantine` tables and return a summary of both.

    The summary has one row per rejection reason, and one per class for `accepted` lines.
    """
    job_dir = resolve_job_dir(spark, "stream_spectra_ingest", output_dir)
    header = read_spectra_header(spark, data_dir)
    start_ingest(
        stream_table(spark, data_dir, "spectra_lines"), header, job_dir
    ).awaitTermination()
    samples_table, quarantine_table = get_ingest_tables(spark, job_dir)
    accepted_df = samples_table.read().withColumn("status", lit("accepted"))
    lines_df = accepted_df.unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return lines_df.groupBy("status", "class_name").agg(
        count("*").alias("n_lines"),
        F.min("row_id").alias("first_row_id"),
        F.sum("feature_sum").alias("feature_sum"),
    )


def _find_unmatched_lines(lines_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return all lines for each ID that has more lines than accepted samples. IDs may be duplicated or null."""
    missing_ids_df = (
        lines_df.select("row_id")
        .exceptAll(accepted_df.select("row_id"))
        .toDF("missing_id")
    )
    return lines_df.join(
        add_join_hint(missing_ids_df, missing_ids_df.count()),
        col("row_id").eqNullSafe(col("missing_id")),
        "semi",
    )
