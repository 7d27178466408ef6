"""Parquet schemas, readers and writers. Input tables are stored in the data directory as `<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

FIT_FIELDS = "run_id long, n_features int, repeat_no int, model_name string, param_idx int, fold_no int"

# Timestamps are stored in UTC as `timestamp_ntz`, so results do not depend on the session time zone.
SCHEMAS = {
    "spectra_columns": "column_no long, column_name string",
    "spectra_lines": "row_id long, line_text string",
    "specimens": "row_id long, class_name string, features array<double>",
    "upload_lines": "file_id long, line_no long, line_text string",
    "param_grid": "model_name string, param_idx int, param_name string, param_value double",
    "study_runs": (
        "run_id long, started_at timestamp_ntz, dataset_name string, workers int, n_folds int, "
        "n_repeats int, feature_counts array<int>, model_names array<string>"
    ),
    "feature_draws": (
        "run_id long, n_features int, feature_names array<string>, draw_seconds double, "
        "build_seconds double, logged_at timestamp_ntz"
    ),
    "fit_log": f"{FIT_FIELDS}, started_at timestamp_ntz, fit_seconds double, logged_at timestamp_ntz",
    "fold_predictions": (
        f"{FIT_FIELDS}, row_id long, label double, raw_0 double, raw_1 double, prediction double, "
        "logged_at timestamp_ntz"
    ),
}

FILES_PER_BATCH = 10_000
CELLS_PER_ROW_GROUP = 8_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, including files that are added later."""
    # The braces turn the path into a glob, so the file source accepts a single file as well as a directory.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def wide_row_options(width: int) -> dict[str, int]:
    """Return Parquet writer options that limit the row group size for wide feature arrays.

    Sparse features compress so well that a default-sized row group would decompress to gigabytes in
    the task that reads it.
    """
    return {"parquet.block.row.count.limit": max(1, CELLS_PER_ROW_GROUP // width)}


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).options(**options).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
