"""Jobs that load, subset and profile the wide spectra CSV dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, expr, posexplode, when

from foldwise.defaults import FEATURE_COUNTS
from foldwise.operators.profiles import compute_feature_statistics
from foldwise.operators.samples import encode_class_label
from foldwise.operators.subsets import sample_feature_indices, build_feature_subsets
from foldwise.sources.datasets import read_spectra_csv
from foldwise.sources.tables import wide_row_options, write_table
from foldwise.sources.wide_csv import (
    STATUS_OK,
    CsvFormat,
    read_csv,
    read_samples,
    get_rejected_lines,
    validate_lines,
    write_csv,
)
from foldwise.workspace import resolve_job_dir, create_small_df


def load_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Load a CSV into the tables `samples`, `feature_names` and `quarantine`.

    Returns every line's `status`, with the class, label and feature sum of those that are `ok`.
    """
    source = read_csv(spark, csv_path, csv_format)
    samples, lines_df = validate_lines(source)
    write_table(
        samples.rows, f"{output_dir}/samples", **wide_row_options(samples.width)
    )
    write_table(source.header.feature_table(spark), f"{output_dir}/feature_names")
    write_table(get_rejected_lines(lines_df), f"{output_dir}/quarantine")
    labelled_df = lines_df.withColumn("label", encode_class_label(samples.classes))
    is_valid = col("status") == STATUS_OK
    detail_cols = [
        when(is_valid, col(name)).alias(name)
        for name in ("class_name", "label", "feature_sum")
    ]
    return labelled_df.select("row_id", "status", *detail_cols)


def spectra_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw spectra into a training table and report the status of every line.

    The stored lines are first written back out under `csv` as input for `load_csv`.
    """
    job_dir = resolve_job_dir(spark, "spectra_load", output_dir)
    csv_format = write_csv(read_spectra_csv(spark, data_dir), f"{job_dir}/csv")
    return load_csv(spark, f"{job_dir}/csv", job_dir, csv_format)


def feature_subset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project every sample onto one random feature subset per feature count.

    Writes `training_rows`, partitioned by `n_features`, and the sampled feature names as `draws`. Returns
    an order-sensitive checksum of each saved vector.
    """
    job_dir = resolve_job_dir(spark, "feature_subset", output_dir)
    source = read_spectra_csv(spark, data_dir)
    subsets = [
        sample_feature_indices(source.header.width, n_features)
        for n_features in FEATURE_COUNTS
    ]
    subset_names = [
        (len(indices), source.header.names_at(indices)) for indices in subsets
    ]
    write_table(
        create_small_df(
            spark, subset_names, "n_features int, feature_names array<string>"
        ),
        f"{job_dir}/draws",
    )
    saved_df = write_table(
        build_feature_subsets(read_samples(source), subsets),
        f"{job_dir}/training_rows",
        partition_by=["n_features"],
        **wide_row_options(max(FEATURE_COUNTS)),
    )
    first_last_df = saved_df.withColumns(
        {
            "first_value": element_at("features", 1),
            "last_value": element_at("features", -1),
        }
    )
    group_keys = ["n_features", "row_id", "label", "first_value", "last_value"]
    # `posexplode` supports codegen and is several times faster than `aggregate` on long arrays.
    exploded_df = first_last_df.select(
        *group_keys, posexplode("features").alias("position", "value")
    )
    terms_df = exploded_df.filter("value != 0 OR position = 0")
    return terms_df.groupBy(*group_keys).agg(
        expr("sum(value * (position + 1)) AS weighted_sum")
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the spectra: zero count, mean, standard deviation and maximum per feature and label.

    The statistics include zeros and use the population standard deviation.
    """
    source = read_spectra_csv(spark, data_dir)
    stats_df = compute_feature_statistics(read_samples(source))
    column_no, column_name = source.header.describe(col("feature_idx"))
    return stats_df.select(column_no, "label", column_name, *stats_df.columns[2:])
