"""Jobs that analyze the training times and plans of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.keys import STEP_KEYS
from foldwise.operators.skew import HotKeys
from foldwise.operators.summaries import summarize_fit_times
from foldwise.operators.timing import (
    planned_fits,
    run_plans,
    stragglers,
    time_breakdown,
    time_percentiles,
    time_scaling,
    unfinished,
)
from foldwise.sources.logs import is_standard_setting, read_timed_fits, timed_fits
from foldwise.sources.tables import read_table


def fit_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's timing columns from the fit log, per run, feature count and model.

    `t4` lists each repeat's mean seconds per fold, including all grid entries, and `t5` gives their mean and
    population standard deviation. Fits that crashed or logged a negative duration are ignored.
    """
    return summarize_fit_times(read_timed_fits(spark, data_dir), STEP_KEYS)


def fit_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p90, p99 and maximum of the logged fit durations, in seconds.

    Returns one row per model and feature count. Percentiles are observed values with at most 0.1% rank error.
    """
    return time_percentiles(read_timed_fits(spark, data_dir))


def fit_time_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast training time at 10,000 features by fitting a power law to the durations at standard settings.

    Returns one row per model and cluster size, with null `workers` for runs of unknown size. No regression
    is fitted for a group with only one feature count.
    """
    standard_fits_df = read_timed_fits(spark, data_dir).filter(is_standard_setting())
    return time_scaling(standard_fits_df, read_table(spark, data_dir, "study_runs"))


def step_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down step duration into data preparation and model fitting, per feature count."""
    return time_breakdown(
        read_table(spark, data_dir, "feature_draws"), read_timed_fits(spark, data_dir)
    )


def unfinished_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the planned feature counts with missing fits in interrupted runs, along with the affected models.

    A fit is complete once it has logged a duration at the standard setting. `restart_here` flags each run's
    smallest unfinished feature count.
    """
    plans_df = run_plans(read_table(spark, data_dir, "study_runs"))
    fit_log_df = read_table(spark, data_dir, "fit_log").filter(is_standard_setting())
    return unfinished(
        planned_fits(
            timed_fits(fit_log_df), plans_df, HotKeys.measure(fit_log_df, ["run_id"])
        ),
        plans_df,
    )


def straggler_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fits that skew mean training time by taking over three times the median of their cross-validation.

    Returns one row per straggler, with that median and the excess over it as `lost_seconds`.
    """
    return stragglers(read_timed_fits(spark, data_dir))
