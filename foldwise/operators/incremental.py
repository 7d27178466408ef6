"""Incremental aggregation of logged predictions, without reprocessing earlier loads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    size,
    sort_array,
)

from foldwise.keys import CANDIDATE_KEYS, FIT_KEYS
from foldwise.operators.outcomes import build_outcome_bitmaps
from foldwise.workspace import materialize_partitioned


def build_weekly_loads(predictions_df: DataFrame) -> dict[date, DataFrame]:
    """Count valid predictions per fit and calendar week of `logged_at`. Return loads keyed by Monday, oldest first.

    The predictions are scanned once, however many weeks they span. Duplicates share the original row's
    timestamp and fall into the same load, so counts are additive across loads.
    """
    dated_df = predictions_df.withColumn("week", expr("trunc(date(logged_at), 'week')"))
    counts_df = (
        build_outcome_bitmaps(dated_df, [*FIT_KEYS, "week"])
        .groupBy(*FIT_KEYS, "week")
        .agg(
            expr("sum(bit_count(tp | fp | fn | tn)) AS n_rows"),
            expr("sum(bit_count(tp | tn)) AS n_correct"),
        )
    )
    weekly_df = materialize_partitioned(counts_df, "week")
    week_starts = sorted(
        row.week for row in weekly_df.select("week").distinct().collect()
    )
    return {
        week_start: weekly_df.filter(col("week") == week_start)
        for week_start in week_starts
    }


def summarise_loads(loads_df: DataFrame) -> DataFrame:
    """Aggregate row and fit counts, mean accuracy and weeks per candidate. A fit that spans loads counts once."""
    fits_df = loads_df.groupBy(*FIT_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        expr("sum(n_correct) / sum(n_rows) AS accuracy"),
        sort_array(collect_list("week")).alias("weeks"),
    )
    weeks = array_distinct(flatten(collect_set("weeks")))
    return fits_df.groupBy(*CANDIDATE_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_fits"),
        avg("accuracy").alias("accuracy"),
        array_min(weeks).alias("first_week"),
        array_max(weeks).alias("last_week"),
        size(weeks).alias("n_loads"),
    )
