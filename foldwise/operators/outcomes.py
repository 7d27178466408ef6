"""Exact confusion counts over prediction logs that may contain duplicate rows.

Deduplicating with `distinct` would shuffle every row. Instead, each sample sets one bit in a bitmap word
covering 64 consecutive ids, and words are merged with bitwise OR. Duplicates set the same bit, words are
merged map-side before the shuffle, and a very large fit is spread over one key per word, avoiding skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from foldwise.functions.metrics import OUTCOMES, class_rates, metrics_from_counts
from foldwise.keys import FIT_KEYS


def bitmap_word_index() -> Column:
    """Return the index of the 64-bit bitmap word that contains `row_id`."""
    return expr("shiftright(row_id, 6) AS word_no")


def sample_bitmap_agg(condition: str = "true") -> Column:
    """Return an aggregate that builds one bitmap word from the samples matching a SQL condition."""
    return expr(f"bit_or(if({condition}, shiftleft(1L, int(row_id & 63)), 0L))")


def build_outcome_bitmaps(
    predictions_df: DataFrame, keys: Sequence[str] = FIT_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Build `tp`, `fp`, `fn` and `tn` bitmaps, plus any `extra_aggs`, per group and `word_no`."""
    bitmap_aggs = [
        sample_bitmap_agg(f"label = {label} AND prediction = {prediction}").alias(name)
        for name, (label, prediction) in OUTCOMES.items()
    ]
    return predictions_df.groupBy(*keys, bitmap_word_index()).agg(
        *bitmap_aggs, *extra_aggs
    )


def bitmap_count_aggs() -> list[Column]:
    """Return aggregates that compute the four confusion counts from `build_outcome_bitmaps` output."""
    return [expr(f"sum(bit_count({name})) AS {name}") for name in OUTCOMES]


def confusion_counts(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and `accuracy` for logged predictions, pooled over each group's fits."""
    pooled_df = (
        build_outcome_bitmaps(predictions_df).groupBy(*keys).agg(*bitmap_count_aggs())
    )
    return pooled_df.withColumn("accuracy", metrics_from_counts()["accuracy"])


def rates_by_class(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return two rows of counts and rates per group, one with each `metric_label` as the positive class."""
    per_class_counts = expr(
        "stack(2, 0, tn, fn, fp, tp, 1, tp, fp, fn, tn) AS (metric_label, tp, fp, fn, tn)"
    )
    return (
        confusion_counts(predictions_df, keys)
        .select(*keys, per_class_counts)
        .withColumns(class_rates())
    )
