"""Data quality audits of logged runs: their folds, samples and feature draws."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    avg,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from foldwise.functions.arrays import array_literal, distinct_items
from foldwise.functions.metrics import is_correct
from foldwise.functions.text import feature_list_text
from foldwise.keys import FIT_KEYS, PREDICTION_KEYS, REPEAT_KEYS, STEP_KEYS
from foldwise.operators.outcomes import (
    confusion_counts,
    build_outcome_bitmaps,
    sample_bitmap_agg,
    bitmap_word_index,
)


def audit_class_balance(predictions: DataFrame) -> DataFrame:
    """Return each fold's distinct sample count per label, with the positive class share of the fold and its repeat."""
    fold_keys = [*REPEAT_KEYS, "fold_no"]
    label_counts = map(
        expr,
        [
            "sum(bit_count(fp | tn)) AS n_label_0",
            "sum(bit_count(tp | fn)) AS n_label_1",
        ],
    )
    fold_counts = (
        build_outcome_bitmaps(predictions, fold_keys)
        .groupBy(*fold_keys)
        .agg(*label_counts)
    )
    n_label_0 = col("n_label_0")
    n_label_1 = col("n_label_1")
    repeat_window = Window.partitionBy(*REPEAT_KEYS)
    return fold_counts.withColumns(
        {
            "share_1": n_label_1 / (n_label_0 + n_label_1),
            "overall_share_1": F.sum(n_label_1).over(repeat_window)
            / F.sum(n_label_0 + n_label_1).over(repeat_window),
            "lacks_class": (n_label_0 == 0) | (n_label_1 == 0),
        }
    )


def audit_fold_integrity(predictions: DataFrame) -> DataFrame:
    """Count, per repeat, the samples that appear in multiple folds and those not scored by every candidate."""
    word_keys = [*REPEAT_KEYS, "word_no"]
    candidate_keys = ["model_name", "param_idx"]
    bitmaps = predictions.groupBy(*FIT_KEYS, bitmap_word_index()).agg(
        sample_bitmap_agg().alias("bits")
    )
    # Each bitmap word has one row per fit in its repeat, so the window does not grow with the sample count.
    fold_window = Window.partitionBy(*word_keys).orderBy(col("fold_no").cast("long"))
    earlier_fold_bits = bit_or("bits").over(
        fold_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    word_stats = (
        bitmaps.withColumn("repeated", col("bits").bitwiseAND(earlier_fold_bits))
        .groupBy(*word_keys, *candidate_keys)
        .agg(bit_or("bits").alias("bits"), bit_or("repeated").alias("repeated"))
        .groupBy(*word_keys)
        .agg(
            count("*").alias("n_scorers"),
            bit_count(bit_or("bits")).alias("n_samples"),
            bit_count(bit_and("bits")).alias("n_shared"),
            coalesce(bit_count(bit_or("repeated")), lit(0)).alias("n_overlapping"),
        )
    )
    # Pre-aggregate the bitmap words so that a large repeat cannot skew the join.
    sample_counts = word_stats.groupBy(*REPEAT_KEYS, "n_scorers").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_samples", "n_shared", "n_overlapping")
        )
    )
    repeat_stats = (
        predictions.select(*FIT_KEYS)
        .distinct()
        .groupBy(*REPEAT_KEYS)
        .agg(
            count_distinct("fold_no").alias("n_folds"),
            count_distinct(*candidate_keys).alias("n_candidates"),
        )
    )
    audit = (
        sample_counts.join(repeat_stats, list(REPEAT_KEYS))
        .groupBy(*REPEAT_KEYS)
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.max("n_folds").alias("n_folds"),
            F.max("n_candidates").alias("n_candidates"),
            F.sum("n_overlapping").alias("n_overlapping"),
            expr(
                "sum(n_samples - if(n_scorers = n_candidates, n_shared, 0)) AS n_incomplete"
            ),
        )
    )
    return audit.withColumn(
        "is_sound", (col("n_overlapping") == 0) & (col("n_incomplete") == 0)
    )


def find_most_misclassified(predictions: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` misclassified samples with the highest error rate in each run."""
    is_wrong = col("wrong")
    outcomes = predictions.select(
        *PREDICTION_KEYS, (~is_correct()).alias("wrong")
    ).distinct()
    sample_errors = outcomes.groupBy("run_id", "row_id").agg(
        count("*").alias("n_scored"),
        count_if(is_wrong).alias("n_wrong"),
        (count_if(is_wrong) / count("*")).alias("error_rate"),
        count_distinct(when(is_wrong, col("model_name"))).alias("n_models_wrong"),
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        desc("error_rate"), desc("n_wrong"), "row_id"
    )
    # Spark applies the limit in every task before the shuffle, so no single task receives all of a large run.
    ranked = sample_errors.filter(col("n_wrong") > 0).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= top_n).select(
        "run_id", "place", *sample_errors.columns[1:]
    )


def describe_draws(draws: DataFrame) -> DataFrame:
    """Return deduplicated draws with their report text and whether they list all their features exactly once."""
    names = col("feature_names")
    n_features = col("n_features")
    is_complete = (array_size(names) == n_features) & (
        array_size(distinct_items(names)) == n_features
    )
    return draws.select(
        *STEP_KEYS,
        feature_list_text(n_features, names).alias("features"),
        coalesce(array_size(array_compact(names)), lit(0)).alias("n_names"),
        coalesce(is_complete, lit(False)).alias("is_whole"),
    ).distinct()


def audit_draw_coverage(
    draws: DataFrame, predictions: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return the number of draws and their mean accuracy for each feature and feature count.

    Features that were never drawn are included with zero counts.
    """
    accuracy = confusion_counts(predictions, STEP_KEYS)
    scored = (
        draws.select(*STEP_KEYS, "feature_names")
        .dropDuplicates(list(STEP_KEYS))
        .join(accuracy, list(STEP_KEYS), "left")
    )
    exploded = scored.select(
        "n_features",
        "accuracy",
        explode(array_distinct("feature_names")).alias("column_name"),
    )
    observed = exploded.groupBy("column_name", "n_features").agg(
        count("*").alias("n_draws"),
        count("accuracy").alias("n_scored"),
        avg("accuracy").alias("mean_accuracy"),
    )
    feature_name_col = explode(array_literal(feature_names, "string")).alias(
        "column_name"
    )
    expected = (
        draws.select("n_features").distinct().select(feature_name_col, "n_features")
    )
    return expected.join(observed, ["column_name", "n_features"], "left").fillna(
        0, ["n_draws", "n_scored"]
    )
