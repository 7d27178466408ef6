"""Batch evaluation of any number of fits, with exact ROC AUC.

MLlib's evaluators run a job per fit and metric. Here a single query plan evaluates every group of `keys`.
Predictions have the columns `label`, `prediction`, `raw_0` and `raw_1`. If the input may contain
duplicates, pass the columns that identify a prediction as `dedup_keys` so that each is counted once.

Regular groups are shuffled once. Hot (skewed) groups use a more expensive plan in which no single task
holds an entire group; both paths produce the same results.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from foldwise.functions.metrics import (
    OUTCOMES,
    metrics_from_counts,
    confusion_count_aggs,
    ranking_score,
)
from foldwise.operators.ranking import OrderedGroups
from foldwise.operators.skew import HotKeys

CURVE_POINTS = 1000
# Scores are rounded to this many decimals so that floating-point noise does not break ties.
SCORE_DECIMALS = 6

_LABEL_COUNT_COLUMNS = ("positives", "negatives")


def evaluate(
    predictions: DataFrame,
    keys: Sequence[str],
    dedup_keys: Sequence[str] = (),
    score_type: str = "raw",
    metric_label: int = 0,
    largest_group: int | None = None,
) -> DataFrame:
    """Return the confusion counts and six metrics for each group. Undefined metrics are null.

    See `ranking_score` for `score_type` and `metrics_from_counts` for `metric_label`. Passing an upper bound
    on the group size as `largest_group` may skip the hot key detection pass.
    """
    if not keys:
        single_group = predictions.withColumn("whole", lit(True))
        return evaluate(
            single_group, ["whole"], dedup_keys, score_type, metric_label, largest_group
        ).drop("whole")
    count_aggs = [F.sum(name).alias(name) for name in OUTCOMES]
    aggregated = _union_by_name(
        steps.rows.groupBy(*keys).agg(*count_aggs, _auc_agg().alias("auc"))
        for steps in _build_roc_steps(
            predictions, keys, dedup_keys, [score_type], largest_group
        )
    )
    return aggregated.withColumns(metrics_from_counts(metric_label))


def compute_auc_by_score(
    predictions: DataFrame, keys: Sequence[str], dedup_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's label counts and exact AUC for both the raw score and the margin."""
    is_raw = col("score_no") == 0
    return _union_by_name(
        steps.rows.groupBy(*steps.keys)
        .agg(*_label_count_aggs(), _auc_agg().alias("auc"))
        .groupBy(*keys)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            F.max(when(is_raw, col("auc"))).alias("auc_raw"),
            F.max(when(~is_raw, col("auc"))).alias("auc_margin"),
        )
        for steps in _build_roc_steps(predictions, keys, dedup_keys, ["raw", "margin"])
    )


def compute_binned_auc(
    predictions: DataFrame,
    keys: Sequence[str],
    dedup_keys: Sequence[str] = (),
    n_bins: int = CURVE_POINTS,
) -> DataFrame:
    """Return each group's AUC from its raw-score ROC curve, downsampled to at most `n_bins` points.

    Bins cover equal lengths of the curve rather than equal numbers of rows, which keeps the error
    near 1 / `n_bins` regardless of class imbalance. Curves with at most `n_bins` points are not downsampled.
    """
    distance_sql = " + ".join(
        f"coalesce(try_divide({name}_upto, {name}_total), 0)"
        for name in _LABEL_COUNT_COLUMNS
    )
    bin_no = expr(
        f"if(points_total > {n_bins}, ceil(({distance_sql}) / 2 * {n_bins}), points_upto) AS bin_no"
    )
    return _union_by_name(
        steps.rows.groupBy(*keys, bin_no)
        .agg(
            *(F.sum(name).alias(name) for name in _LABEL_COUNT_COLUMNS),
            *(
                F.max(f"{name}_upto").alias(f"{name}_upto")
                for name in _LABEL_COUNT_COLUMNS
            ),
        )
        .groupBy(*keys)
        .agg(
            *_label_count_aggs(),
            count("*").cast("int").alias("n_bins"),
            _auc_agg().alias("auc"),
        )
        for steps in _build_roc_steps(predictions, keys, dedup_keys, ["raw"])
    )


def compute_roc_points(
    predictions: DataFrame,
    keys: Sequence[str],
    dedup_keys: Sequence[str] = (),
    score_type: str = "margin",
) -> DataFrame:
    """Return the full ROC curve, one point per distinct score, for each group that has both labels.

    `is_best` flags the threshold with the highest Youden's J. Ties go to the higher threshold.
    """
    tp = col("positives_upto")
    fp = col("negatives_upto")
    positives = col("positives_total")
    negatives = col("negatives_total")
    # Decimals keep the products exact where they would overflow a long.
    scaled_youden_j = (
        tp.cast("decimal(18,0)") * negatives - fp.cast("decimal(18,0)") * positives
    )
    ranking_key = struct(scaled_youden_j.alias("lead"), "score")
    return _union_by_name(
        steps.with_maximum("best", ranking_key)
        .rows.filter("points = 1 AND positives_total > 0 AND negatives_total > 0")
        .select(
            *keys,
            col("points_upto").alias("point_no"),
            col("score").alias("threshold"),
            tp.alias("tp"),
            fp.alias("fp"),
            (tp / positives).alias("true_positive_rate"),
            (fp / negatives).alias("false_positive_rate"),
            (col("score") == col("best.score")).alias("is_best"),
        )
        for steps in _build_roc_steps(predictions, keys, dedup_keys, [score_type])
    )


def _build_roc_steps(
    predictions: DataFrame,
    keys: Sequence[str],
    dedup_keys: Sequence[str],
    score_types: Sequence[str],
    largest_group: int | None = None,
) -> list[OrderedGroups]:
    """Build each group's ROC steps, one curve per `score_no`, with running totals in descending score order.

    A step has a `score`, confusion counts, their sums `positives` and `negatives`, and `points`, which
    is 1 for exactly one step of each distinct score. The result has one entry for the regular groups,
    and a second for the hot groups if there are any.
    """
    curve_keys = [*keys, "score_no"]
    sort_order = [desc("score")]
    sample_keys = [name for name in dedup_keys if name not in keys]
    projected = predictions.select(
        *keys,
        *sample_keys,
        expr("int(label) AS label"),
        expr("int(prediction) AS prediction"),
        *(ranking_score(score_type).alias(score_type) for score_type in score_types),
    )

    def explode_scores(df: DataFrame) -> DataFrame:
        rounded_scores = array(
            *(F.round(score_type, SCORE_DECIMALS) for score_type in score_types)
        )
        return df.select("*", posexplode(rounded_scores).alias("score_no", "score"))

    hot_keys = HotKeys.measure(predictions, keys, largest_group)
    regular_df, hot_df = hot_keys.split(projected)
    # Shuffle before exploding so that each prediction is shuffled once, regardless of the number of score types.
    exploded = explode_scores(hot_keys.gather(regular_df))
    step_groups = [
        OrderedGroups.whole(
            _steps_per_prediction(exploded, curve_keys, sample_keys),
            curve_keys,
            sort_order,
        )
    ]
    if hot_df is not None:
        hot_steps = _steps_per_distinct_score(
            explode_scores(hot_df.distinct() if sample_keys else hot_df), curve_keys
        )
        step_groups.append(
            OrderedGroups.sliced_by_range(hot_steps, curve_keys, sort_order)
        )
    count_cols = {name: col(name) for name in (*_LABEL_COUNT_COLUMNS, "points")}
    return [steps.with_running_totals(**count_cols) for steps in step_groups]


def _steps_per_prediction(
    df: DataFrame, curve_keys: Sequence[str], sample_keys: Sequence[str]
) -> DataFrame:
    """Return one step per prediction. The sort that ranks scores also makes duplicates adjacent for deduplication."""
    score_window = Window.partitionBy(*curve_keys).orderBy(desc("score"), *sample_keys)

    def differs_from_previous(name: str) -> Column:
        return ~lag(name).over(score_window).eqNullSafe(col(name))

    is_first_occurrence = reduce(
        operator.or_, map(differs_from_previous, sample_keys), lit(not sample_keys)
    )
    flagged = df.withColumns(
        {
            "points": differs_from_previous("score").cast("int"),
            "is_original": is_first_occurrence,
        }
    )
    outcome_exprs = [
        f"int(label = {pair[0]} AND prediction = {pair[1]}) AS {name}"
        for name, pair in OUTCOMES.items()
    ]
    count_cols = map(
        expr, [*outcome_exprs, "label AS positives", "1 - label AS negatives"]
    )
    return flagged.filter("is_original").select(
        *curve_keys, "score", "points", *count_cols
    )


def _steps_per_distinct_score(df: DataFrame, curve_keys: Sequence[str]) -> DataFrame:
    """Aggregate to one step per distinct score, so that even a constant score cannot skew the sort."""
    steps = df.groupBy(*curve_keys, "score").agg(*confusion_count_aggs())
    return steps.selectExpr(
        "*", "1 AS points", "tp + fn AS positives", "fp + tn AS negatives"
    )


def _auc_agg() -> Column:
    """Aggregate steps into AUC: the fraction of concordant (positive, negative) pairs, with ties counted as half."""
    # Both running totals include ties, so tied pairs cancel out of the difference.
    concordant_minus_discordant = (
        "sum(double(negatives) * positives_upto - double(positives) * negatives_upto)"
    )
    n_pairs = "double(sum(positives)) * sum(negatives)"
    return expr(f"try_divide({n_pairs} + {concordant_minus_discordant}, 2 * {n_pairs})")


def _label_count_aggs() -> list[Column]:
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
