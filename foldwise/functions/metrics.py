"""Classification metrics as expressions over predictions and confusion counts.

Predictions have the columns `label`, `prediction` (0 or 1), `raw_0` and `raw_1`. The confusion
counts `tp`, `fp`, `fn` and `tn` treat label 1 as the positive class.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Maps each confusion matrix cell to its (label, prediction) pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
SCORE_TYPES = ("raw", "margin")


def ranking_score(score_type: str = "raw") -> Column:
    """Return the score used to rank samples for a ROC curve.

    `raw` is the class-1 score alone, as in MLlib's evaluator. `margin` subtracts the class-0 score,
    which matters for naive Bayes: its raw score mostly reflects feature magnitude.
    """
    if score_type not in SCORE_TYPES:
        raise ValueError(f"the score must be one of {SCORE_TYPES}, not {score_type!r}")
    return col("raw_1") if score_type == "raw" else col("raw_1") - col("raw_0")


def is_correct() -> Column:
    """Check whether a prediction matches its label."""
    return expr("label = prediction")


def accuracy_agg() -> Column:
    """Return an aggregate expression for the accuracy of a group of predictions."""
    return expr("count_if(label = prediction) / count(*)")


def confusion_count_aggs() -> list[Column]:
    """Return aggregate expressions for the four confusion counts of a group of predictions."""
    return [
        expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in OUTCOMES.items()
    ]


def n_scored() -> Column:
    """Return the total number of predictions in a row of confusion counts."""
    return expr("tp + fp + fn + tn")


def metrics_from_counts(metric_label: int = 0) -> dict[str, Column]:
    """Return the five metrics derived from confusion counts, keyed by name.

    Specificity is one minus the false-positive rate of `metric_label`. With MLlib's default of 0
    that is tp / (tp + fn); pass 1 for the textbook tn / (tn + fp). It is null where undefined.
    Weighted metrics average both labels by support, with 0/0 treated as 0, so weighted recall
    equals accuracy.
    """
    if metric_label not in (0, 1):
        raise ValueError(f"the metric label must be 0 or 1, not {metric_label!r}")
    accuracy = expr("try_divide(tp + tn, tp + fp + fn + tn)")
    return {
        "specificity": expr(
            "try_divide(tn, tn + fp)" if metric_label else "try_divide(tp, tp + fn)"
        ),
        "weighted_precision": _weighted_average(
            "try_divide(tp, tp + fp)", "try_divide(tn, tn + fn)"
        ),
        "weighted_recall": accuracy,
        "accuracy": accuracy,
        "f1": _weighted_average(
            "try_divide(2 * tp, 2 * tp + fp + fn)",
            "try_divide(2 * tn, 2 * tn + fp + fn)",
        ),
    }


def class_rates() -> dict[str, Column]:
    """Return the positive-class metrics, keyed by name. Each is null where its denominator is 0."""
    return {
        "class_precision": expr("try_divide(tp, tp + fp)"),
        "class_recall": expr("try_divide(tp, tp + fn)"),
        "false_positive_rate": expr("try_divide(fp, fp + tn)"),
        "specificity": expr("try_divide(tn, fp + tn)"),
        "class_f1": expr("try_divide(2 * tp, 2 * tp + fp + fn)"),
    }


def _weighted_average(positive_metric: str, negative_metric: str) -> Column:
    weighted_sum = f"(tp + fn) * coalesce({positive_metric}, 0) + (tn + fp) * coalesce({negative_metric}, 0)"
    return expr(f"try_divide({weighted_sum}, tp + fp + fn + tn)")
