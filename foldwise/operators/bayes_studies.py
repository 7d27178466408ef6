"""Naive Bayes cross-validation studies. Each scans the features twice, regardless of the number of fits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, size, when

from foldwise.defaults import SMOOTHING
from foldwise.functions.metrics import n_scored, accuracy_agg
from foldwise.operators.evaluation import evaluate
from foldwise.operators.folds import (
    EXCLUDED_FOLD,
    FoldPlan,
    assign_folds,
    attach_folds,
    with_folds,
    with_nested_folds,
)
from foldwise.operators.naive_bayes import FoldTotals, HeldOutFit, score_held_out
from foldwise.operators.ranking import OrderedGroups
from foldwise.operators.samples import Samples
from foldwise.operators.skew import fits_one_task
from foldwise.operators.subsets import drop_unused_features
from foldwise.operators.summaries import flag_best_params, aggregate_fold_metrics
from foldwise.workspace import materialize, create_small_df


@dataclass(frozen=True)
class BayesValidation:
    """Samples with fold assignments and per-fold totals, used to cross-validate naive Bayes variants."""

    folded: Samples
    plan: FoldPlan
    totals: FoldTotals

    @classmethod
    def prepare(
        cls, samples: Samples, plan: FoldPlan = FoldPlan()
    ) -> "BayesValidation":
        return cls.on_folds(with_folds(samples, plan), plan)

    @classmethod
    def on_folds(cls, samples: Samples, plan: FoldPlan) -> "BayesValidation":
        """Prepare cross-validation for samples that already have a `folds` column."""
        samples = samples.stored()
        return cls(samples, plan, FoldTotals.measure(samples))

    def fits(
        self,
        split: int = 0,
        smoothing: float = SMOOTHING,
        positions: Sequence[int] | None = None,
        **tags: int,
    ) -> list[HeldOutFit]:
        """Fit one model variant for each held-out fold of a split, without triggering a Spark job."""
        models = (
            self.totals.fit(
                self.totals.other_folds(split, fold_no), smoothing, positions
            )
            for fold_no in range(self.plan.n_folds)
        )
        return [
            HeldOutFit(model, split, fold_no, tags)
            for fold_no, model in enumerate(models)
        ]

    def predictions(self, fits: Sequence[HeldOutFit]) -> DataFrame:
        """Score the samples in each fit's held-out fold."""
        return score_held_out(self.folded, fits)

    def fold_metrics(self, fits: Sequence[HeldOutFit]) -> DataFrame:
        """Return each fit's tags, `fold_no`, confusion counts and six metrics."""
        predictions = self.predictions(fits).drop("row_id")
        max_fold_size = self.plan.largest_fold(self.folded.size)
        if not fits_one_task(predictions.sparkSession, max_fold_size):
            # Large folds are evaluated in several passes, so materialize the predictions to avoid rescoring.
            predictions = materialize(predictions)
        return evaluate(
            predictions, [*fits[0].tags, "fold_no"], largest_group=max_fold_size
        )

    def fold_accuracy(self, fits: Sequence[HeldOutFit]) -> DataFrame:
        """Return each fit's tags, `fold_no`, `n_validation` and `accuracy`, without shuffling any scores."""
        by_fit = self.predictions(fits).groupBy(*fits[0].tags, "fold_no")
        return by_fit.agg(
            count("*").alias("n_validation"), accuracy_agg().alias("accuracy")
        )


def compute_repeated_cv_metrics(samples: Samples, plan: FoldPlan) -> DataFrame:
    """Return the training size, confusion counts and six metrics for each repeat and fold."""
    validation = BayesValidation.prepare(samples, plan)
    fits = [
        fit
        for repeat in range(plan.n_repeats)
        for fit in validation.fits(repeat, repeat_no=repeat)
    ]
    metrics = validation.fold_metrics(fits)
    n_train = samples.size - n_scored()
    return metrics.select(
        *metrics.columns[:2], n_train.alias("n_train"), *metrics.columns[2:]
    )


def tune_smoothing(
    samples: Samples, smoothings: Sequence[float], plan: FoldPlan = FoldPlan()
) -> DataFrame:
    """Average each metric across folds for each smoothing value, and flag the best value per metric."""
    validation = BayesValidation.prepare(samples, plan)
    fits = [
        fit
        for repeat in range(plan.n_repeats)
        for param_idx, smoothing in enumerate(smoothings)
        for fit in validation.fits(
            repeat, smoothing, param_idx=param_idx, repeat_no=repeat
        )
    ]
    mean_metrics = flag_best_params(
        aggregate_fold_metrics(validation.fold_metrics(fits), ["param_idx"]), []
    )
    return _with_smoothing(mean_metrics, smoothings).select(
        "param_idx", "metric", "smoothing", "mean_value", "is_best"
    )


def compute_nested_cv_accuracy(
    samples: Samples, smoothings: Sequence[float], plan: FoldPlan = FoldPlan()
) -> DataFrame:
    """Return, per outer fold, the smoothing value selected by the inner folds and its outer-fold accuracy.

    Every smoothing value is scored on the inner and outer folds in a single pass, but only the
    inner accuracy is used for model selection.
    """
    validation = BayesValidation.on_folds(with_nested_folds(samples, plan), plan)
    fits = [
        fit
        for split in range(1 + plan.n_folds)
        for param_idx, smoothing in enumerate(smoothings)
        for fit in validation.fits(
            split, smoothing, param_idx=param_idx, split_no=split
        )
    ]
    is_outer = col("split_no") == 0
    outer_fold = when(is_outer, col("fold_no")).otherwise(col("split_no") - 1)
    candidates = (
        validation.fold_accuracy(fits)
        .groupBy(
            outer_fold.alias("fold_no"), "param_idx", lit("accuracy").alias("metric")
        )
        .agg(
            avg(when(~is_outer, col("accuracy"))).alias("mean_value"),
            F.max(when(is_outer, col("n_validation"))).alias("n_validation"),
            F.max(when(is_outer, col("accuracy"))).alias("outer_accuracy"),
        )
    )
    best_params = _with_smoothing(
        flag_best_params(candidates, ["fold_no"]).filter("is_best"), smoothings
    )
    inner_accuracy = col("mean_value").alias("inner_accuracy")
    return best_params.select(
        "fold_no",
        "param_idx",
        "smoothing",
        inner_accuracy,
        "n_validation",
        "outer_accuracy",
    )


def compute_learning_curve(
    samples: Samples, percents: Sequence[int], plan: FoldPlan = FoldPlan()
) -> DataFrame:
    """Return the accuracy per percentage and fold, using the first N percent of each label's training rows.

    For each held-out fold, a training sample is assigned to the band of the smallest percentage that
    includes it. The training set for a percentage is the union of all bands up to and including its own.
    """
    percents = sorted(percents)
    validation = BayesValidation.on_folds(
        attach_folds(samples, _assign_training_size_bands(samples, percents, plan)),
        plan,
    )
    totals = validation.totals
    fits = []
    train_sizes = []
    for fold_no in range(plan.n_folds):
        for band, percent in enumerate(percents):
            band_keys = [
                key for key in totals.counts if key[0] == 1 + fold_no and key[1] <= band
            ]
            fits.append(
                HeldOutFit(
                    totals.fit(sorted(band_keys)),
                    0,
                    fold_no,
                    {"train_percent": percent},
                )
            )
            train_sizes.append((percent, fold_no, totals.size(band_keys)))
    sizes_df = create_small_df(
        samples.rows.sparkSession,
        train_sizes,
        "train_percent int, fold_no int, n_train long",
    )
    return sizes_df.join(validation.fold_accuracy(fits), ["train_percent", "fold_no"])


def compute_subset_accuracy(
    samples: Samples, draws: Mapping[int, Sequence[int]], plan: FoldPlan = FoldPlan()
) -> DataFrame:
    """Return the mean `accuracy` of each feature subset, keyed by `draw_seed`. All subsets use the same folds."""
    samples, position_map = drop_unused_features(samples, draws.values())
    validation = BayesValidation.prepare(samples, plan)
    fits = [
        fit
        for repeat in range(plan.n_repeats)
        for seed, positions in draws.items()
        for fit in validation.fits(
            repeat, positions=position_map[positions], draw_seed=seed, repeat_no=repeat
        )
    ]
    return (
        validation.fold_accuracy(fits)
        .groupBy("draw_seed")
        .agg(avg("accuracy").alias("accuracy"))
    )


def eliminate_features(
    samples: Samples, feature_counts: Sequence[int], plan: FoldPlan = FoldPlan()
) -> DataFrame:
    """Run recursive feature elimination, returning the selected features and accuracy per fold and feature count.

    Each fold selects features from its own training totals, so held-out samples never leak into the selection.
    """
    validation = BayesValidation.prepare(samples, replace(plan, n_repeats=1))
    fits = []
    for fit in validation.fits():
        train_folds = validation.totals.other_folds(0, fit.fold_no)
        model = fit.model
        for n_features in sorted(feature_counts, reverse=True):
            model = validation.totals.fit(
                train_folds, positions=model.strongest(n_features)
            )
            fits.append(HeldOutFit(model, 0, fit.fold_no, {"n_features": n_features}))
    selected_features = create_small_df(
        samples.rows.sparkSession,
        [(fit.fold_no, fit.tags["n_features"], fit.model.positions) for fit in fits],
        "fold_no int, n_features int, column_nos array<long>",
    )
    return selected_features.join(
        validation.fold_accuracy(fits).drop("n_validation"), ["fold_no", "n_features"]
    )


def _assign_training_size_bands(
    samples: Samples, percents: Sequence[int], plan: FoldPlan
) -> DataFrame:
    """Return `(row_id, folds)` rows, where `folds` is the sample's fold followed by its band for each held-out fold."""
    train_filters = {
        f"train{fold_no}": col("fold_no") != fold_no for fold_no in range(plan.n_folds)
    }
    fold_assignments = assign_folds(samples, replace(plan, n_repeats=1))
    ranked = OrderedGroups.sliced_by_range(
        fold_assignments, ["label"], ["row_id"]
    ).with_running_totals(
        **{name: is_train.cast("int") for name, is_train in train_filters.items()}
    )

    def band_index(name: str):
        rows_before = col(f"{name}_upto") - 1
        n_rows = col(f"{name}_total")
        return size(
            F.filter(
                lit(percents), lambda percent: rows_before * 100 >= n_rows * percent
            )
        )

    bands = [
        when(is_train, band_index(name)).otherwise(EXCLUDED_FOLD)
        for name, is_train in train_filters.items()
    ]
    return ranked.rows.select("row_id", array("fold_no", *bands).alias("folds"))


def _with_smoothing(df: DataFrame, smoothings: Sequence[float]) -> DataFrame:
    return df.withColumn(
        "smoothing", lit([float(value) for value in smoothings])[col("param_idx")]
    )
