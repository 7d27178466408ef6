"""Multinomial naive Bayes from per-class sufficient statistics, for studies that need hundreds of fits.

The model depends only on each label's sample count and feature sums, which are additive across
folds. A single aggregation therefore yields the models for every fold, repeat, smoothing value
and feature subset, and one more pass scores all of them. The results match MLlib's `NaiveBayes`,
which would need two passes per fit.

Samples must have a `folds` array with one element per *split*: one assignment of samples to folds,
such as a cross-validation repeat. `label` may also be an array, with one label per split.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, posexplode, spark_partition_id

from foldwise.defaults import SMOOTHING
from foldwise.functions.arrays import array_literal, array_sum, dot
from foldwise.operators.folds import EXCLUDED_FOLD
from foldwise.operators.samples import Samples
from foldwise.operators.subsets import drop_unused_features

# Maximum number of weights sent to the executors per scoring pass (128 MB). More models require more passes.
WEIGHTS_PER_PASS = 16_000_000
# Above this partition count, partial sums are merged in two stages so that no single task reads them all.
MERGE_GROUPS = 256


@dataclass(frozen=True)
class Model:
    """Log priors `(2,)` and log weights `(2, d)` for the `d` features at `positions`."""

    log_prior: np.ndarray
    log_weight: np.ndarray
    positions: np.ndarray

    def strongest(self, n_features: int) -> np.ndarray:
        """Return the indices of the `n_features` most discriminative features, in ascending order.

        Features are ranked by their contribution to the symmetric KL divergence between the two class
        distributions. Ties are broken by lowest index.
        """
        log_p0, log_p1 = self.log_weight
        divergence = (np.exp(log_p1) - np.exp(log_p0)) * (log_p1 - log_p0)
        return np.sort(
            self.positions[np.lexsort((self.positions, -divergence))[:n_features]]
        )


@dataclass(frozen=True)
class FoldTotals:
    """Sample counts `(2,)` and feature sums `(2, width)` by label, for each `(split, fold)`."""

    counts: Mapping[tuple[int, int], np.ndarray]
    sums: Mapping[tuple[int, int], np.ndarray]

    @classmethod
    def measure(cls, samples: Samples) -> "FoldTotals":
        """Aggregate the samples and collect the totals. The result size is independent of the row count."""
        counts = defaultdict(lambda: np.zeros(2))
        sums = defaultdict(lambda: np.zeros((2, samples.width)))
        totals = _compute_fold_totals(samples.rows).toArrow()
        for row, feature_sums in zip(
            totals.drop_columns("sums").to_pylist(), totals["sums"]
        ):
            counts[row["split"], row["fold"]][row["label"]] = row["n_samples"]
            sums[row["split"], row["fold"]][
                row["label"]
            ] = feature_sums.values.to_numpy()
        return cls(dict(counts), dict(sums))

    def other_folds(self, split: int, held_out_fold: int) -> list[tuple[int, int]]:
        """Return the `(split, fold)` keys of the training folds for a held-out fold."""
        return sorted(
            key for key in self.counts if key[0] == split and key[1] != held_out_fold
        )

    def size(self, fold_keys: Iterable[tuple[int, int]]) -> int:
        """Return the total sample count for the given `(split, fold)` keys."""
        return int(sum(self.counts[key].sum() for key in fold_keys))

    def fit(
        self,
        fold_keys: Sequence[tuple[int, int]],
        smoothing: float = SMOOTHING,
        positions: Sequence[int] | None = None,
    ) -> Model:
        """Fit a model on the given folds, using the features at `positions` (all features by default)."""
        if smoothing <= 0:
            raise ValueError(f"the smoothing must be positive, not {smoothing}")
        counts = sum(self.counts[key] for key in fold_keys)
        sums = sum(self.sums[key] for key in fold_keys)
        positions = (
            np.arange(sums.shape[1]) if positions is None else np.asarray(positions)
        )
        return Model(
            smoothed_log_probabilities(counts, smoothing),
            smoothed_log_probabilities(sums[:, positions], smoothing),
            positions,
        )


@dataclass(frozen=True)
class HeldOutFit:
    """A fitted model, its held-out fold, and integer `tags` that identify its predictions."""

    model: Model
    split: int
    fold_no: int
    tags: Mapping[str, int]


def smoothed_log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Convert counts to log probabilities along the last axis, with additive smoothing."""
    total = counts.sum(axis=-1, keepdims=True)
    return np.log((counts + smoothing) / (total + counts.shape[-1] * smoothing))


def compute_label_totals(samples: Samples) -> DataFrame:
    """Compute `n_samples` and the element-wise feature `sums` per label."""
    return _compute_fold_totals(samples.rows.withColumn("folds", lit([0]))).drop(
        "split", "fold"
    )


def build_weight_table(
    totals_df: DataFrame, n_train: Column | int, smoothing: Column | float = SMOOTHING
) -> DataFrame:
    """Convert each label's `n_samples` and `sums` into model weights, with one row per label and feature.

    Adds `log_prior`, `feature_idx` and `log_weight`. `n_train` is the training sample count across both labels.
    """
    log_prior = log((col("n_samples") + smoothing) / (n_train + 2 * smoothing))
    smoothed_total = array_sum(col("sums")) + F.size("sums") * smoothing
    by_label_df = totals_df.withColumns(
        {"log_prior": log_prior, "mass": smoothed_total}
    )
    by_feature_df = by_label_df.select(
        "*", posexplode("sums").alias("feature_idx", "amount")
    )
    log_weight = log((col("amount") + smoothing) / col("mass"))
    return by_feature_df.withColumn("log_weight", log_weight).drop(
        "sums", "mass", "amount"
    )


def raw_scores(weights_df: DataFrame) -> dict[str, Column]:
    """Return `raw_0` and `raw_1` expressions over `features`, given one model's `build_weight_table` output."""
    rows = sorted(
        weights_df.select("label", "feature_idx", "log_prior", "log_weight").collect()
    )
    scores = {}
    for label in (0, 1):
        label_rows = [row for row in rows if row.label == label]
        log_weight = array_literal((row.log_weight for row in label_rows), "double")
        scores[f"raw_{label}"] = label_rows[0].log_prior + dot(
            col("features"), log_weight
        )
    return scores


def score_held_out(samples: Samples, fits: Sequence[HeldOutFit]) -> DataFrame:
    """Score each model's held-out fold, using one matrix multiplication per fold and record batch.

    Returns the tags, `row_id`, `label`, `fold_no`, `raw_0`, `raw_1` and `prediction`.
    """
    chunk_size = max(1, WEIGHTS_PER_PASS // (2 * samples.width))
    scored_dfs = (
        _score_fits(samples, fits[start : start + chunk_size])
        for start in range(0, len(fits), chunk_size)
    )
    prediction = (col("raw_1") > col("raw_0")).cast("int")
    return reduce(DataFrame.unionByName, scored_dfs).withColumn(
        "prediction", prediction
    )


def _compute_fold_totals(rows: DataFrame) -> DataFrame:
    """Compute `n_samples` and the element-wise feature `sums` per split, fold and label."""
    group_keys = ["split", "fold", "label"]
    schema = "split int, fold int, label int, n_samples long, sums array<double>"
    totals_df = rows.select("label", "folds", "features").mapInArrow(
        _compute_partition_totals, schema
    )
    totals_df = totals_df.withColumn("sums", array_to_vector("sums"))
    merge_aggs = [
        F.sum("n_samples").alias("n_samples"),
        Summarizer.sum(col("sums")).alias("sums"),
    ]
    if rows.rdd.getNumPartitions() > MERGE_GROUPS:
        totals_df = totals_df.withColumn("merger", spark_partition_id() % MERGE_GROUPS)
        totals_df = totals_df.groupBy(*group_keys, "merger").agg(*merge_aggs)
    return (
        totals_df.groupBy(*group_keys)
        .agg(*merge_aggs)
        .withColumn("sums", vector_to_array("sums"))
    )


def _compute_partition_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    sums = defaultdict(float)
    for batch in batches:
        features = _to_matrix(batch["features"])
        for split, folds in enumerate(_to_matrix(batch["folds"]).T):
            labels = _get_split_labels(batch, split)
            group_ids = np.unique((2 * folds + labels)[folds != EXCLUDED_FOLD])
            masks = 2 * folds + labels == group_ids[:, None]
            for group_id, count, total in zip(
                group_ids.tolist(), masks.sum(axis=1), masks.astype(float) @ features
            ):
                counts[split, group_id // 2, group_id % 2] += count
                sums[split, group_id // 2, group_id % 2] += total
    if counts:
        columns = [
            *np.array(list(counts), np.int32).T,
            list(counts.values()),
            list(sums.values()),
        ]
        yield pa.record_batch(columns, ["split", "fold", "label", "n_samples", "sums"])


def _to_matrix(arrays: pa.ListArray) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _get_split_labels(batch: pa.RecordBatch, split: int) -> np.ndarray:
    labels = batch["label"]
    return (
        _to_matrix(labels)[:, split]
        if pa.types.is_list(labels.type)
        else labels.to_numpy()
    )


def _score_fits(samples: Samples, fits: Sequence[HeldOutFit]) -> DataFrame:
    samples, index_map = drop_unused_features(
        samples, (fit.model.positions for fit in fits)
    )
    fits_by_fold = defaultdict(list)
    for fit in fits:
        fits_by_fold[fit.split, fit.fold_no].append(fit)
    stacked_models = {
        key: _stack_models(group, samples.width, index_map)
        for key, group in fits_by_fold.items()
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _to_matrix(batch["features"])
            folds = _to_matrix(batch["folds"])
            for (split, fold_no), (priors, weights, tags) in stacked_models.items():
                held_out_idx = np.flatnonzero(folds[:, split] == fold_no)
                raw = (features[held_out_idx] @ weights + priors).reshape(-1, 2)
                row_idx = np.repeat(held_out_idx, len(priors) // 2)
                yield pa.record_batch(
                    {
                        name: np.tile(values, len(held_out_idx))
                        for name, values in tags.items()
                    }
                    | {
                        "row_id": batch["row_id"].take(row_idx),
                        "label": _get_split_labels(batch, split)[row_idx],
                    }
                    | {
                        "fold_no": np.full(len(raw), fold_no, np.int32),
                        "raw_0": raw[:, 0],
                        "raw_1": raw[:, 1],
                    }
                )

    tag_fields = "".join(f"{name} int, " for name in fits[0].tags)
    schema = (
        f"{tag_fields}row_id long, label int, fold_no int, raw_0 double, raw_1 double"
    )
    return samples.rows.select("row_id", "label", "folds", "features").mapInArrow(
        score_batches, schema
    )


def _stack_models(
    fits: Sequence[HeldOutFit], width: int, index_map: np.ndarray
) -> tuple:
    """Stack models into one weight matrix, with two columns per model and zeros for unused features."""
    weights = np.zeros((width, len(fits), 2))
    for fit_idx, fit in enumerate(fits):
        weights[index_map[fit.model.positions], fit_idx] = fit.model.log_weight.T
    priors = np.concatenate([fit.model.log_prior for fit in fits])
    tags = {
        name: np.array([fit.tags[name] for fit in fits], np.int32)
        for name in fits[0].tags
    }
    return priors, weights.reshape(width, -1), tags
