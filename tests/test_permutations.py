import hashlib

import numpy as np
import pytest

from foldwise import UnusableData, typed_samples
from foldwise.operators import permutations
from foldwise.operators.skew import TASK_ROWS_CONF_KEY, get_shuffle_partitions
from foldwise.sources.tables import SCHEMAS
from foldwise.workspace import materialize, settings, create_small_df
from tests.support import (
    reference_bayes_scores,
    reference_stratified_folds,
    mean_metrics,
    to_sample_arrays,
    make_binary_samples,
)


def make_samples(spark, n_rows):
    rows = [
        (row_id, name, [*features, 2.0])
        for row_id, name, features in make_binary_samples(n_rows, 4)
    ]
    return typed_samples(create_small_df(spark, rows, SCHEMAS["specimens"]), 5)


def argsort_by_hash(prefix, ids):
    return np.argsort(
        [hashlib.md5(f"{prefix}:{row_id}".encode()).hexdigest() for row_id in ids]
    )


def test_permuted_label_accuracy_matches_brute_force(spark, monkeypatch, either_route):
    monkeypatch.setattr(permutations, "_TOTALS_PER_PASS", 200)
    samples = make_samples(spark, 62)
    ids, features, labels = to_sample_arrays(samples.rows)
    rows = sorted(permutations.compute_permuted_label_accuracy(samples, 6).collect())
    assert [row.p_value for row in rows] == [1 / 7] + [None] * 6
    for row in rows:
        permuted = labels.copy()
        if row.shuffle_no:
            permuted[argsort_by_hash(f"42:shuffle:{row.shuffle_no}", ids)] = (
                np.arange(62) < labels.sum()
            )
        folds = reference_stratified_folds(ids, permuted)
        accuracy = mean_metrics(
            permuted, reference_bayes_scores(features, permuted, folds), folds
        )["accuracy"]
        assert row[1:4] == (62, (permuted != labels).sum(), pytest.approx(accuracy))


def test_rejects_too_few_samples(spark):
    with pytest.raises(UnusableData):
        permutations.compute_permuted_label_accuracy(make_samples(spark, 12))


def test_partition_count_scales_with_permutation_count(spark, monkeypatch):
    samples = make_samples(spark, 60)
    initial_shuffle_partitions = get_shuffle_partitions(spark)
    partition_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "is_changed" in materialized_df.columns:
            partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    monkeypatch.setattr(permutations, "materialize", materialize_spy)
    with settings(
        spark,
        {
            TASK_ROWS_CONF_KEY: 20,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        small_run, large_run = (
            sorted(permutations.compute_permuted_label_accuracy(samples, n).collect())
            for n in (3, 7)
        )
    assert (
        partition_counts == [12, 24]
        and get_shuffle_partitions(spark) == initial_shuffle_partitions
    )
    assert [row.accuracy for row in small_run] == pytest.approx(
        [row.accuracy for row in large_run[:4]]
    )
