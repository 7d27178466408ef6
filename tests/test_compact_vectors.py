"""Tests for sparse storage of training rows, which matters because each fit scans them several times."""

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector, SparseVector

from foldwise import standard_models, typed_samples
from foldwise.operators.classifiers import (
    TrainingSet,
    to_dense_vectors,
    score_with_models,
)
from foldwise.sources.tables import SCHEMAS
from foldwise.workspace import create_small_df

WIDTH = 30


def counts(row_id):
    """Return count features: no zeros in every tenth row, all zeros in row 1, and three nonzero values otherwise."""
    values = (
        np.random.default_rng(row_id)
        .integers(1, 5 + 3 * (row_id % 2), WIDTH)
        .astype(float)
    )
    nonzero_mask = (np.arange(WIDTH) % 10 == row_id % 7) | (row_id % 10 == 0)
    return (values * nonzero_mask * (row_id != 1)).tolist()


@pytest.fixture
def samples(spark):
    rows = [(row_id, "ab"[row_id % 2], counts(row_id)) for row_id in range(60)]
    return typed_samples(
        create_small_df(spark, rows, SCHEMAS["specimens"]).coalesce(1), WIDTH
    )


def test_mostly_zero_rows_are_stored_as_sparse_vectors(samples):
    training_df = TrainingSet.as_placed(samples).rows
    assert (
        training_df.columns == samples.rows.columns
        and training_df.schema["features"].metadata == {}
    )
    actual = {
        row.row_id: (type(row.features), row.features.toArray().tolist())
        for row in training_df.collect()
    }
    assert actual == {
        row_id: (SparseVector if row_id % 10 else DenseVector, counts(row_id))
        for row_id in range(60)
    }


@pytest.mark.slow
def test_model_scores_match_for_compact_and_dense_vectors(samples):
    for spec in standard_models(WIDTH):
        compact_scores, dense_scores = (
            sorted(score_with_models(df, [(spec.configured(0).fit(df), {})]).collect())
            for df in (
                TrainingSet.as_placed(samples).rows,
                to_dense_vectors(samples.rows),
            )
        )
        np.testing.assert_allclose(
            compact_scores, dense_scores, rtol=1e-9, atol=1e-9, err_msg=spec.name
        )
