import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from foldwise import ModelSpec, standard_models, typed_samples
from foldwise.sources.tables import SCHEMAS
from foldwise.workspace import create_small_df
from tests.support import (
    assert_same_rows,
    reference_stratified_folds,
    mean_metrics,
    make_binary_samples,
)

ROWS = make_binary_samples(150, 6)
SMOOTHINGS = (1e6, 1, 1)


def make_samples(spark, rows=ROWS, n_partitions=2):
    return typed_samples(
        create_small_df(spark, rows, SCHEMAS["specimens"]).repartition(n_partitions), 6
    )


def make_bayes_grid():
    return ModelSpec("bayes", NaiveBayes()).with_settings(
        ("smoothing", value) for value in SMOOTHINGS
    )


def test_standard_models_use_expected_hyperparameters(spark):
    bayes, forest, svm, perceptron = (spec.estimator for spec in standard_models(50))
    assert (bayes.getModelType(), bayes.getSmoothing()) == ("multinomial", 1)
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getMaxBins()) == (
        20,
        5,
        32,
    )
    assert (forest.getImpurity(), forest.getBootstrap()) == ("gini", True)
    assert (
        svm.getMaxIter(),
        svm.getRegParam(),
        svm.getTol(),
        svm.getFitIntercept(),
    ) == (100, 0, 1e-6, True)
    assert (perceptron.getLayers(), perceptron.getMaxIter(), perceptron.getSeed()) == (
        [50, 5, 4, 2],
        100,
        1234,
    )
