"""Compare binary classifiers on large, wide tables with Apache Spark."""

import sys

from pyspark import cloudpickle

from foldwise.errors import UnusableData
from foldwise.operators.classifiers import ModelSpec, standard_models
from foldwise.operators.evaluation import evaluate
from foldwise.operators.folds import FoldPlan, assign_folds
from foldwise.operators.samples import (
    Samples,
    samples_from_columns,
    samples_from_vectors,
    typed_samples,
)
from foldwise.sources.wide_csv import CsvFormat, read_csv, read_samples

__all__ = [
    "CsvFormat",
    "FoldPlan",
    "ModelSpec",
    "Samples",
    "UnusableData",
    "assign_folds",
    "evaluate",
    "read_csv",
    "read_samples",
    "samples_from_columns",
    "samples_from_vectors",
    "standard_models",
    "typed_samples",
]

# Pickle the functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
