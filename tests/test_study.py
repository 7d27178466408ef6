import csv
import re

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from foldwise import ModelSpec, cli
from foldwise.defaults import FEATURE_COUNTS, MODEL_NAMES
from foldwise.operators.subsets import sample_feature_indices
from foldwise.plans.log_audits import fold_integrity_audit
from foldwise.plans.log_reports import comparison_report
from foldwise.streaming.monitoring import stream_run_progress
from tests.support import (
    assert_same_rows,
    reference_bayes_scores,
    reference_stratified_folds,
    mean_metrics,
    get_physical_plan,
    make_binary_samples,
)

ROWS = make_binary_samples(60, 12)
NAMES = [f"band {i}" for i in range(12)]
HEADER = list(enumerate([*NAMES, "Class"]))
LINES = [
    ",".join([*map(str, features), class_name]) for _, class_name, features in ROWS
]


@pytest.fixture
def csv_path(tmp_path):
    # The last line is intentionally malformed.
    (tmp_path / "data.csv").write_text(
        "\n".join([",".join([*NAMES, "Class"]), *LINES, "1,2,cut"])
    )
    return str(tmp_path / "data.csv")


def make_bayes_specs(n_features, seed):
    return [ModelSpec("bayes", NaiveBayes())]


def expected_bayes(row_ids, rows, n_features, repeat_no, n_folds=5, smoothing=1.0):
    features = np.array([row[2] for row in rows])[
        :, sample_feature_indices(12, n_features)
    ]
    labels = np.array([row[1] != rows[0][1] for row in rows]).astype(int)
    folds = reference_stratified_folds(row_ids, labels, repeat_no, n_folds)
    return mean_metrics(
        labels, reference_bayes_scores(features, labels, folds, smoothing), folds
    )


@pytest.mark.slow
def test_cli_runs_study(spark, csv_path, tmp_path, capsys):
    cli.main(
        [
            "study",
            csv_path,
            str(tmp_path),
            "--feature-counts",
            "12",
            "--folds",
            "2",
            "--repeats",
            "1",
        ]
    )
    report_df = spark.read.csv(capsys.readouterr().out.splitlines()[-1], header=True)
    assert {row.model_name for row in report_df.collect()} == set(MODEL_NAMES)
    with pytest.raises(SystemExit, match="cannot draw 50 features"):
        cli.main(["study", csv_path, str(tmp_path)])


def test_cli_lists_and_runs_jobs(spark, tiny_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "stream_run_progress" in capsys.readouterr().out
    cli.main(
        [
            "job",
            "training_frame",
            tiny_dir,
            "--output-dir",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/rows",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/rows").count()
        == spark.read.parquet(f"{tmp_path}/out/training_rows").count()
    )
