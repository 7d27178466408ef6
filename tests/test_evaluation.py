import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from foldwise import evaluate
from foldwise.defaults import METRICS
from foldwise.operators.evaluation import compute_auc_by_score, compute_binned_auc
from foldwise.operators.skew import TASK_ROWS_CONF_KEY
from foldwise.plans.log_metrics import fold_metrics, roc_auc_binned
from foldwise.sources.tables import read_table
from foldwise.workspace import settings, create_small_df
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    reference_fold_metrics,
)

LABELLED_SCORES = [(1, score) for score in (0.9, 0.8, 0.6, 0.3)] + [
    (0, score) for score in (0.7, 0.6, 0.4, 0.3, 0.2, 0.1)
]


def predictions(spark, fits):
    """Build a predictions DataFrame from a `fit name -> (labels, raw scores)` mapping."""
    rows = [
        (
            name,
            row_id,
            float(label),
            float(raw[0]),
            float(raw[1]),
            float(raw[1] > raw[0]),
        )
        for name, (labels, scores) in fits.items()
        for row_id, (label, raw) in enumerate(zip(labels, scores))
    ]
    schema = "fit string, row_id long, label double, raw_0 double, raw_1 double, prediction double"
    return create_small_df(spark, rows, schema)


def apply_threshold(threshold, labelled_scores):
    return [label for label, _ in labelled_scores], [
        (threshold, score) for _, score in labelled_scores
    ]


def make_noisy_predictions(seed, n_rows, share_1=0.4, decimals=6):
    rng = np.random.default_rng(seed)
    labels = (rng.random(n_rows) < share_1).astype(int)
    return labels, (rng.normal(size=(n_rows, 2)) + np.outer(labels, [0, 1])).round(
        decimals
    )


def test_metrics_match_hand_computed_values(spark):
    fits = {
        "all": apply_threshold(0.5, LABELLED_SCORES),
        "always 1": apply_threshold(0, LABELLED_SCORES),
        "only 1": apply_threshold(0.5, LABELLED_SCORES[:4]),
        "only 0": apply_threshold(0.5, LABELLED_SCORES[4:]),
    }
    actual = {
        row.fit: row[1:]
        for row in evaluate(predictions(spark, fits), ["fit"]).collect()
    }
    assert actual["all"] == pytest.approx(
        (3, 2, 1, 4, 19 / 24, 0.75, 0.72, 0.7, 0.7, 0.703030), abs=1e-6
    )
    assert actual["always 1"] == pytest.approx(
        (4, 6, 0, 0, 19 / 24, 1, 0.16, 0.4, 0.4, 0.228571), abs=1e-6
    )
    assert actual["only 1"] == pytest.approx(
        (3, 0, 1, 0, None, 0.75, 1, 0.75, 0.75, 6 / 7)
    )
    assert actual["only 0"] == pytest.approx(
        (0, 2, 0, 4, None, None, 1, 2 / 3, 2 / 3, 0.8)
    )


def test_metrics_match_mllib(spark):
    predictions_df = predictions(
        spark, {"fit": make_noisy_predictions(0, 3000, decimals=2)}
    )

    def evaluate_multiclass(metric_name, label=0):
        return MulticlassClassificationEvaluator(
            metricName=metric_name, metricLabel=label
        ).evaluate(predictions_df)

    expected = [
        BinaryClassificationEvaluator(rawPredictionCol="raw_1", numBins=0).evaluate(
            predictions_df
        ),
        1 - evaluate_multiclass("falsePositiveRateByLabel"),
        *map(
            evaluate_multiclass,
            ["weightedPrecision", "weightedRecall", "accuracy", "f1"],
        ),
    ]
    assert list(
        evaluate(predictions_df, ["fit"]).select(*METRICS).first()
    ) == pytest.approx(expected)
    standard_specificity = (
        evaluate(predictions_df, ["fit"], metric_label=1).first().specificity
    )
    assert standard_specificity == pytest.approx(
        1 - evaluate_multiclass("falsePositiveRateByLabel", 1)
    )


def test_auc_ignores_duplicate_predictions(spark, either_route):
    fits = {
        f"small {seed}": make_noisy_predictions(seed, 30, decimals=0)
        for seed in range(20)
    }
    fits |= {
        "large": make_noisy_predictions(1, 1500),
        "constant": (make_noisy_predictions(2, 900)[0], np.zeros((900, 2))),
    }
    predictions_df = predictions(spark, fits)
    predictions_df = predictions_df.union(predictions_df.filter("row_id % 3 = 0"))
    for row in evaluate(predictions_df, ["fit"], ["row_id"]).collect():
        assert {name: row[name] for name in METRICS} == pytest.approx(
            reference_fold_metrics(*fits[row.fit])
        )
    for row in compute_auc_by_score(predictions_df, ["fit"], ["row_id"]).collect():
        labels, raw = fits[row.fit]
        assert row.auc_margin == pytest.approx(
            reference_fold_metrics(labels, raw - raw[:, :1])["auc"]
        )


def test_evaluates_whole_table_without_group_keys(spark, either_route):
    fit = make_noisy_predictions(0, 300)
    assert [
        row.auc for row in evaluate(predictions(spark, {"fit": fit}), []).collect()
    ] == pytest.approx([reference_fold_metrics(*fit)["auc"]])


def test_binned_auc_approximates_exact_auc(spark, either_route):
    labels, raw = make_noisy_predictions(3, 6000)
    fits = {
        "balanced": (labels, raw),
        "rare label": make_noisy_predictions(4, 6000, share_1=0.002),
        "one heavy tie": (labels, np.where(abs(raw) < 0.5, 0, raw)),
        "outliers": (labels, np.exp(4 * raw)),
        "short": make_noisy_predictions(5, 1000),
    }
    for row in compute_binned_auc(predictions(spark, fits), ["fit"]).collect():
        exact_auc = reference_fold_metrics(*fits[row.fit])["auc"]
        assert 400 < row.n_bins <= 1000
        assert row.auc == pytest.approx(
            exact_auc, abs=1e-12 if row.fit == "short" else 0.002
        )


def test_binned_auc_is_exact_for_small_logged_fits(spark, data_dir):
    expected = run_reference_sql(data_dir, "roc_auc").drop_columns("auc_margin")
    assert_same_rows(
        roc_auc_binned(spark, data_dir)
        .drop("n_bins")
        .withColumnRenamed("auc", "auc_raw"),
        expected,
    )


def test_logged_predictions_are_evaluated_or_quarantined(spark, awkward_dir, tmp_path):
    metrics_df = fold_metrics(spark, awkward_dir, str(tmp_path))
    assert (
        get_physical_plan(metrics_df).count("Exchange")
        == get_physical_plan(metrics_df).count("Sort")
        == 1
    )
    reason_counts = dict(
        spark.read.parquet(f"{tmp_path}/quarantine").groupBy("reason").count().collect()
    )
    assert set(reason_counts) == {"bad_label", "bad_prediction", "bad_score"}
    n_logged = read_table(spark, awkward_dir, "fold_predictions").distinct().count()
    assert (
        metrics_df.selectExpr("sum(tp + fp + fn + tn)").first()[0]
        + sum(reason_counts.values())
        == n_logged
    )


def test_binned_auc_partition_count_scales_with_input_size(spark):
    for n_fits in (20, 40):
        predictions_df = predictions(
            spark,
            {str(seed): make_noisy_predictions(seed, 50) for seed in range(n_fits)},
        )
        expected = compute_binned_auc(predictions_df, ["fit"], n_bins=10).toArrow()
        with settings(spark, {TASK_ROWS_CONF_KEY: 100}):
            result_df = compute_binned_auc(predictions_df, ["fit"], n_bins=10)
        assert result_df.rdd.getNumPartitions() == n_fits // 2
        assert_same_rows(result_df, expected)
