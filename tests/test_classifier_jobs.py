"""Tests for the MLlib classifier jobs, using held-out samples or scoring the exported models manually."""

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVCModel

from foldwise import UnusableData
from foldwise.defaults import METRICS, MODEL_NAMES
from foldwise.plans import classifiers
from tests.support import (
    assert_same_rows,
    reference_stratified_folds,
    run_reference_sql,
    mean_metrics,
    to_records,
    to_sample_arrays,
    make_binary_samples,
    write_tables,
)

pytestmark = pytest.mark.slow


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_training_arrays(input_dir):
    return to_sample_arrays(run_reference_sql(input_dir, "training_frame"))


@pytest.mark.parametrize(
    "job, score_sum, accuracy, auc",
    [
        (classifiers.random_forest_out_of_fold, 20, 0.76, 0.86),
        (classifiers.linear_svm_out_of_fold, 0, 0.83, 0.88),
        (classifiers.perceptron_out_of_fold, None, 0.80, 0.85),
    ],
)
def test_out_of_fold_scores(spark, data_dir, job, score_sum, accuracy, auc):
    ids, _, labels = load_training_arrays(data_dir)
    folds = reference_stratified_folds(ids, labels)
    actual = np.array(sorted(job(spark, data_dir).collect()))
    raw = actual[:, 3:5]
    np.testing.assert_array_equal(
        actual[:, [0, 1, 2, 5]].T, [ids, labels, folds, raw[:, 1] > raw[:, 0]]
    )
    assert score_sum is None or raw.sum(axis=1) == pytest.approx(score_sum)
    metrics = mean_metrics(labels, raw, folds)
    assert metrics["accuracy"] >= accuracy and metrics["auc"] >= auc


def test_exported_random_forest_classifies_training_samples(spark, folder):
    _, features, labels = load_training_arrays(folder)
    nodes = {
        row[:2]: row for row in classifiers.random_forest_model(spark, folder).collect()
    }
    assert {tree for tree, _ in nodes} == set(range(20)) and max(
        node_no for _, node_no in nodes
    ) <= 63
    assert all(
        node_no == 1 or nodes[tree, node_no // 2].feature_idx is not None
        for tree, node_no in nodes
    )
    assert all(
        (node.feature_idx is None) == (node.threshold is None)
        for node in nodes.values()
    )
    assert len({nodes[tree, 1].feature_idx for tree in range(20)}) > 1

    def predict_proba(tree, sample):
        node = nodes[tree, 1]
        while node.feature_idx is not None:
            node = nodes[
                tree, 2 * node.node_no + (sample[node.feature_idx] > node.threshold)
            ]
        return node.share_1

    probabilities = np.array(
        [[predict_proba(tree, sample) for tree in range(20)] for sample in features]
    )
    assert ((probabilities.mean(axis=1) > 0.5) == labels).mean() >= 0.78


def hinge_loss_lower_bound(features, labels):
    """Return a lower bound on the mean hinge loss using duality.

    The mean of any dual variables in [0, 1] is a lower bound if the signed samples, weighted by them, sum to zero.
    The slopes of a smoothed hinge loss at its minimum satisfy these constraints.
    """
    signed_samples = (2 * labels - 1)[:, None] * np.column_stack(
        [features, np.ones(len(labels))]
    )
    weights = np.zeros(signed_samples.shape[1])
    for smoothing in np.geomspace(4, 0.03, 30).repeat(6):
        dual_vars = (1 + np.tanh((1 - signed_samples @ weights) / smoothing / 2)) / 2
        hessian = (
            signed_samples.T * dual_vars * (1 - dual_vars) @ signed_samples / smoothing
        )
        weights += np.linalg.lstsq(hessian, dual_vars @ signed_samples)[0]
    assert np.abs(dual_vars @ signed_samples).max() < 1e-6
    return dual_vars.mean()


def test_exported_svm_matches_reported_loss(spark, folder):
    _, features, labels = load_training_arrays(folder)
    rows = sorted(classifiers.linear_svm_model(spark, folder).collect())
    assert [row.feature_idx for row in rows] == list(range(-1, 64))
    intercept, *weights = (row.weight for row in rows)
    loss = np.maximum(0, 1 - (2 * labels - 1) * (features @ weights + intercept)).mean()
    assert {row[2:] for row in rows} == {(rows[0].mean_loss, len(labels))}
    assert (
        rows[0].mean_loss == pytest.approx(loss, abs=1e-9)
        and loss <= hinge_loss_lower_bound(features, labels) + 0.02
    )
    assert not np.array(weights)[np.ptp(features, axis=0) == 0].any()


def test_svm_loss_is_near_zero_on_separable_data(spark, tiny_dir):
    assert classifiers.linear_svm_model(spark, tiny_dir).first().mean_loss <= 0.02


@pytest.mark.parametrize(
    "job", [classifiers.linear_svm_model, classifiers.random_forest_model]
)
@pytest.mark.parametrize(
    "first_feature", [1.0, 2.0], ids=["all constant", "one varies"]
)
def test_fits_model_on_minimal_dataset(spark, tmp_path, job, first_feature):
    rows = [(1, "a", [first_feature] + [1.0] * 63), (2, "b", [1.0] * 64)]
    model_pdf = job(spark, write_tables(tmp_path, specimens=rows)).toPandas()
    assert np.isfinite(model_pdf.filter(["weight", "mean_loss", "share_1"])).all(
        axis=None
    )


def test_exported_perceptron_matches_reported_loss(spark, folder):
    _, activations, labels = load_training_arrays(folder)
    model_pdf = classifiers.perceptron_model(spark, folder).toPandas()
    assert len(model_pdf) == 359
    for layer_no, layer_pdf in model_pdf.groupby("layer_no"):
        bias, *weights = layer_pdf.pivot(
            index="from_unit", columns="to_unit", values="weight"
        ).to_numpy()
        activations = activations @ weights + bias
        activations = (
            activations if layer_no == 3 else (1 + np.tanh(activations / 2)) / 2
        )
    loss = (
        np.logaddexp(*activations.T) - activations[np.arange(len(labels)), labels]
    ).mean()
    assert (
        model_pdf.mean_loss.to_numpy() == pytest.approx(loss, abs=1e-9) and loss <= 0.4
    )


def test_unlabelled_specimens_are_scored_or_quarantined(spark, folder, tmp_path):
    scored_df = classifiers.score_unlabelled(spark, folder, str(tmp_path))
    expected = to_records(run_reference_sql(folder, "stream_scoring"))
    rejected_ids = {row["row_id"] for row in expected if row.pop("status") == "refused"}
    bayes_df = scored_df.where("model_name = 'naive_bayes'").drop("model_name")
    assert_same_rows(
        bayes_df, [row for row in expected if row["row_id"] not in rejected_ids]
    )
    assert {
        row.row_id for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    } == rejected_ids
    classes = scored_df.toPandas().pivot(
        index="row_id", columns="model_name", values="predicted_class"
    )
    assert all(
        (classes[a] == classes[b]).mean() >= 0.6
        for a in MODEL_NAMES
        for b in MODEL_NAMES
    )


def test_compare_classifiers_reports_metrics_and_saves_models(
    spark, data_dir, tmp_path
):
    rows = {
        row.model_name: row
        for row in classifiers.compare_classifiers(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    expected = (
        run_reference_sql(data_dir, "repeated_cv").to_pandas().query("repeat_no == 0")
    )
    assert list(rows["naive_bayes"][2:8]) == pytest.approx(
        expected[list(METRICS)].mean().tolist()
    )
    for name in MODEL_NAMES:
        row = rows[name]
        assert (
            row.n_samples == len(load_training_arrays(data_dir)[0])
            and row.mean_fit_seconds > 0
        )
        assert row.weighted_recall == row.accuracy
        assert name == "naive_bayes" or (row.accuracy >= 0.76 and row.auc >= 0.85)
    assert LinearSVCModel.load(f"{tmp_path}/models/linear_svm/0").numFeatures == 64


def test_tuning_flags_and_saves_best_candidate_per_model_and_metric(
    spark, awkward_dir, tmp_path
):
    tuning_df = classifiers.tune_classifiers(spark, awkward_dir, str(tmp_path))
    bayes_df = tuning_df.where("model_name = 'naive_bayes'").drop(
        "model_name", "param_name"
    )
    assert_same_rows(
        bayes_df.withColumnRenamed("param_value", "smoothing"),
        run_reference_sql(awkward_dir, "grid_search"),
    )
    best_rows = tuning_df.where("is_best").collect()
    assert tuning_df.count() == 66
    assert (
        len({(row.model_name, row.metric) for row in best_rows}) == len(best_rows) == 24
    )
    assert all(row.mean_value >= 0.85 for row in best_rows if row.metric == "accuracy")
    saved_models = {
        (path.parent.name, int(path.name)) for path in tmp_path.glob("models/*/*")
    }
    assert saved_models == {(row.model_name, row.param_idx) for row in best_rows}
    fold_times = spark.read.parquet(f"{tmp_path}/fold_times").collect()
    assert len(fold_times) == 20 and sum(row.n_fits for row in fold_times) == 55


def test_cross_validation_supports_custom_classifiers_and_metrics(spark, awkward_dir):
    results_pdf = classifiers.custom_cross_validation(spark, awkward_dir).toPandas()
    assert len(results_pdf) == 25 and (results_pdf.mean_fit_seconds > 0).all()
    for (_, metric), candidates in results_pdf.groupby(["model_name", "metric"]):
        best_value = (
            candidates.mean_value.min()
            if metric == "log_loss"
            else candidates.mean_value.max()
        )
        assert candidates.mean_value[candidates.is_best].tolist() == pytest.approx(
            [best_value]
        )
    assert results_pdf.query("metric == 'accuracy' and is_best").mean_value.min() > 0.7


@pytest.mark.parametrize(
    "job, n_rows",
    [
        (classifiers.compare_classifiers, 12),
        (classifiers.custom_cross_validation, 12),
        (classifiers.linear_svm_out_of_fold, 12),
        (classifiers.random_forest_model, 1),
        (classifiers.score_unlabelled, 0),
    ],
)
def test_rejects_too_few_samples(spark, tmp_path, job, n_rows):
    with pytest.raises(UnusableData):
        job(spark, write_tables(tmp_path, specimens=make_binary_samples(n_rows, 64)))
