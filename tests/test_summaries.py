import random

import numpy as np
import pytest

from foldwise.operators.comparisons import with_pareto_frontier
from foldwise.operators.summaries import flag_best_params, summarize_fit_times
from foldwise.plans.log_timing import fit_time_percentiles
from foldwise.plans.specimens import feature_quantiles
from foldwise.workspace import create_small_df
from tests.support import run_reference_sql, to_sample_arrays


def assert_near_quantile(estimate, values, quantile):
    rank_tolerance = 0.002 * len(values) + 1
    assert estimate in values
    assert (
        (values < estimate).sum() - rank_tolerance
        <= quantile * len(values)
        <= (values <= estimate).sum() + rank_tolerance
    )


def test_flag_best_params_breaks_ties_by_lowest_index(spark):
    means = [0.8, 0.9, 0.9 + 1e-13, 0.7, 0.7, None]
    rows = [
        (metric, param_idx, mean)
        for metric in ("gain", "loss")
        for param_idx, mean in enumerate(means)
    ]
    flagged_df = flag_best_params(
        create_small_df(spark, rows, "metric string, param_idx int, mean_value double"),
        [],
        ["loss"],
    )
    best_params_df = flagged_df.where("is_best").select(
        "metric", "param_idx", "n_candidates"
    )
    assert sorted(best_params_df.collect()) == [("gain", 1, 5), ("loss", 3, 5)]


def test_fit_time_summary_uses_population_stddev(spark):
    rows = [
        ("m", repeat, fold, float(1 + fold + 2 * repeat))
        for repeat in (1, 0)
        for fold in range(5)
    ]
    fits_df = create_small_df(
        spark, rows, "model_name string, repeat_no int, fold_no int, fit_seconds double"
    )
    assert summarize_fit_times(fits_df, []).collect() == [
        ("m", 10, [3.0, 5.0], 4.0, 1.0, "4.0 (± 1.0)")
    ]


def test_pareto_frontier_matches_pairwise_comparison(spark):
    rng = random.Random(1)
    candidates = [
        (i % 2, i, rng.randrange(70) / 70, float(rng.randrange(20))) for i in range(600)
    ]
    candidates_df = create_small_df(
        spark,
        [*candidates, (2, 0, 0.5, 1.0)],
        "run int, choice int, accuracy double, fit_seconds double",
    )
    rows = with_pareto_frontier(candidates_df, ["run"]).collect()
    assert len(rows) == 601
    for row in rows:
        run_candidates = [
            (accuracy, seconds)
            for run, _, accuracy, seconds in candidates
            if run == row.run
        ]
        n_dominating = sum(
            a >= row.accuracy and s <= row.fit_seconds and (a, s) != row[2:4]
            for a, s in run_candidates
        )
        assert (row.n_better, row.on_frontier) == (n_dominating, n_dominating == 0)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_feature_quantiles_are_within_rank_tolerance(spark, folder, request):
    folder = request.getfixturevalue(folder)
    _, features, labels = to_sample_arrays(run_reference_sql(folder, "training_frame"))
    rows = sorted(feature_quantiles(spark, folder).collect())
    assert (
        np.diff(np.array([row.edge_value for row in rows]).reshape(2 * 64, 31)) >= 0
    ).all()
    for row in rows:
        values = features[labels == row.label, row.feature_idx]
        assert row.n_samples == len(values)
        assert_near_quantile(row.edge_value, values, row.edge_no / 32)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_fit_time_percentiles_are_within_rank_tolerance(spark, folder, request):
    folder = request.getfixturevalue(folder)
    groups = (
        run_reference_sql(folder, "timed_fits")
        .to_pandas()
        .groupby(["model_name", "n_features"])
    )
    rows = fit_time_percentiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        fit_seconds = groups.get_group(row[:2]).fit_seconds.to_numpy()
        assert (row.n_fits, row.max_seconds) == (len(fit_seconds), fit_seconds.max())
        assert row.p50 <= row.p90 <= row.p99 <= row.max_seconds
        for percentile in (50, 90, 99):
            assert_near_quantile(row[f"p{percentile}"], fit_seconds, percentile / 100)
