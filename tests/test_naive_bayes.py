import numpy as np
import pytest

from foldwise import FoldPlan, UnusableData, read_csv, typed_samples
from foldwise.operators import naive_bayes
from foldwise.operators.bayes_studies import BayesValidation
from foldwise.plans import bayes, sweeps
from foldwise.sources.tables import SCHEMAS
from foldwise.streaming.live_bayes import stream_scoring
from foldwise.workspace import create_small_df
from tests.awkward_data import awkward_tables
from tests.support import (
    assert_same_rows,
    reference_bayes_scores,
    reference_stratified_folds,
    to_sample_arrays,
    make_binary_samples,
    write_tables,
)


@pytest.fixture(scope="module")
def samples(spark):
    rows = [*make_binary_samples(80, 6), (1, "healthy", [0.0] * 6)]
    return typed_samples(create_small_df(spark, rows, SCHEMAS["specimens"]), 6)


def test_batched_scoring_and_partition_merging_match_reference(samples, monkeypatch):
    monkeypatch.setattr(naive_bayes, "WEIGHTS_PER_PASS", 50)
    monkeypatch.setattr(naive_bayes, "MERGE_GROUPS", 1)
    subsets = [[4, 1], [0, 1, 2, 3, 5], [3]]
    validation = BayesValidation.prepare(samples)
    fits = [
        fit
        for index, subset in enumerate(subsets)
        for fit in validation.fits(positions=subset, draw=index)
    ]
    actual = sorted(
        validation.predictions(fits)
        .select("draw", "row_id", "raw_0", "raw_1")
        .collect()
    )
    ids, features, labels = to_sample_arrays(samples.rows)
    expected = [
        reference_bayes_scores(
            features[:, subset], labels, reference_stratified_folds(ids, labels)
        )
        for subset in subsets
    ]
    np.testing.assert_allclose(np.array(actual)[:, 2:], np.concatenate(expected))


@pytest.mark.parametrize(
    "job",
    [
        bayes.naive_bayes_model,
        bayes.naive_bayes_out_of_fold,
        bayes.repeated_cv,
        bayes.grid_search,
        bayes.refit_best,
        bayes.nested_cv,
        bayes.row_count_sweep,
        sweeps.feature_sweep,
        sweeps.random_subset_search,
        sweeps.feature_elimination,
        stream_scoring,
    ],
)
def test_rejects_single_class_data(spark, tmp_path, job):
    tables = awkward_tables()
    input_dir = write_tables(
        tmp_path,
        specimens=make_binary_samples(30, 64)[::3],
        spectra_lines=[
            row for row in tables["spectra_lines"] if row[1].endswith(",rare")
        ],
        spectra_columns=tables["spectra_columns"],
        param_grid=tables["param_grid"],
    )
    with pytest.raises(UnusableData, match="two classes"):
        job(spark, input_dir)


def test_resumed_sweep_skips_completed_steps(spark, tmp_path):
    lines = [
        ",".join([*map(str, features), name])
        for _, name, features in make_binary_samples(40, 6)
    ]
    (tmp_path / "data.csv").write_text("\n".join(["a,b,c,d,e,f,Class", *lines]))
    source = read_csv(spark, f"{tmp_path}/data.csv")
    steps = []

    def run_sweep(stop_at=None):
        def record_step(*step):
            steps.append(step)
            if step == stop_at:
                raise sweeps.SweepStopped

        steps.clear()
        return sweeps.resume_sweep(
            source, str(tmp_path), [2, 4, 6], FoldPlan(n_repeats=2), record_step
        )

    with pytest.raises(sweeps.SweepStopped):
        run_sweep(stop_at=(4, 0))
    assert [
        row.n_features
        for row in spark.read.csv(f"{tmp_path}/sweep", header=True).collect()
    ] == ["2", "2"]
    run_sweep()
    assert steps == [(4, 0), (4, 1), (6, 0), (6, 1)]
    report_df = run_sweep()
    assert steps == []
    assert sorted(row[:3] for row in report_df.collect()) == [
        (n, r, 1 + (n > 2)) for n in (2, 4, 6) for r in (0, 1)
    ]
