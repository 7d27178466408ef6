"""Streams give the batch result however their input arrives, and whenever they are stopped."""

import time
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from foldwise.operators.incremental import build_weekly_loads
from foldwise.plans.log_reports import WeeklyResults
from foldwise.sources.logs import read_predictions
from foldwise.sources.tables import stream_table
from foldwise.sources.versioned import AppendTable
from foldwise.sources.wide_csv import Header
from foldwise.streaming import ingest, live_bayes, monitoring
from tests.awkward_data import awkward_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    write_tables,
)


@pytest.mark.parametrize("stop_after_write", [False, True])
@pytest.mark.parametrize(
    "job, table",
    [
        (ingest.stream_spectra_ingest, "spectra_lines"),
        (live_bayes.stream_naive_bayes, "specimens"),
        (monitoring.stream_model_metrics, "fold_predictions"),
        (monitoring.stream_daily_fit_times, "fit_log"),
        (monitoring.stream_run_progress, "fit_log"),
    ],
)
def test_a_stream_that_crashes_loses_and_doubles_nothing(
    spark, tmp_path, monkeypatch, job, table, stop_after_write
):
    """Three deliveries, with copies and late rows spread across them. The second one crashes."""
    tables = awkward_tables()
    output = str(tmp_path / "output")
    data = write_tables(
        tmp_path / "data",
        **{name: tables[name] for name in ("spectra_columns", "study_runs")},
    )
    append_parquet_file(data, table, tables[table][1::3])
    assert_same_rows(job(spark, data, output), run_reference_sql(data, job.__name__))

    append = AppendTable.append

    def crash(*arguments, **options):
        if stop_after_write:
            append(*arguments, **options)
        raise InterruptedError("power cut")

    append_parquet_file(data, table, tables[table][2::3])
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(AppendTable, "append", crash)
        job(spark, data, output)

    append_parquet_file(data, table, tables[table][0::3])
    assert_same_rows(job(spark, data, output), run_reference_sql(data, job.__name__))


def test_resumed_scoring_keeps_its_model_and_scores_each_specimen_once(spark, tmp_path):
    specimens = awkward_tables()["specimens"]
    data = str(tmp_path / "data")
    output = str(tmp_path / "output")
    waiting = [row for row in specimens if not row[1]]
    append_parquet_file(
        data, "specimens", [row for row in specimens if row[1]] + waiting[::2]
    )
    live_bayes.stream_scoring(spark, data, output)
    append_parquet_file(data, "specimens", waiting[1::2])
    expected = run_reference_sql(data, "stream_scoring")
    append_parquet_file(
        data, "specimens", [(-99, "a class that would change the model", [5.0] * 64)]
    )
    for _ in range(2):
        assert_same_rows(live_bayes.stream_scoring(spark, data, output), expected)


def test_a_run_that_starts_between_two_restarts_is_followed_too(spark, tmp_path):
    tables = awkward_tables()
    data = str(tmp_path / "data")
    output = str(tmp_path / "output")
    for is_newcomer in (False, True):
        for name in ("study_runs", "fit_log"):
            append_parquet_file(
                data,
                name,
                [row for row in tables[name] if (row[0] == 3) == is_newcomer],
            )
        progress = monitoring.stream_run_progress(spark, data, output)
        assert_same_rows(progress, run_reference_sql(data, "stream_run_progress"))


def test_plans_and_their_fits_may_arrive_in_either_order(spark, tmp_path):
    data = str(tmp_path / "data")
    output = str(tmp_path / "output")
    noon = datetime(2024, 3, 4, 12)

    def deliver(planned, fitted):
        append_parquet_file(
            data,
            "study_runs",
            [(run_id, noon, "set", 1, 2, 1, [10], ["forest"]) for run_id in planned],
        )
        if fitted:
            append_parquet_file(
                data,
                "fit_log",
                [
                    (run_id, 10, 0, "forest", 0, fold, noon, 1.5, noon)
                    for run_id, fold in fitted
                ],
            )
        return sorted(monitoring.stream_run_progress(spark, data, output).collect())

    assert deliver([1], [(2, 0)]) == [(1, 2, 0, 0, "not_started")]
    assert deliver([2, 3], [])[1:] == [
        (2, 2, 1, 1.5, "partial"),
        (3, 2, 0, 0, "not_started"),
    ]
    assert deliver([], [(2, 0), (2, 1)])[1] == (2, 2, 2, 3.0, "finished")


@pytest.mark.parametrize(
    "job, history", [("stream_model_metrics", "/words"), ("report_upsert", "/ledger")]
)
def test_a_small_batch_reads_a_small_part_of_the_history(
    spark, tmp_path, monkeypatch, job, history
):
    """Six weekly batches whose run ids interleave, then one that revises the lowest and the highest run."""
    data = str(tmp_path / "data")
    output = str(tmp_path / "output")
    read = AppendTable.read
    rows_read = []
    for week, run_ids in enumerate(
        [*(range(first, 600, 6) for first in range(6)), (0, 599)]
    ):
        logged_at = datetime(2024, 3, 4) + timedelta(weeks=week)
        rows = [
            (run_id, 10, 0, "svm", 0, 0, week, 1.0, 0.0, 1.0, 1.0, logged_at)
            for run_id in run_ids
        ]
        append_parquet_file(data, "fold_predictions", rows)
        time.sleep(0.02)

    def counting(table, folders=None):
        if table.path.endswith(history):
            rows_read.append(read(table, folders).count())
        return read(table, folders)

    monkeypatch.setattr(AppendTable, "read", counting)
    if job == "report_upsert":
        results = WeeklyResults(spark, output)
        for load in build_weekly_loads(read_predictions(spark, data)).values():
            results.apply(load)
    else:
        results = monitoring.get_metrics_table(spark, output)
        monitoring.start_model_metrics(
            stream_table(spark, data, "fold_predictions", 1), output
        ).awaitTermination()
    assert 4 <= rows_read[-1] < 60
    assert_same_rows(results.read(), run_reference_sql(data, job))


def test_a_model_is_published_after_every_batch(spark, awkward_dir, tmp_path):
    specimens = stream_table(spark, awkward_dir, "specimens", files_per_batch=1)
    live_bayes.start_training(specimens, 64, str(tmp_path)).awaitTermination()
    models = live_bayes.get_model_table(spark, str(tmp_path))
    assert list(models.versions()) == [0, 1, 2] and models.read().count() == 3 * 128
    assert_same_rows(
        models.read_latest(), run_reference_sql(awkward_dir, "stream_naive_bayes")
    )


def test_a_running_stream_picks_up_new_files_and_leaves_the_session_as_it_was(
    spark, tmp_path
):
    fits = awkward_tables()["fit_log"]
    data = str(tmp_path / "data")
    output = str(tmp_path / "output")
    append_parquet_file(data, "fit_log", fits[::2])
    before = spark.conf.getAll
    stream = monitoring.start_daily_fit_times(
        stream_table(spark, data, "fit_log"), output, every="200 milliseconds"
    )
    try:
        assert spark.conf.getAll == before
        stream.processAllAvailable()
        append_parquet_file(data, "fit_log", fits[1::2])
        time.sleep(0.5)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_same_rows(
        monitoring.get_daily_fit_times_table(spark, output).read(),
        run_reference_sql(data, "stream_daily_fit_times"),
    )


def test_an_ingest_caches_no_features_and_loses_no_line_that_shares_an_id(
    spark, tmp_path, monkeypatch
):
    append, plans = AppendTable.append, []

    def recording(table, rows, *arguments, **options):
        plans.append(get_physical_plan(rows))
        append(table, rows, *arguments, **options)

    monkeypatch.setattr(AppendTable, "append", recording)
    # The corrupted lines are made up for the test.
    append_parquet_file(
        tmp_path,
        "spectra_lines",
        [(1, "1,a"), (1, "x,a"), (1, "x,a"), (2, "2,b"), (2, "2,b"), (None, "3,a")],
    )
    append_parquet_file(tmp_path, "spectra_lines", [(2, "-1,b")])
    lines = stream_table(spark, str(tmp_path), "spectra_lines", files_per_batch=1)
    ingest.start_ingest(
        lines, Header(("f", "Class")), f"{tmp_path}/out"
    ).awaitTermination()
    samples, quarantine = (
        table.read() for table in ingest.get_ingest_tables(spark, f"{tmp_path}/out")
    )
    assert sorted(samples.select("row_id", "features").collect()) == [
        (1, [1.0]),
        (2, [2.0]),
        (2, [2.0]),
    ]
    refused = sorted(quarantine.select("status", "row_id").collect())
    assert refused == [
        ("bad_number", 1),
        ("bad_number", 1),
        ("negative", 2),
        ("no_id", None),
    ]
    assert [
        ("InMemoryRelation" in plan, plan.count("ArrowEvalPython")) for plan in plans
    ] == [(False, 1)] * 4
