"""Tests for report storage, versioned tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from foldwise import FoldPlan, UnusableData
from foldwise.operators.incremental import build_weekly_loads
from foldwise.plans.log_reports import WeeklyResults, comparison_report, report_upsert
from foldwise.plans.sweeps import resume_sweep
from foldwise.sources import versioned
from foldwise.sources.datasets import read_spectra_csv
from foldwise.sources.logs import read_predictions
from foldwise.sources.versioned import KeyedTable
from foldwise.workspace import find_paths, resolve_job_dir, create_small_df
from tests.awkward_data import awkward_tables
from tests.support import append_parquet_file, assert_same_rows, run_reference_sql


def test_upserts_replace_by_key_across_compactions_and_replays(spark, tmp_path):
    schema, expected = "key int, value int", {}
    table = KeyedTable(spark, f"{tmp_path}/a table", schema, ["key"], merge_every=3)
    assert table.read().collect() == []
    for version in (0, 1, 1, 2, 3, 3, 4, 5, 6, 10):
        changes = {version % 4: version, 100 + version: None}
        table.upsert(create_small_df(spark, changes.items(), schema), version)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert dict(table.read(before=2).collect()) == {0: 0, 1: 1, 100: None, 101: None}
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long, value long", ["id"])
    table.upsert(spark.range(8).withColumn("value", col("id")), 0)
    with pytest.raises(Exception, match="power cut"):
        table.upsert(
            spark.range(8).selectExpr(
                "id", "if(id = 7, raise_error('power cut'), -1L) AS value"
            ),
            1,
        )
    assert table.versions() == [0]
    assert table.read().filter("id = value").count() == 8


def test_handles_partial_failed_and_replayed_loads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    results = WeeklyResults(spark, str(tmp_path))
    first_load, *later_loads = build_weekly_loads(
        read_predictions(spark, awkward_dir)
    ).values()
    results.apply(first_load.filter("fold_no = 0"))
    results.apply(first_load)
    snapshot = results.read().toArrow()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("foldwise.plans.log_reports.summarise_loads", lambda _: 1 / 0)
        results.apply(later_loads[0])
    assert_same_rows(results.read(), snapshot)

    results = WeeklyResults(spark, str(tmp_path))
    for load in (*reversed(later_loads), first_load, *later_loads):
        results.apply(load)
    assert_same_rows(results.read(), run_reference_sql(awkward_dir, "report_upsert"))


def test_late_arriving_data_is_merged_on_next_run(spark, tmp_path):
    predictions = awkward_tables()["fold_predictions"]
    input_dir = str(tmp_path / "data")
    for batch in (predictions[::2], predictions[1::2]):
        append_parquet_file(input_dir, "fold_predictions", batch)
        assert_same_rows(
            report_upsert(spark, input_dir, f"{tmp_path}/output"),
            run_reference_sql(input_dir, "report_upsert"),
        )


def test_read_avoids_listing_full_version_history(spark, tmp_path, monkeypatch):
    # Simulate 3,000 versions without data files, each a compaction of all earlier versions.
    for version_id in (f"{version:012d}" for version in range(3000)):
        version_dir = tmp_path.joinpath(
            *(f"v{version_id[:size]}" for size in (6, 8, 10)),
            f"v{version_id}-000000.level1_since0",
        )
        version_dir.mkdir(parents=True)
        (version_dir / "_SUCCESS").touch()
    listings = []
    monkeypatch.setattr(
        versioned,
        "find_paths",
        lambda *args: listings.append(find_paths(*args)) or listings[-1],
    )
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.upsert(spark.range(3), table.next_version())
    assert table.read().count() == 3 and sum(map(len, listings)) < 500


def test_resume_sweep_rejects_different_fold_plan(spark, tiny_dir, tmp_path):
    source = read_spectra_csv(spark, tiny_dir)
    assert resume_sweep(source, str(tmp_path), [10], FoldPlan(2)).count() == 1
    with pytest.raises(UnusableData, match="seed"):
        resume_sweep(source, str(tmp_path), [10, 50], FoldPlan(2, seed=7))


def test_checkpoint_dir_is_required_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert resolve_job_dir(
        make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "job"
    ).startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_job_dir(make_fake_session({}), "job")
