import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise import FoldPlan, UnusableData, assign_folds, typed_samples, workspace
from foldwise.operators.folds import (
    split_train_validation,
    with_folds,
    with_nested_folds,
)
from foldwise.operators.skew import GROUP_ROWS_CONF_KEY
from foldwise.plans.specimens import random_folds, train_validation_split
from foldwise.sources.tables import SCHEMAS
from foldwise.workspace import create_small_df
from tests import support


def make_samples(spark, row_ids, n_first, partitions=1):
    rows = [
        (row_id, "a" if index < n_first else "b", [1.0])
        for index, row_id in enumerate(sorted(row_ids))
    ]
    return typed_samples(
        create_small_df(spark, rows, SCHEMAS["specimens"]).repartition(partitions), 1
    )


@settings(max_examples=12, deadline=None, database=None)
@given(
    row_ids=st.sets(st.integers(-(2**63), 2**63 - 1), min_size=14, max_size=200),
    plan=st.builds(FoldPlan, st.integers(2, 7), st.integers(1, 3), st.integers(0, 99)),
    partitions=st.integers(1, 5),
    group_rows=st.sampled_from([1, 10, 1000]),
)
def test_stratified_folds_match_reference_for_any_partitioning(
    spark, row_ids, plan, partitions, group_rows
):
    with workspace.settings(spark, {GROUP_ROWS_CONF_KEY: group_rows}):
        rows = sorted(
            with_folds(make_samples(spark, row_ids, 7, partitions), plan).rows.collect()
        )
    labels = [row.label for row in rows]
    for repeat_no in range(plan.n_repeats):
        expected = support.reference_stratified_folds(
            sorted(row_ids), labels, repeat_no, plan.n_folds, plan.seed
        )
        assert [row.folds[repeat_no] for row in rows] == expected.tolist()


def test_random_folds_are_balanced_and_independent_across_repeats(spark, data_dir):
    rows = random_folds(spark, data_dir).collect()
    stratum_sizes = Counter((row.repeat_no, row.label) for row in rows)
    for (*stratum, _), size in Counter(
        (row.repeat_no, row.label, row.fold_no) for row in rows
    ).items():
        assert abs(size - stratum_sizes[tuple(stratum)] / 5) <= 2 * math.sqrt(
            stratum_sizes[tuple(stratum)]
        )
    n_samples = len(rows) / 2
    n_same_fold = len(rows) - len({(row.row_id, row.fold_no) for row in rows})
    assert abs(n_same_fold - n_samples / 5) <= 2 * math.sqrt(n_samples)


def test_random_fold_assignment_avoids_shuffle(spark):
    samples = make_samples(spark, range(300), 100)
    plan = FoldPlan(n_repeats=2, method="random")
    folds_df = with_folds(samples, plan).rows
    assert "hashpartitioning" not in support.get_physical_plan(folds_df)
    exploded_df = folds_df.selectExpr(
        "posexplode(folds) AS (repeat_no, fold_no)", "row_id", "label"
    )
    support.assert_same_rows(
        assign_folds(samples, plan).select(exploded_df.columns), exploded_df
    )


@pytest.mark.parametrize(
    "arguments", [{"n_folds": 1}, {"n_repeats": 0}, {"method": "by feel"}]
)
def test_rejects_invalid_fold_plan(arguments):
    with pytest.raises(ValueError):
        FoldPlan(**arguments)


@pytest.mark.parametrize("method", ["stratified", "random"])
@pytest.mark.parametrize("n_first", [4, 30])
def test_every_fold_requires_both_labels(spark, n_first, method):
    with pytest.raises(UnusableData):
        with_folds(make_samples(spark, range(30), n_first), FoldPlan(method=method))


def test_nested_folds_require_seven_samples_per_label(spark):
    with pytest.raises(UnusableData):
        with_nested_folds(make_samples(spark, range(30), 6), FoldPlan())
    rows = with_nested_folds(
        make_samples(spark, range(30), 7), FoldPlan()
    ).rows.collect()
    for split in range(6):
        assert (
            len(
                {(row.folds[split], row.label) for row in rows if row.folds[split] >= 0}
            )
            == 10
        )


def test_rejects_duplicate_row_id_to_prevent_fold_leakage(spark):
    with pytest.raises(Exception, match="row_id 3 is not unique"):
        with_folds(make_samples(spark, [*range(20), 3], 10), FoldPlan()).rows.collect()


def test_reading_exported_split_uses_partition_pruning(spark, tiny_dir, tmp_path):
    split_sizes = (
        train_validation_split(spark, tiny_dir, str(tmp_path))
        .filter("fold_no = 2")
        .collect()
    )
    train_df, validation_df = split_train_validation(
        spark.read.parquet(f"{tmp_path}/folds"), 2
    )
    for name, split_df in {"train": train_df, "validation": validation_df}.items():
        assert split_df.count() == sum(
            row.n_rows for row in split_sizes if row.split_name == name
        )
        assert "PartitionFilters: [isnotnull(fold_no" in support.get_physical_plan(
            split_df
        )
    assert train_df.join(validation_df, "row_id").isEmpty()
