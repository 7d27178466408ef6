import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector

from foldwise import (
    FoldPlan,
    UnusableData,
    assign_folds,
    samples_from_columns,
    samples_from_vectors,
)
from foldwise.operators.subsets import (
    sample_feature_indices,
    limit_by_row_id,
    select_features,
)
from foldwise.plans.specimens import specimen_quarantine, training_frame
from foldwise.sources.tables import read_table
from foldwise.workspace import create_small_df
from tests.support import assert_same_rows

INPUT_SCHEMA = "id int, f0 double, `f.1` int, Class string, `odd``name` string"
ROWS = [
    (1, 0.5, 1, "sick", "2"),
    (2, 0.1, 3, "healthy", "0"),
    (3, 0.2, 2, "healthy", "1"),
]


def test_builds_samples_from_feature_columns(spark):
    samples = samples_from_columns(create_small_df(spark, ROWS, INPUT_SCHEMA), "id")
    assert (samples.width, samples.classes, samples.counts) == (
        3,
        ("sick", "healthy"),
        (1, 2),
    )
    assert min(samples.rows.collect()) == (1, 0, [0.5, 1.0, 2.0])
    assert min(select_features(samples, [2, 0]).rows.collect()) == (1, 0, [2.0, 0.5])


@pytest.mark.parametrize(
    "rows",
    [
        [],
        ROWS[1:],
        [*ROWS, (4, 1.0, 1, "third", "1")],
        [*ROWS, (4, 1.0, 1, None, "1")],
        [*ROWS, (4, None, 1, "sick", "1")],
        [*ROWS, (4, float("nan"), 1, "sick", "1")],
        [*ROWS, (4, -1.0, 1, "sick", "1")],
        [*ROWS, (4, 1.0, 1, "sick", "text")],
    ],
    ids=[
        "empty",
        "one class",
        "three classes",
        "no class",
        "null",
        "NaN",
        "negative",
        "text",
    ],
)
def test_samples_from_columns_rejects_invalid_data(spark, rows):
    with pytest.raises(UnusableData):
        samples_from_columns(create_small_df(spark, rows, INPUT_SCHEMA), "id")


def make_vector_df(spark, rows):
    df = create_small_df(spark, rows, "label float, features array<double>")
    return df.withColumn("features", array_to_vector("features"))


def test_samples_from_vectors_preserves_labels_and_allows_negative_features(spark):
    samples = samples_from_vectors(
        make_vector_df(
            spark, [(float(n % 3 == 0), [-1.0, float(n)]) for n in range(30)]
        )
    )
    assert (samples.width, samples.counts) == (2, (20, 10))
    assert all(
        row.label == (row.features[1] % 3 == 0) for row in samples.rows.collect()
    )
    assert {
        row[1]
        for row in assign_folds(samples, FoldPlan())
        .groupBy("fold_no")
        .count()
        .collect()
    } == {6}


@pytest.mark.parametrize(
    "odd",
    [
        (2.0, [1.0]),
        (0.5, [1.0]),
        (None, [1.0]),
        (1.0, [1.0, 2.0]),
        (1.0, [float("nan")]),
    ],
)
def test_samples_from_vectors_rejects_invalid_data(spark, odd):
    with pytest.raises(UnusableData):
        samples_from_vectors(make_vector_df(spark, [(0.0, [1.0]), (1.0, [2.0]), odd]))


def test_every_specimen_is_written_to_training_or_quarantine(
    spark, awkward_dir, tmp_path
):
    training_frame(spark, awkward_dir, str(tmp_path))
    specimen_quarantine(spark, awkward_dir, str(tmp_path))
    training_df, quarantine_df, classes_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("training_rows", "quarantine", "classes")
    )
    columns = ["row_id", "features"]
    specimens_df = read_table(spark, awkward_dir, "specimens")
    assert_same_rows(
        training_df.select(columns).union(quarantine_df.select(columns)),
        specimens_df.select(columns),
    )
    assert dict(classes_df.select("label", "class_name").collect()) == {
        0: "sick",
        1: "healthy",
    }


def test_existing_output_is_never_overwritten(spark, tiny_dir, tmp_path):
    (tmp_path / "quarantine").mkdir()
    (tmp_path / "quarantine" / "precious.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        specimen_quarantine(spark, tiny_dir, str(tmp_path))
    assert (tmp_path / "quarantine" / "precious.txt").exists()


def test_sampled_feature_indices_are_reproducible_distinct_and_independent():
    assert sample_feature_indices(64, 10) == [28, 14, 61, 0, 32, 26, 52, 51, 33, 9]
    assert sorted(sample_feature_indices(64, 64)) == list(range(64))
    assert (
        sample_feature_indices(64, 50)[:10]
        != sample_feature_indices(64, 10)
        != sample_feature_indices(64, 10, seed=43)
    )


@pytest.mark.parametrize("limit", [1, 25, 99, 500])
def test_limit_by_row_id_keeps_smallest_ids(spark, limit, either_route):
    df = spark.range(100).selectExpr("(id * 37) % 100 * 3 - 50 AS row_id")
    selected_ids = sorted(row.row_id for row in limit_by_row_id(df, limit).collect())
    assert selected_ids == list(range(-50, 250, 3))[:limit]
    assert limit_by_row_id(df.filter("false"), limit).isEmpty()
