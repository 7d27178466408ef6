import pytest
from pyspark.sql import DataFrameWriter

from foldwise import CsvFormat, UnusableData, read_csv, read_samples
from foldwise.plans.spectra import feature_subset, load_csv
from foldwise.sources.datasets import read_spectra_csv
from foldwise.sources.wide_csv import CsvLines, Header, write_csv
from foldwise.workspace import settings
from tests.support import assert_same_rows, run_reference_sql, to_records, write_tables

SAMPLE_CSV = """id,f0,f.1,f2,Class
1,0.5,1.0,2.0,sick
2,0.1,3.0,0.0,healthy
3,0.2,2.0,1.0,healthy
4,0.9,0.0,4.0,sick
5,0.3,2.5,0.5,healthy
"""


def write_text_file(directory, text, filename="my data.csv"):
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


@pytest.mark.parametrize(
    "text",
    [
        SAMPLE_CSV,
        SAMPLE_CSV.replace("\n", "\r\n"),
        "﻿" + SAMPLE_CSV,
        "\n" + SAMPLE_CSV + "\n\n",
    ],
)
def test_first_class_seen_is_encoded_as_label_0(spark, tmp_path, text):
    source = read_csv(spark, write_text_file(tmp_path, text), CsvFormat(has_ids=True))
    samples = read_samples(source)
    assert source.header.feature_names == ["f0", "f.1", "f2"]
    assert (samples.classes, samples.counts) == (("sick", "healthy"), (2, 3))
    rows = sorted(samples.rows.collect())
    assert [row.label for row in rows] == [0, 1, 1, 0, 1]
    assert rows[0] == (1, 0, [0.5, 1.0, 2.0])


def test_positive_class_is_configurable(spark, tmp_path):
    source = read_csv(spark, write_text_file(tmp_path, SAMPLE_CSV))
    assert read_samples(source, "sick").classes == ("healthy", "sick")
    with pytest.raises(UnusableData):
        read_samples(source, "unheard of")


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 0, 2), (1, 2, 0)])
def test_load_csv_accepts_class_column_in_any_position(spark, tmp_path, order):
    # The malformed lines are synthetic test data.
    rows = [
        ("Outcome", '"a, mg"', "b"),
        ('"x, ""1"""', "1", '"2"'),
        ("y", " 3", "4e0"),
        ("y", '"1,5"', "2"),
        ("y", '"1', "2"),
        ("y", "1,1", "2"),
        ("y", "-1", "2"),
        ("", "1", "2"),
        ("z", "1", "2"),
    ]
    text = "\n".join(",".join(row[col_idx] for col_idx in order) for row in rows)
    statuses = sorted(
        load_csv(
            spark,
            write_text_file(tmp_path, text),
            f"{tmp_path}/out",
            CsvFormat("Outcome"),
        ).collect()
    )
    expected_errors = [
        "bad_number",
        "bad_quoting",
        "wrong_width",
        "negative",
        "no_class",
        "extra_class",
    ]
    assert [row.status for row in statuses] == ["ok", "ok", *expected_errors]
    assert statuses[0] == (1, "ok", 'x, "1"', 0, 3.0)

    def read_output_rows(table_name):
        return sorted(spark.read.parquet(f"{tmp_path}/out/{table_name}").collect())

    assert read_output_rows("samples") == [(1, 0, [1.0, 2.0]), (2, 1, [3.0, 4.0])]
    assert read_output_rows("feature_names") == [(0, "a, mg"), (1, "b")]
    assert read_output_rows("quarantine") == list(
        zip(range(3, 9), expected_errors, text.split("\n")[3:])
    )


@pytest.mark.parametrize("split_bytes", [150, 1 << 20])
def test_line_numbers_are_independent_of_split_size(
    spark, tmp_path, split_bytes, either_route
):
    for file_idx in range(3):
        lines = [f"{100 * file_idx + line_no},c" for line_no in range(1, 100)]
        write_text_file(
            tmp_path, "\n".join(["n,Class", *lines]), f"part-{file_idx}.csv"
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        actual_rows = read_csv(spark, str(tmp_path)).lines.collect()
    assert sorted(actual_rows) == [
        (line_no, f"{line_no},c") for line_no in range(300) if line_no % 100
    ]


@pytest.mark.parametrize("first, then", [(3000, 1700), (1700, 1 << 20)])
def test_no_lines_are_lost_when_split_size_changes_before_action(
    spark, tmp_path, first, then
):
    path = write_text_file(
        tmp_path,
        "\n".join(["n,Class", *(f"{line_no},c" for line_no in range(1, 2000))]),
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": first,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = read_csv(spark, path).lines
        spark.conf.set("spark.sql.files.maxPartitionBytes", then)
        assert sorted(lines_df.collect()) == [
            (line_no, f"{line_no},c") for line_no in range(1, 2000)
        ]


@pytest.mark.parametrize("has_ids", [False, True])
def test_every_line_is_loaded_or_quarantined_with_mixed_line_endings(
    spark, tmp_path, has_ids
):
    path = write_text_file(
        tmp_path, "id,a,Class\n1,1,x\n2,2,x\r\n\r\nid,a,Class\r\n5,3,y\n\n7,4,y\r\n"
    )
    statuses = load_csv(
        spark, path, f"{tmp_path}/out", CsvFormat(has_ids=has_ids)
    ).collect()
    samples = sorted(
        (row.row_id, row.class_name) for row in statuses if row.status == "ok"
    )
    assert samples == [(1, "x"), (2, "x"), (5, "y"), (7, "y")] and len(statuses) == 7
    quarantined_rows = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert sorted(row.line_text for row in quarantined_rows) == [
        "",
        "",
        "a,Class" if has_ids else "id,a,Class",
    ]


def test_line_with_unparseable_id_is_quarantined(spark, tmp_path):
    path = write_text_file(tmp_path, SAMPLE_CSV + "six,1,1,1,sick\n")
    statuses_df = load_csv(spark, path, f"{tmp_path}/out", CsvFormat(has_ids=True))
    assert statuses_df.filter("status != 'ok'").select(
        "row_id", "status"
    ).collect() == [(None, "no_id")]


@pytest.mark.parametrize(
    "text", ["", "\n", "a,b\n1,2", "Class\nx", "Class,a,Class\nx,1,x", 'a,"Class\n1,x']
)
def test_invalid_header_is_rejected(spark, tmp_path, text):
    with pytest.raises(UnusableData):
        read_csv(spark, write_text_file(tmp_path, text))


def test_csv_round_trip_preserves_header_and_lines(spark, awkward_dir, tmp_path):
    plain_source = read_spectra_csv(spark, awkward_dir)
    for name, source in {
        "plain": plain_source,
        "quoted": CsvLines(Header(('a,"b"', "Class")), plain_source.lines),
    }.items():
        reloaded = read_csv(
            spark, f"{tmp_path}/{name}", write_csv(source, f"{tmp_path}/{name}")
        )
        assert reloaded.header == source.header
        assert_same_rows(reloaded.lines, source.lines)


def test_feature_subsets_are_saved_with_all_samples_and_feature_names(
    spark, tiny_dir, tmp_path
):
    feature_subset(spark, tiny_dir, str(tmp_path))
    samples_by_id = {
        row["row_id"]: row
        for row in to_records(run_reference_sql(tiny_dir, "spectra_samples"))
    }
    col_idx_by_name = {
        name: col_idx
        for col_idx, name in enumerate(read_spectra_csv(spark, tiny_dir).header.names)
    }
    names_by_subset_size = dict(spark.read.parquet(f"{tmp_path}/draws").collect())
    assert all(
        len(set(names)) == n_features
        for n_features, names in names_by_subset_size.items()
    )
    rows = to_records(spark.read.parquet(f"{tmp_path}/training_rows"))
    assert len(rows) == 7 * len(samples_by_id)
    for row in rows:
        source_row = samples_by_id[row["row_id"]]
        assert row["label"] == source_row["label"]
        assert row["features"] == [
            source_row["features"][col_idx_by_name[name]]
            for name in names_by_subset_size[row["n_features"]]
        ]


def test_subset_size_exceeding_feature_count_is_rejected(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, spectra_columns=[(0, "a"), (1, "Class")], spectra_lines=[(1, "1,x")]
    )
    with pytest.raises(UnusableData, match="cannot draw 10 features"):
        feature_subset(spark, input_dir)


def test_parsed_features_are_written_without_sorting(spark, tmp_path, monkeypatch):
    original_partition_by = DataFrameWriter.partitionBy
    partition_cols = []

    def partition_by_spy(writer, *columns):
        partition_cols.extend(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    # The last line is intentionally malformed.
    samples = read_samples(
        read_csv(
            spark,
            write_text_file(tmp_path, SAMPLE_CSV + "6,x,1,1,sick\n"),
            CsvFormat(has_ids=True),
        )
    )
    assert sorted(row.row_id for row in samples.rows.collect()) == [1, 2, 3, 4, 5]
    # A partitioned write would make each task sort all of its rows first.
    assert partition_cols == []
