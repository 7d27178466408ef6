"""Test helpers for building tables, comparing results and computing brute-force reference values."""

import hashlib
import math
import uuid
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldwise.definitions import build_sql_query
from foldwise.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(dtype) for name, dtype in _ARROW_TYPES.items()
}


def append_parquet_file(data_dir, table_name, rows):
    """Append rows (tuples or an Arrow table) to a table in `data_dir` as a single Parquet file."""
    if not isinstance(rows, pa.Table):
        fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores underscore-prefixed files, so a running stream never reads a partially written file.
    pq.write_table(rows, table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **tables):
    """Write each table to `data_dir` as three Parquet files and return the directory path."""
    for table_name, rows in tables.items():
        for part in range(3):
            append_parquet_file(data_dir, table_name, rows[part::3])
    return str(data_dir)


def run_reference_sql(data_dir, query_name):
    """Run the named SQL definition in DuckDB against `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(build_sql_query(query_name)).to_arrow_table()


def to_records(rows):
    """Convert a DataFrame or Arrow table to a list of dicts. Lists are returned unchanged."""
    if isinstance(rows, list):
        return rows
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _values_match(found, wanted):
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(found) is type(wanted) and found == wanted


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_job_ids(spark, func):
    """Call `func()` and return its result with the IDs of the Spark jobs it triggered."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted by a test")
    try:
        return func(), sc.statusTracker().getJobIdsForGroup(group_id)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def reference_stratified_folds(row_ids, labels, repeat_no=0, n_folds=5, seed=42):
    """Return each sample's stratified fold, assigned round-robin per class in hash order."""
    digests = [
        hashlib.md5(f"{seed}:{repeat_no}:{row_id}".encode()).hexdigest()
        for row_id in row_ids
    ]
    folds = np.zeros(len(labels), int)
    class_counts = [0, 0]
    for index in np.argsort(digests):
        folds[index] = class_counts[labels[index]] % n_folds
        class_counts[labels[index]] += 1
    return folds


def reference_bayes_scores(x, y, folds, smoothing=1.0):
    """Return each sample's raw out-of-fold naive Bayes scores for both classes."""
    raw_scores = np.zeros((len(y), 2))
    for fold in set(folds):
        for label in (0, 1):
            x_class = x[(folds != fold) & (y == label)]
            prior = (len(x_class) + smoothing) / ((folds != fold).sum() + 2 * smoothing)
            weights = (x_class.sum(axis=0) + smoothing) / (
                x_class.sum() + x.shape[1] * smoothing
            )
            raw_scores[folds == fold, label] = math.log(prior) + x[
                folds == fold
            ] @ np.log(weights)
    return raw_scores


def reference_fold_metrics(y, raw_scores):
    """Compute classification metrics for one fold, using pairwise comparisons for AUC."""
    predicted = (raw_scores[:, 1] > raw_scores[:, 0]).astype(int)
    score = raw_scores[:, 1].round(6)
    pair_signs = np.sign(score[y == 1][:, None] - score[y == 0])
    result = {
        "auc": (pair_signs.mean() + 1) / 2,
        "specificity": predicted[y == 1].mean(),
    }
    result |= {
        "weighted_precision": 0.0,
        "weighted_recall": 0.0,
        "accuracy": (predicted == y).mean(),
        "f1": 0.0,
    }
    for label in (0, 1):
        n_actual = (y == label).sum()
        n_predicted = (predicted == label).sum()
        true_positives = ((y == label) & (predicted == label)).sum()
        result["weighted_precision"] += (
            n_actual / len(y) * true_positives / max(n_predicted, 1)
        )
        result["weighted_recall"] += true_positives / len(y)
        result["f1"] += (
            n_actual / len(y) * 2 * true_positives / (n_actual + n_predicted)
        )
    return result


def mean_metrics(y, raw_scores, folds):
    """Return the unweighted mean of each metric across folds."""
    fold_metrics = [
        reference_fold_metrics(y[folds == fold], raw_scores[folds == fold])
        for fold in set(folds)
    ]
    return {
        name: float(np.mean([metrics[name] for metrics in fold_metrics]))
        for name in fold_metrics[0]
    }


def to_sample_arrays(rows):
    """Return the `row_id`, `features` and `label` columns as NumPy arrays, sorted by `row_id`."""
    rows = sorted(to_records(rows), key=lambda row: row["row_id"])
    ids, features, labels = (
        np.array([row[name] for row in rows])
        for name in ("row_id", "features", "label")
    )
    return ids, features, labels.astype(int)


def make_binary_samples(n_rows, n_features, seed=0):
    """Generate `(row_id, class_name, features)` rows with noisy features that distinguish `sick` from `healthy`."""
    rng = np.random.default_rng(seed)
    rows = []
    for index in range(n_rows):
        is_sick = index % 3 == 0
        means = np.where(np.arange(n_features) % 2 == is_sick, 4.0, 2.0)
        features = rng.gamma(4, means / 4).round(2).tolist()
        rows.append((7 * index + 3, "sick" if is_sick else "healthy", features))
    return rows
