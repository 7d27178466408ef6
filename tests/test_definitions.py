"""Check jobs that can be expressed in SQL against their reference queries."""

import pytest

from foldwise.plans import (
    log_metrics,
    log_reports,
    specimens,
)
from foldwise.sources.tables import SCHEMAS
from foldwise.streaming import monitoring
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    write_tables,
)


def assert_matches_reference(job, spark, input_dir):
    expected = run_reference_sql(input_dir, job.__name__)
    assert expected.num_rows > 0
    result_df = job(spark, input_dir)
    assert_same_rows(result_df, expected)
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "job",
    [
        specimens.training_frame,
        log_metrics.roc_curve,
        log_reports.comparison_report,
        log_reports.report_upsert,
        monitoring.stream_model_metrics,
    ],
)
def test_empty_input_returns_empty_result(job, spark, tmp_path):
    assert job(spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))).isEmpty()
