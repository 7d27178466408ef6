"""Check that the skew-handling operators return exact results and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from foldwise.operators.ranking import OrderedGroups
from foldwise.operators.skew import HotKeys
from foldwise.plans.log_audits import hard_samples
from foldwise.plans.log_comparisons import paired_model_test
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a 9,000-row DataFrame in which a third of the rows have key 0."""
    return spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key", "hash(id) % 700 AS score"
    )


def test_detects_only_skewed_key_as_hot(skewed, as_if_large):
    regular_df, hot_df = HotKeys.measure(skewed, ["key"]).split(skewed)
    assert regular_df.filter("key = 0").isEmpty()
    assert hot_df.count() < 3200 and regular_df.count() + hot_df.count() == 9000
    assert HotKeys.measure(regular_df, ["key"]).split(regular_df)[1] is None


def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, skewed, as_if_large
):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = HotKeys.measure(skewed, ["key"]).join(skewed, lookup_df, ["id"])
    assert_same_rows(joined_df, skewed.join(lookup_df, "key"))
    assert (
        max(row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect())
        < 2400
    )


def test_sliced_group_totals_match_unsliced_totals(skewed, as_if_large):
    def compute_totals(groups):
        aggregated = groups.with_running_totals(
            ids=col("id"), ones=lit(1)
        ).with_maximum("top", col("id"))
        return aggregated.rows.select(
            "id", "ids_upto", "ids_total", "ones_upto", "ones_total", "top"
        )

    order_by = [desc("score")]
    expected = compute_totals(OrderedGroups.whole(skewed, ["key"], order_by))
    range_sliced = OrderedGroups.sliced_by_range(skewed, ["key"], order_by)
    assert_same_rows(compute_totals(range_sliced), expected)
    assert_same_rows(
        compute_totals(
            OrderedGroups.sliced_by(
                skewed, ["key"], order_by, expr("floor(-score / 50)")
            )
        ),
        expected,
    )
    assert (
        range_sliced.rows.groupBy("key", "slice_no")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1600
    )


def test_hard_samples_applies_top_ten_limit_before_shuffle(spark, tiny_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        hard_samples(spark, tiny_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    paired_model_test(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(param_idx,0)" in plan and "In(label, [0.0,1.0])" in plan
    assert "logged_at" not in plan
