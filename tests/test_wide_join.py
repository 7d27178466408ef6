"""Above the broadcast threshold, the fold assignment join sorts the feature rows, so partitions must stay small."""

import pytest
from pyspark.sql.functions import spark_partition_id

from foldwise import FoldPlan, typed_samples
from foldwise.operators.folds import with_folds
from foldwise.operators.skew import BROADCAST_ROWS_CONF_KEY, TASK_ROWS_CONF_KEY
from foldwise.sources.tables import SCHEMAS
from foldwise.workspace import settings, create_small_df
from tests.support import assert_same_rows, make_binary_samples


@pytest.mark.parametrize(("n_rows", "width"), [(200, 64), (400, 64), (200, 128)])
def test_partition_size_stays_bounded_as_rows_or_features_increase(
    spark, n_rows, width
):
    samples = typed_samples(
        create_small_df(
            spark, make_binary_samples(n_rows, width), SCHEMAS["specimens"]
        ),
        width,
    )
    with settings(spark, {BROADCAST_ROWS_CONF_KEY: 0, TASK_ROWS_CONF_KEY: 40}):
        joined_df = with_folds(samples, FoldPlan()).stored().rows
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) * width <= 2 * 40 * 32
    assert_same_rows(joined_df, with_folds(samples, FoldPlan()).rows)
