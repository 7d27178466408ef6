"""Exact ranks and running totals over groups of any size.

A window function processes each group in a single task, so large groups are split into buckets that
preserve the sort order. Each bucket is summed independently, and a second, small window over the
bucket subtotals computes each bucket's starting offset.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from foldwise.workspace import materialize

_SLICE_COLUMN = "slice_no"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys`, with a sort `order` within each group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    sliced: bool

    @classmethod
    def whole(cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]):
        """Create groups without bucketing. Each group must fit in a single task."""
        return cls(df, keys, order, sliced=False)

    @classmethod
    def sliced_by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        bucket_expr: Column,
    ):
        """Bucket groups of any size by an evenly distributed expression that is non-decreasing in the sort order."""
        return cls(df.withColumn(_SLICE_COLUMN, bucket_expr), keys, order, sliced=True)

    @classmethod
    def sliced_by_range(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        """Bucket groups of any size and distribution using Spark's range partitioner."""
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        # Range boundaries vary between evaluations, so materialize to give all consumers the same ones.
        return cls(materialize(partitioned_df), keys, order, sliced=True)

    def with_running_totals(self, **measures: Column) -> "OrderedGroups":
        """Add `<name>_upto`, the running total including the current row and its ties, and the group's `<name>_total`."""
        row_window = Window.partitionBy(*self._task_keys).orderBy(*self.order)
        running_totals = {
            f"{name}_upto": F.sum(value).over(_upto(row_window))
            for name, value in measures.items()
        }
        if not self.sliced:
            totals = {
                f"{name}_total": F.sum(value).over(_with_unbounded_frame(row_window))
                for name, value in measures.items()
            }
            return replace(self, rows=self.rows.withColumns(running_totals | totals))

        bucket_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        subtotals_df = self.rows.groupBy(*self._task_keys).agg(
            *(F.sum(value).alias(name) for name, value in measures.items())
        )
        offsets_df = subtotals_df.select(
            *self._task_keys,
            *(
                (F.sum(name).over(_upto(bucket_window)) - col(name)).alias(
                    f"{name}_offset"
                )
                for name in measures
            ),
            *(
                F.sum(name)
                .over(_with_unbounded_frame(bucket_window))
                .alias(f"{name}_total")
                for name in measures
            ),
        )
        adjusted_totals = {
            f"{name}_upto": col(f"{name}_upto") + col(f"{name}_offset")
            for name in measures
        }
        df = (
            self.rows.withColumns(running_totals)
            .join(offsets_df, self._task_keys, "left")
            .withColumns(adjusted_totals)
        )
        return replace(self, rows=df.drop(*(f"{name}_offset" for name in measures)))

    def with_maximum(self, name: str, value: Column) -> "OrderedGroups":
        """Add a column with the maximum of `value` in each group."""
        group_window = Window.partitionBy(*self.keys)
        if not self.sliced:
            return replace(
                self, rows=self.rows.withColumn(name, F.max(value).over(group_window))
            )
        bucket_max_df = self.rows.groupBy(*self._task_keys).agg(
            F.max(value).alias(name)
        )
        group_max_df = bucket_max_df.withColumn(name, F.max(name).over(group_window))
        return replace(self, rows=self.rows.join(group_max_df, self._task_keys, "left"))

    def ranked(self, name: str) -> DataFrame:
        """Return the rows with a 1-based row number within each group. The sort order must have no ties."""
        df = self.with_running_totals(**{name: lit(1)}).rows
        return df.withColumnRenamed(f"{name}_upto", name).drop(
            f"{name}_total", _SLICE_COLUMN
        )

    @property
    def _task_keys(self) -> list[str]:
        return [*self.keys, _SLICE_COLUMN] if self.sliced else list(self.keys)


def _upto(window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
