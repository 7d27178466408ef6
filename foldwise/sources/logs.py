"""Write, read and validate run logs.

Logging is at-least-once, so any row may have exact duplicates.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from foldwise.functions.numbers import is_valid_duration, is_finite
from foldwise.keys import FIT_KEYS
from foldwise.sources.tables import SCHEMAS, read_table
from foldwise.workspace import find_paths, utc_now

LOG_TABLES = ("study_runs", "feature_draws", "fit_log", "fold_predictions")


@dataclass(frozen=True)
class RunLog:
    """Appends one run to the log tables of a data directory. Concurrent writers are not supported."""

    data_dir: str
    run_id: int

    @classmethod
    def begin(
        cls, spark: SparkSession, data_dir: str, started_at: datetime
    ) -> "RunLog":
        """Allocate a run ID: the start time in epoch microseconds, or the highest logged ID plus one if greater."""
        run_id = (started_at - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for name in LOG_TABLES:
            if find_paths(spark, f"{data_dir}/{name}.parquet"):
                conflicting_df = read_table(spark, data_dir, name).filter(
                    col("run_id") >= run_id
                )
                run_id = conflicting_df.agg(F.max("run_id") + 1).first()[0] or run_id
        return cls(data_dir, run_id)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a log table. They must have all its columns except `run_id` and `logged_at`."""
        log_df = rows.withColumns(
            {"run_id": lit(self.run_id), "logged_at": lit(utc_now().isoformat())}
        )
        typed_cols = [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[table])
        ]
        log_df.select(typed_cols).write.parquet(
            f"{self.data_dir}/{table}.parquet", mode="append"
        )


def prediction_rejection_reason() -> Column:
    """Return the first validation check that a logged prediction fails, or null if it is valid."""
    checks = _prediction_checks().items()
    return coalesce(
        *(when(~check.eqNullSafe(True), reason) for reason, check in checks)
    )


def filter_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Keep the logged predictions that pass validation, without deduplicating them."""
    for check in _prediction_checks().values():
        predictions_df = predictions_df.filter(check)
    return predictions_df


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log and apply `filter_valid_predictions`."""
    return filter_valid_predictions(read_table(spark, data_dir, "fold_predictions"))


def is_standard_setting() -> Column:
    """Return true for a model's first grid entry."""
    return col("param_idx") == 0


def has_valid_duration() -> Column:
    """Return true if a fit logged a valid duration; crashed fits log none. The result is never null."""
    return is_valid_duration("fit_seconds")


def timed_fits(fit_log_df: DataFrame) -> DataFrame:
    """Return the deduplicated keys and `fit_seconds` of fits with a valid duration."""
    return (
        fit_log_df.filter(has_valid_duration())
        .select(*FIT_KEYS, "fit_seconds")
        .distinct()
    )


def read_timed_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fit log and apply `timed_fits`."""
    return timed_fits(read_table(spark, data_dir, "fit_log"))


def _prediction_checks() -> dict[str, Column]:
    return {
        "bad_label": col("label").isin(0.0, 1.0),
        "bad_prediction": col("prediction").isin(0.0, 1.0),
        "bad_score": is_finite("raw_0") & is_finite("raw_1"),
    }
