"""Jobs that publish the results of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.keys import CANDIDATE_KEYS, FIT_KEYS, PREDICTION_KEYS, STEP_KEYS
from foldwise.operators.evaluation import evaluate
from foldwise.operators.incremental import summarise_loads, build_weekly_loads
from foldwise.operators.summaries import build_study_report
from foldwise.sources.logs import read_predictions, read_timed_fits
from foldwise.sources.reports import stamped_path, write_report
from foldwise.sources.tables import FIT_FIELDS, read_table
from foldwise.sources.versioned import N_BUCKETS, KeyedTable
from foldwise.workspace import resolve_job_dir, materialize, utc_now

_LEDGER_SCHEMA = f"{FIT_FIELDS}, week date, n_rows long, n_correct long"
_RESULTS_SCHEMA = (
    "run_id long, n_features int, model_name string, param_idx int, n_rows long, n_fits long, "
    "accuracy double, first_week date, last_week date, n_loads int"
)


class WeeklyResults:
    """Mean accuracy per run, feature count, model and grid entry, updated incrementally as late data arrives.

    Each load's counts are stored in a ledger table, hash-partitioned by run into `n_buckets` buckets.
    Results affected by a load are recomputed from the matching buckets only.
    """

    def __init__(self, spark: SparkSession, base_dir: str, n_buckets: int = N_BUCKETS):
        self._ledger = KeyedTable(
            spark,
            f"{base_dir}/ledger",
            _LEDGER_SCHEMA,
            [*FIT_KEYS, "week"],
            n_buckets=n_buckets,
        )
        self._results = KeyedTable(
            spark, f"{base_dir}/results", _RESULTS_SCHEMA, CANDIDATE_KEYS
        )

    def apply(self, load_df: DataFrame) -> None:
        """Upsert the rows of a load from `build_weekly_loads` that differ from the ledger's rows for that week.

        Weeks can therefore arrive in any order and be replayed with the same or additional rows. Results
        are committed only by the final write, so an interrupted load has no visible effect.
        """
        version = self._results.next_version()
        existing_df = self._ledger.read_matching(
            load_df.select("run_id", "week"), before=version
        )
        changed_df = materialize(load_df.join(existing_df, load_df.columns, "anti"))
        if not changed_df.isEmpty():
            self._ledger.upsert(changed_df, version)
            self._results.upsert(
                summarise_loads(
                    self._ledger.read_matching(changed_df.select(*CANDIDATE_KEYS))
                ),
                version,
            )

    def read(self) -> DataFrame:
        """Return the results as of the last committed load."""
        return self._results.read()


def comparison_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the report of every logged run from the raw logs, as one CSV named `result_<start time>`.

    Returns the rows read back from the CSV: one per run, feature count and model that has valid predictions.
    """
    path = stamped_path(
        resolve_job_dir(spark, "comparison_report", output_dir), utc_now()
    )
    metrics_df = evaluate(read_predictions(spark, data_dir), FIT_KEYS, PREDICTION_KEYS)
    fits_df = read_timed_fits(spark, data_dir)
    draws_df = read_table(spark, data_dir, "feature_draws").dropDuplicates(
        list(STEP_KEYS)
    )
    return write_report(
        build_study_report(metrics_df, fits_df, draws_df, STEP_KEYS), path
    )


def report_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert accuracies from the prediction log into a results table, one calendar week at a time.

    Returns one row per run, feature count, model and grid entry, with the weeks that contributed to it.
    Delivery is at-least-once, so the last load is replayed, which is a no-op. A later run with the same
    `output_dir` merges newly arrived rows for any week.
    """
    results = WeeklyResults(spark, resolve_job_dir(spark, "report_upsert", output_dir))
    loads = list(build_weekly_loads(read_predictions(spark, data_dir)).values())
    for load_df in loads + loads[-1:]:
        results.apply(load_df)
    return results.read()
