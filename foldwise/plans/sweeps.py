"""Jobs that evaluate naive Bayes on feature subsets and label permutations of the wide dataset."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import StructType

from foldwise.defaults import FEATURE_COUNTS, METRICS, N_REPEATS, SEED
from foldwise.functions.numbers import round_for_comparison
from foldwise.functions.text import feature_list_text
from foldwise.operators.bayes_studies import (
    BayesValidation,
    eliminate_features,
    compute_subset_accuracy,
)
from foldwise.operators.folds import FoldPlan
from foldwise.operators.permutations import compute_permuted_label_accuracy
from foldwise.operators.subsets import validate_feature_counts, sample_feature_indices
from foldwise.operators.summaries import mean_over_folds
from foldwise.sources.datasets import read_spectra_csv
from foldwise.sources.reports import CsvReport, save_settings
from foldwise.sources.wide_csv import CsvLines, read_samples
from foldwise.workspace import resolve_job_dir, create_small_df

SEARCH_DRAWS = 20
SEARCH_FEATURES = 100

_SAVED_SWEEP_SCHEMA = (
    "n_features int, repeat_no int, attempt int, n_samples long, "
    + ", ".join(f"{name} double" for name in METRICS)
)

ProgressCallback = Callable[[int, int], None]


class SweepStopped(Exception):
    """Raised by a progress callback to stop the sweep early."""


def feature_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive Bayes metrics per feature count and repeat, as a low-cost preview of the study.

    Uses the same feature subsets and folds as the full study. Each metric is a mean over five folds.
    """
    source = read_spectra_csv(spark, data_dir)
    validate_feature_counts(source.header.width, FEATURE_COUNTS)
    validation = BayesValidation.prepare(
        read_samples(source), FoldPlan(n_repeats=N_REPEATS)
    )
    return _run_sweep(validation, FEATURE_COUNTS)


def resume_sweep(
    source: CsvLines,
    results_dir: str,
    feature_counts: Sequence[int] = FEATURE_COUNTS,
    plan: FoldPlan = FoldPlan(n_repeats=N_REPEATS),
    on_progress: ProgressCallback | None = None,
) -> DataFrame:
    """Run the sweep for the feature counts missing from `<results_dir>/sweep`, and return the saved report.

    Each feature count is committed atomically with all its repeats, so an interruption never leaves a
    partial count. Rows record the `attempt` that wrote them. `on_progress(n_features, repeat_no)` is
    called after each repeat's models are fitted. A saved sweep with a different plan or header is
    rejected.
    """
    validate_feature_counts(source.header.width, feature_counts)
    report = CsvReport(
        source.lines.sparkSession,
        f"{results_dir}/sweep",
        StructType.fromDDL(_SAVED_SWEEP_SCHEMA),
    )
    attempt_by_count = dict(report.sections("n_features", "attempt"))
    save_settings(
        report.spark, report.path, asdict(plan) | {"header": source.header.digest()}
    )
    pending_counts = [
        n_features
        for n_features in feature_counts
        if n_features not in attempt_by_count
    ]
    if pending_counts:
        attempt = lit(max(attempt_by_count.values(), default=0) + 1)
        validation = BayesValidation.prepare(read_samples(source), plan)
        for n_features in pending_counts:
            report.add_section(
                _run_sweep(validation, [n_features], on_progress).withColumn(
                    "attempt", attempt
                )
            )
    return report.read()


def sweep_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart of `resume_sweep`, whose saved report must match that of an uninterrupted sweep.

    The first attempt is interrupted halfway through the 500-feature step, the second completes the
    sweep, and the third is a no-op.
    """
    job_dir = resolve_job_dir(spark, "sweep_restart", output_dir)
    source = read_spectra_csv(spark, data_dir)

    def interrupt_sweep(n_features: int, repeat_no: int) -> None:
        if (n_features, repeat_no) == (500, 0):
            raise SweepStopped

    with suppress(SweepStopped):
        resume_sweep(source, job_dir, on_progress=interrupt_sweep)
    resume_sweep(source, job_dir)
    return resume_sweep(source, job_dir)


def random_subset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 20 random subsets of 100 features by naive Bayes accuracy, to measure sensitivity to the seed.

    All subsets use the same folds. `place` 1 is the best, and ties go to the smaller seed.
    """
    source = read_spectra_csv(spark, data_dir)
    seeds = range(SEED, SEED + SEARCH_DRAWS)
    subsets = {
        seed: sample_feature_indices(source.header.width, SEARCH_FEATURES, seed)
        for seed in seeds
    }
    subset_names_df = create_small_df(
        spark,
        [
            (seed, len(indices), source.header.names_at(indices))
            for seed, indices in subsets.items()
        ],
        "draw_seed int, n_features int, names array<string>",
    )
    accuracy_df = compute_subset_accuracy(read_samples(source), subsets).join(
        subset_names_df, "draw_seed"
    )
    rank_window = Window.partitionBy("n_features").orderBy(
        round_for_comparison("accuracy").desc(), "draw_seed"
    )
    features = feature_list_text(col("n_features"), col("names")).alias("features")
    return accuracy_df.select(
        "draw_seed", features, "accuracy", row_number().over(rank_window).alias("place")
    )


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the top-ranked features at each smaller feature count, for comparison with random subsets.

    Returns one row per fold and feature count, with the selected `column_nos` and their held-out accuracy.
    """
    source = read_spectra_csv(spark, data_dir)
    validate_feature_counts(source.header.width, FEATURE_COUNTS)
    return eliminate_features(read_samples(source), FEATURE_COUNTS)


def label_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the accuracy on all features is better than chance, using 99 label permutations.

    Returns one row per `shuffle_no`. Row 0 uses the true labels and holds the `p_value`.
    """
    return compute_permuted_label_accuracy(
        read_samples(read_spectra_csv(spark, data_dir))
    )


def _run_sweep(
    validation: BayesValidation,
    feature_counts: Sequence[int],
    on_progress: ProgressCallback | None = None,
) -> DataFrame:
    """Compute fold-averaged metrics per feature count and repeat in a single scoring pass."""
    fits = []
    for n_features in feature_counts:
        indices = sample_feature_indices(
            validation.folded.width, n_features, validation.plan.seed
        )
        for repeat_no in range(validation.plan.n_repeats):
            fits += validation.fits(
                repeat_no, positions=indices, n_features=n_features, repeat_no=repeat_no
            )
            if on_progress:
                on_progress(n_features, repeat_no)
    return mean_over_folds(validation.fold_metrics(fits), ["n_features", "repeat_no"])
