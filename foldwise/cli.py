"""Command-line interface: `foldwise study` for a CSV file, `foldwise job` for a directory of tables."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise import defaults, plans, streaming
from foldwise.errors import UnusableData
from foldwise.functions.metrics import SCORE_TYPES
from foldwise.operators.folds import FOLD_METHODS
from foldwise.plans.study import run_study
from foldwise.sources.tables import write_table
from foldwise.sources.wide_csv import CsvFormat


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function of `(spark, data_dir)` in `plans` or `streaming`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all Spark settings come from `spark-submit` or its defaults."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except UnusableData as error:
        raise SystemExit(f"foldwise: {error}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Compare binary classifiers on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    study = subparsers.add_parser(
        "study", help="sweep four classifiers over feature counts of a CSV"
    )
    study.add_argument("csv", help="a CSV file with a header, or a folder of parts")
    study.add_argument("results_dir", help="where the report is saved")
    study.add_argument(
        "--feature-counts",
        type=int,
        nargs="+",
        default=defaults.FEATURE_COUNTS,
        metavar="N",
    )
    study.add_argument("--folds", type=int, default=defaults.N_FOLDS)
    study.add_argument("--repeats", type=int, default=defaults.N_REPEATS)
    study.add_argument(
        "--row-limit", type=int, help="use only the first lines, for a trial"
    )
    study.add_argument(
        "--target", default=defaults.TARGET_COLUMN, help="the name of the class column"
    )
    study.add_argument(
        "--positive-class",
        help="the class to code as 1; by default the second one seen",
    )
    study.add_argument(
        "--has-ids", action="store_true", help="the first column holds integer row ids"
    )
    study.add_argument("--seed", type=int, default=defaults.SEED)
    study.add_argument("--fold-method", choices=FOLD_METHODS, default="stratified")
    study.add_argument(
        "--score", choices=SCORE_TYPES, default="raw", help="what the AUC ranks by"
    )
    study.add_argument(
        "--parallelism",
        type=int,
        default=1,
        help="timed fits at a time; more disturb the times",
    )
    study.add_argument(
        "--resume", metavar="REPORT", help="the name of a stopped study's report"
    )
    study.add_argument(
        "--log-dir", help="a data folder whose log tables receive this run"
    )
    study.set_defaults(command=_study)

    job = subparsers.add_parser("job", help="run one job on a folder of tables")
    job.add_argument(
        "name", choices=sorted(find_jobs()), metavar="name", help="see `foldwise jobs`"
    )
    job.add_argument("data_dir")
    job.add_argument(
        "--output-dir",
        help="where a job that writes tables or keeps a stream puts them",
    )
    job.add_argument(
        "--save",
        metavar="PATH",
        help="also save the returned rows as a new Parquet table",
    )
    job.set_defaults(command=_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _study(arguments: argparse.Namespace) -> None:
    study = run_study(
        _get_spark_session(),
        arguments.csv,
        arguments.results_dir,
        arguments.feature_counts,
        arguments.folds,
        arguments.repeats,
        arguments.row_limit,
        layout=CsvFormat(arguments.target, has_ids=arguments.has_ids),
        positive_class=arguments.positive_class,
        seed=arguments.seed,
        fold_method=arguments.fold_method,
        resume=arguments.resume,
        log_dir=arguments.log_dir,
        score=arguments.score,
        parallelism=arguments.parallelism,
    )
    summary = study.report.select("n_features", "model_name", "t5", "auc", "accuracy")
    summary.orderBy("n_features", "model_name").show(summary.count(), truncate=False)
    print(study.report_path)


def _job(arguments: argparse.Namespace) -> None:
    job = find_jobs()[arguments.name]
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if options and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"foldwise: {arguments.name} writes nothing itself; use --save to keep its result"
        )
    result = job(_get_spark_session(), arguments.data_dir, **options)
    (write_table(result, arguments.save) if arguments.save else result).show(
        truncate=40
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("foldwise")
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
