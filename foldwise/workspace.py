"""Helpers for the shared directory where jobs store intermediate results and, by default, their output.

Reused DataFrames are checkpointed there rather than cached on executors. Losing an executor
then costs only its running tasks, and jobs leave no cached data in memory.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_CONF_KEY, None) or current_checkpoint_dir
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="foldwise-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def resolve_job_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint root."""
    return (
        output_dir
        or f"{get_checkpoint_root(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint and return it with its lineage truncated."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame, partition_col: str, **options) -> DataFrame:
    """Materialize the DataFrame as a partitioned Parquet table to allow column and partition pruning."""
    path = resolve_job_dir(df.sparkSession, f"by-{partition_col}")
    df.write.partitionBy(partition_col).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily set session configs, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings, timings or column names. Uses Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob on any file system that Spark can read."""
    sc = spark.sparkContext
    glob_path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = glob_path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(
        glob_path
    )
    return sorted(status.getPath().toString() for status in statuses or ())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small file on any file system. Readers never see a partial write."""
    sc = spark.sparkContext
    hadoop_fs = sc._jvm.org.apache.hadoop.fs
    hadoop_conf = sc._jsc.hadoopConfiguration()
    target_path = hadoop_fs.Path(path)
    file_context = hadoop_fs.FileContext.getFileContext(
        target_path.getFileSystem(hadoop_conf).getUri(), hadoop_conf
    )
    temp_path = hadoop_fs.Path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = temp_path.getFileSystem(hadoop_conf).create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_options = sc._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context.rename(temp_path, target_path, rename_options)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used in all tables and report names."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
