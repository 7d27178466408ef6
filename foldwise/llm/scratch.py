"""Intermediate tables for a single operator call, written to shared storage and deleted when the call ends."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from foldwise.workspace import resolve_job_dir, settings

Store = Callable[[DataFrame], DataFrame]

# Shuffle files are no longer needed once a step is materialized. Joins read materialized tables on both
# sides, which lets Spark split a skewed key across many tasks.
_STEP_CONF_KEYS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)
# Most stored values are hashes, which do not benefit from Parquet dictionary encoding.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that eagerly writes a DataFrame and reads it back, so that it survives executor loss.

    Tables are written to a new directory under `spark.checkpoint.dir`, which is deleted when the context exits.
    Call `workspace.materialize` first on any result that must outlive the context.
    """
    scratch_dir = resolve_job_dir(spark, "scratch")
    table_ids = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with settings(spark, dict.fromkeys(_STEP_CONF_KEYS, True)):
            yield store
    finally:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
