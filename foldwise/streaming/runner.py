"""Start a streaming query with a checkpoint, a trigger and a disk-backed state store."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldwise.workspace import is_local

# Duplicate log rows may arrive arbitrarily late, so keys can never be evicted from the state.
# RocksDB stores them on disk, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, every: str | None
) -> StreamingQuery:
    """Start or resume the query checkpointed in `job_dir`. Existing session configs override the defaults."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # A query opens one state store per shuffle partition and never coalesces them; 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        return (
            writer.option("checkpointLocation", f"{job_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        # Safe to unset: the query has already copied the session config.
        for key in missing_keys:
            spark.conf.unset(key)
