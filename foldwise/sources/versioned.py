"""Versioned Parquet tables with atomic commits.

Each write goes to its own directory and is committed only once Spark writes the `_SUCCESS` marker.
Nothing is renamed, overwritten or deleted, so interrupted writes are invisible, concurrent readers
are unaffected, and object stores are as safe as HDFS. Rewriting a version, as a replayed batch does,
is idempotent because readers use only its last committed attempt. Concurrent writers are not supported.

Version directories are nested by version number prefix, so finding the latest version takes only
a few small directory listings regardless of the length of the table's history.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, pmod, row_number, xxhash64

from foldwise.operators.skew import add_join_hint
from foldwise.workspace import find_paths, materialize, create_small_df

N_BUCKETS = 32

_VERSION_DIGITS = 12
_VERSION_PREFIX_LENGTHS = (6, 8, 10)
_COMPACTED_PATH_PATTERN = re.compile(r".*\.level(?P<level>\d+)_since(?P<since>\d+)")


class AppendTable:
    """An append-only table whose contents are the union of all committed versions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self) -> dict[int, str]:
        """Return a mapping of committed versions to their directories, oldest first."""
        return dict(sorted(self.newest_first()))

    def newest_first(
        self, before: int | None = None, list_paths: Callable | None = None
    ) -> Iterator[tuple[int, str]]:
        """Yield committed (version, path) pairs, newest first, listing directories lazily."""
        list_paths = list_paths or partial(find_paths, self.spark)

        def walk_versions(parent_dir: str) -> Iterator[tuple[int, str]]:
            last_version = None
            for entry in reversed(list_paths(f"{parent_dir}/v*")):
                digits = entry.rpartition("/v")[2][:_VERSION_DIGITS]
                min_version = int(digits.ljust(_VERSION_DIGITS, "0"))
                if before is not None and min_version >= before:
                    continue
                if len(digits) < _VERSION_DIGITS:
                    yield from walk_versions(entry)
                elif min_version != last_version and list_paths(f"{entry}/_SUCCESS"):
                    last_version = min_version
                    yield last_version, entry

        return walk_versions(self.path)

    def append(
        self,
        rows: DataFrame,
        version: int,
        kind: str = "rows",
        partition_by: Sequence[str] = (),
        **options,
    ):
        """Commit the rows as one version. `options` are passed to the Parquet writer."""
        padded_version = f"{version:0{_VERSION_DIGITS}d}"
        stem = "/v".join(
            [
                self.path,
                *(padded_version[:length] for length in _VERSION_PREFIX_LENGTHS),
                padded_version,
            ]
        )
        attempt = len(find_paths(self.spark, f"{stem}-*"))
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**options).partitionBy(*partition_by).parquet(
            f"{stem}-{attempt:06d}.{kind}"
        )

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the given directories, defaulting to all committed versions."""
        paths = list(self.versions().values()) if paths is None else paths
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_latest(self) -> DataFrame:
        """Read only the latest version, for tables where each version is a full snapshot."""
        return self.read([path for _, path in islice(self.newest_first(), 1)])


class _Segment(NamedTuple):
    """A directory at compaction level `level`, covering the versions from `since` through its own."""

    folder: str
    level: int
    since: int


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    Upserts write only changed rows, and reads deduplicate to the latest row per key. Once
    `merge_every` segments accumulate at one level, the next upsert compacts them into one segment at
    the next level. Read and write amplification are therefore logarithmic in the number of versions.

    With `n_buckets`, each segment is hash-partitioned on the first key column, and `read_matching`
    prunes the buckets it does not need. The bucket count must stay fixed for the table's lifetime.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_every: int = 8,
        n_buckets: int = 0,
    ):
        self._log = AppendTable(spark, path, f"{schema}, table_version long")
        self._keys = list(keys)
        self._merge_every = merge_every
        self._n_buckets = n_buckets
        # Include the bucket count in partition paths so a reader with a different count cannot prune incorrectly.
        self._bucket_column = f"bucket_of_{n_buckets}"

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return list(self._log.versions())

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return next(self._log.newest_first(), (-1,))[0] + 1

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Insert or replace rows by key, either as a new latest version or as a rewrite of the latest one."""
        df = updates_df.withColumn("table_version", lit(version).cast("long"))
        segments, level = self._live_parts(before=version), 0
        while sum(segment.level == level for segment in segments) >= self._merge_every:
            level += 1
        to_compact = [segment for segment in segments if segment.level < level]
        if to_compact:
            df = self._newest(
                self._log.read([segment.folder for segment in to_compact]).unionByName(
                    df
                )
            )
        kind = f"level{level}_since{to_compact[-1].since if to_compact else version}"
        if self._n_buckets:
            bucketed_df = df.withColumn(self._bucket_column, self._bucket()).hint(
                "rebalance", self._bucket_column
            )
            self._log.append(bucketed_df, version, kind, [self._bucket_column])
        else:
            self._log.append(df, version, kind)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`."""
        segments = self._live_parts(before)
        return self._current(
            self._log.read([segment.folder for segment in segments]), segments
        )

    def read_matching(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but semi-joined to `keys`, which holds a subset of the key columns including the first."""
        segments = self._live_parts(before)
        if not segments:
            return self.read(before)
        keys, paths = materialize(keys.distinct()), [
            segment.folder for segment in segments
        ]
        key_counts = dict(keys.groupBy(self._bucket()).count().collect())
        if len(key_counts) < self._n_buckets:
            pruned_dirs = tuple(
                f"/{self._bucket_column}={n}"
                for n in range(self._n_buckets)
                if n not in key_counts
            )
            child_paths = (
                path
                for parent in paths
                for path in find_paths(self._log.spark, f"{parent}/[a-z]*")
            )
            paths = [path for path in child_paths if not path.endswith(pruned_dirs)]
        df = self._log.read(paths)
        matched_df = df.join(
            add_join_hint(keys, sum(key_counts.values())), keys.columns, "semi"
        )
        return self._current(matched_df.select(*df.columns), segments)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._keys[0]), lit(self._n_buckets or 1))

    def _live_parts(self, before: int | None) -> list[_Segment]:
        """Return the segments not superseded by a later compaction, newest first."""
        segments = []
        list_paths = cache(partial(find_paths, self._log.spark))
        while latest := next(self._log.newest_first(before, list_paths), None):
            level, before = map(
                int, _COMPACTED_PATH_PATTERN.fullmatch(latest[1]).groups()
            )
            segments.append(_Segment(latest[1], level, before))
        return segments

    def _current(self, rows: DataFrame, segments: Sequence[_Segment]) -> DataFrame:
        return (self._newest(rows) if len(segments) > 1 else rows).drop("table_version")

    def _newest(self, rows: DataFrame) -> DataFrame:
        dedup_window = Window.partitionBy(*self._keys).orderBy(desc("table_version"))
        return (
            rows.withColumn("age", row_number().over(dedup_window))
            .filter("age = 1")
            .drop("age")
        )
