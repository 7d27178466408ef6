"""Find and remove duplicate byte substrings in a corpus using partitioned suffix arrays.

No executor holds a suffix array of the whole corpus. Suffixes that share `min_length` bytes have the same anchor
(see `segments`), so the array is partitioned by anchor:

1. Filter out anchors that occur once, and deduplicate identical segments while counting their copies.
2. In each task, sort the segments' suffixes and scan their interval tree for maximal repeats.
3. Join the repeats back to every location of their segments.

An anchor with more than `skew_threshold` distinct segments would overload its task, so its segments are searched
recursively as documents, with longer anchors. The longest anchor is a whole window, which no two segments share.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from foldwise.llm.batches import concat_ranges, spans, to_utf8_bytes, rebatch_by_group
from foldwise.llm.corpus import owner
from foldwise.llm.scratch import Store, scratch_tables
from foldwise.llm.segments import MAX_WINDOW, SEGMENT_LOCATION_FIELDS, cut_segments
from foldwise.llm.suffix_array import SuffixArray
from foldwise.operators.skew import get_shuffle_partitions
from foldwise.workspace import materialize

MIN_LENGTH = 200
SKEW_THRESHOLD = 2048

_SEGMENT_KEYS = ["anchor", "digest"]
_SEGMENTS_PER_ARRAY = 2048


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove duplicate substrings and return `(doc_id, n_bytes, spans, kept)` for every row.

    `spans` holds the removed `(start, end)` ranges and `kept` holds the remaining bytes. A byte is removed if it is
    part of a `min_length`-byte substring that also occurs elsewhere, in the same document or another. All
    occurrences are removed, including the first. Matches may overlap but never cross document boundaries.

    Null text is treated as empty. Every row is a separate document, even if its id is null or duplicated, so the
    text of a duplicate row counts as repeated. `skew_threshold` does not affect the result.
    """
    with_spans = _with_repeated_spans(
        docs.select("doc_id", "text"), min_length, skew_threshold
    )
    remaining_bytes = _bytes_outside_spans(lambda start, end: (start, end)).cast(
        "binary"
    )
    return with_spans.select(
        "row.doc_id",
        octet_length("data").cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def strip_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Strip the spans found by `remove_repeats` from `text`, dropping rows whose text is removed entirely.

    Partially covered characters are removed in full to keep the UTF-8 valid. Null and empty input texts are preserved.
    """
    remaining_text = _bytes_outside_spans(
        lambda start, end: (
            _nearest_char_boundary(start, +1),
            _nearest_char_boundary(end, -1),
        )
    )
    is_unchanged = F.size("spans") == 0
    updated_row = when(is_unchanged, col("row")).otherwise(
        col("row").withField("text", remaining_text)
    )
    stripped = _with_repeated_spans(docs, min_length, skew_threshold).select(
        inline(array(struct(is_unchanged.alias("is_whole"), updated_row)))
    )
    return (
        stripped.toDF("is_whole", "row")
        .filter("is_whole or row.text != ''")
        .select("row.*")
    )


def find_repeat_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return `(repeat_id, length, n_occurrences, doc_id, start)` for every occurrence of every maximal repeat.

    Each suffix array only finds the part of a repeat within its segments, so overlapping parts with the same
    occurrences are merged here. If an inner substring of a repeat has additional occurrences and covers whole
    segments, the parts on either side of it remain separate groups. Duplicate rows count as one occurrence.
    """
    with scratch_tables(docs.sparkSession) as store:
        search = _RepeatSearch(
            min_length,
            skew_threshold,
            _report_occurrences,
            "start int, length int, part binary",
            store,
        )
        matches = store(search.run(_prepare_texts(docs)).distinct())
        min_starts = store(matches.groupBy("part").agg(F.min("start").alias("first")))
        # Parts of the same repeat occur in the same documents at the same relative offsets.
        with_offsets = store(
            matches.join(min_starts, "part").withColumn(
                "shift", col("start") - col("first")
            )
        )
        fingerprint = struct(
            *(
                bit_xor(xxhash64(lit(name), "owner", "shift")).alias(name)
                for name in "ab"
            )
        )
        parts = with_offsets.groupBy(
            "part",
            col("first").alias("start"),
            (col("first") + col("length")).alias("end"),
        )
        parts = parts.agg(
            fingerprint.alias("pattern"), count("*").alias("n_occurrences")
        )
        merged_repeats = store(
            _merge_overlaps(
                parts,
                ["pattern", "n_occurrences"],
                min_by("part", "start").alias("part"),
            )
        )
        occurrences = with_offsets.select("part", "owner", "shift").join(
            merged_repeats, "part"
        )
        return materialize(
            occurrences.select(
                lower(F.hex("part")).alias("repeat_id"),
                (col("end") - col("start")).alias("length"),
                "n_occurrences",
                "owner.doc_id",
                (col("start") + col("shift")).alias("start"),
            )
        )


@dataclass(frozen=True)
class _RepeatSearch:
    """Distributed search for repeated substrings, with `crowd` as the skew threshold.

    `report` converts a suffix array into segment indices and output columns, whose DDL schema is `fields`.
    """

    min_length: int
    crowd: int
    report: Callable[[SuffixArray, pa.RecordBatch], tuple[np.ndarray, dict]]
    fields: str
    store: Store

    def run(self, texts: DataFrame, slack: int | None = None) -> DataFrame:
        """Search rows of `(owner, copies, text)` and return `owner` with the columns produced by `report`.

        `start` is a byte offset into `text`. Anchors are `slack` bytes shorter than `min_length`.
        """
        if not 1 <= self.min_length <= MAX_WINDOW:
            raise ValueError(f"min_length must be from 1 to {MAX_WINDOW}")
        slack = 2 * self.min_length // 3 if slack is None else slack
        locations = self._repeated_places(texts, self.min_length - slack)
        segments = self._distinct_segments(texts, locations)
        skewed = segments.filter("is_crowded")
        if slack and not skewed.isEmpty():
            skewed_matches = self.run(
                skewed.select(struct(*_SEGMENT_KEYS).alias("owner"), "copies", "text"),
                slack // 8,
            )
            matches = self._scan(segments.filter("not is_crowded")).unionByName(
                skewed_matches.select("*", "owner.*").drop("owner")
            )
        else:
            matches = self._scan(segments)
        occurrences = locations.select(
            "owner", *_SEGMENT_KEYS, col("start").alias("base")
        ).join(matches, _SEGMENT_KEYS)
        return occurrences.withColumn("start", col("base") + col("start")).drop(
            "base", *_SEGMENT_KEYS
        )

    def _repeated_places(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        schema = f"owner {texts.schema['owner'].dataType.simpleString()}, copies long, {SEGMENT_LOCATION_FIELDS}"
        locations = self.store(
            texts.mapInArrow(
                partial(cut_segments, self.min_length, anchor_length), schema
            )
        )
        repeated_anchors = (
            locations.groupBy("anchor")
            .agg(F.sum("copies").alias("total"))
            .filter("total > 1")
            .select("anchor")
        )
        return self.store(locations.join(self.store(repeated_anchors), "anchor"))

    def _distinct_segments(self, texts: DataFrame, locations: DataFrame) -> DataFrame:
        """Deduplicate segments, extracting each segment's bytes from an arbitrary one of its locations."""
        location_aggs = [
            F.first(name).alias(name)
            for name in ("owner", "start", "length", "anchor_at")
        ]
        segments = self.store(
            locations.groupBy(*_SEGMENT_KEYS).agg(
                F.sum("copies").alias("copies"), *location_aggs
            )
        )
        skewed_anchors = self.store(
            segments.groupBy("anchor").count().filter(col("count") > self.crowd)
        )
        flagged = segments.join(skewed_anchors, "anchor", "left").withColumn(
            "is_crowded", col("count").isNotNull()
        )
        request = struct(
            *_SEGMENT_KEYS, "copies", "anchor_at", "is_crowded", "start", "length"
        )
        requests = flagged.groupBy("owner").agg(collect_list(request).alias("requests"))
        extracted = transform(
            "requests",
            lambda req: req.withField(
                "text", substring("text", req.start + 1, req.length)
            ),
        )
        return self.store(
            texts.drop("copies")
            .join(requests, "owner")
            .select(inline(extracted))
            .drop("start", "length")
        )

    def _scan(self, segments: DataFrame) -> DataFrame:
        by_anchor = segments.repartition(
            get_shuffle_partitions(segments.sparkSession), "anchor"
        )
        scan = partial(_scan_partition, self.min_length, self.report)
        return by_anchor.sortWithinPartitions("anchor").mapInArrow(
            scan, f"anchor long, digest long, {self.fields}"
        )


def _scan_partition(
    min_length: int, report: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, ["anchor"]):
        for anchor_range in spans(offsets, _SEGMENTS_PER_ARRAY):
            group_offsets = offsets[anchor_range.start : anchor_range.stop + 1]
            segments = batch[group_offsets[0] : group_offsets[-1]]
            indices, columns = report(
                SuffixArray.build(
                    segments, group_offsets - group_offsets[0], min_length
                ),
                segments,
            )
            yield pa.record_batch(
                {name: segments[name].take(indices) for name in _SEGMENT_KEYS} | columns
            )


def _report_occurrences(
    suffixes: SuffixArray, segments: pa.RecordBatch
) -> tuple[np.ndarray, dict]:
    """Return every occurrence of every repeat, identifying each repeat by a digest of its bytes."""
    first, stop, length = (
        np.array(list(suffixes.maximal_repeats()), np.int64).reshape(-1, 3).T
    )
    texts = segments["text"].to_pylist()
    locations = zip(
        suffixes.segment[first].tolist(),
        suffixes.start[first].tolist(),
        length.tolist(),
    )
    digests = pa.array(
        [
            xxh3_128_digest(texts[row][start : start + size])
            for row, start, size in locations
        ],
        pa.binary(),
    )
    rank = concat_ranges(first, stop - first)
    repeat_indices = np.repeat(np.arange(len(first)), stop - first)
    columns = {
        "start": suffixes.start[rank].astype(np.int32),
        "length": length[repeat_indices].astype(np.int32),
    }
    return suffixes.segment[rank], columns | {"part": digests.take(repeat_indices)}


def _report_coverage(
    suffixes: SuffixArray, segments: pa.RecordBatch
) -> tuple[np.ndarray, dict]:
    """Return the union of the occurrences in each segment. They all contain its anchor, so they form one span."""
    max_lengths = np.zeros(len(suffixes.start), np.int32)
    for first, stop, length in reversed(list(suffixes.maximal_repeats())):
        max_lengths[first:stop] = length
    rank = np.flatnonzero(max_lengths)
    start = np.full(segments.num_rows, np.iinfo(np.int32).max)
    end = np.zeros(segments.num_rows, np.int64)
    np.minimum.at(start, suffixes.segment[rank], suffixes.start[rank])
    np.maximum.at(end, suffixes.segment[rank], suffixes.start[rank] + max_lengths[rank])
    indices = np.flatnonzero(end)
    return indices, {
        "start": start[indices].astype(np.int32),
        "length": (end - start)[indices].astype(np.int32),
    }


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        owner(),
        lit(1).cast("long").alias("copies"),
        to_utf8_bytes("text").alias("text"),
    )


def _with_repeated_spans(
    docs: DataFrame, min_length: int, skew_threshold: int
) -> DataFrame:
    """Return each input `row` with its text as bytes (`data`) and its repeated `spans`, sorted by position."""
    with scratch_tables(docs.sparkSession) as store:
        matches = _RepeatSearch(
            min_length, skew_threshold, _report_coverage, "start int, length int", store
        ).run(_prepare_texts(docs))
        merged_spans = _merge_overlaps(
            matches.withColumn("end", col("start") + col("length")), ["owner"]
        )
        sorted_spans = array_sort(collect_list(struct("start", "end")))
        spans_by_doc = materialize(
            merged_spans.groupBy("owner").agg(sorted_spans.alias("spans"))
        )
    joined = docs.select(owner(), struct("*").alias("row")).join(
        spans_by_doc, "owner", "left"
    )
    return joined.select(
        "row",
        to_utf8_bytes("row.text").alias("data"),
        coalesce("spans", array()).alias("spans"),
    )


def _merge_overlaps(
    intervals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` intervals for each key."""
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn("is_apart", col("start") > prev_max_end)
    grouped = flagged.withColumn("run", count_if("is_apart").over(window)).groupBy(
        *keys, "run"
    )
    return grouped.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs
    ).drop("run")


def _bytes_outside_spans(
    adjust_bounds: Callable[[Column, Column], tuple[Column, Column]],
) -> Column:
    """Concatenate the bytes of `data` outside `spans`. `adjust_bounds` may shrink each remaining range."""

    def extract_range(start: Column, end: Column) -> Column:
        start, end = adjust_bounds(start, end)
        return substring("data", start + 1, end - start).cast("string")

    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", octet_length("data"))
    return array_join(zip_with(starts, ends, extract_range), "")


def _nearest_char_boundary(position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in `data`, searching from `position` in the given direction."""
    candidates = [position + direction * distance for distance in range(4)]
    is_continuation = [
        substring("data", pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
        for pos in candidates
    ]
    return coalesce(
        *(when(~flag, pos) for flag, pos in zip(is_continuation, candidates)), position
    )
