"""Convert Arrow text batches to flat NumPy buffers, in slices small enough for vectorised operations."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

SLICE_BYTES = 1 << 20
BATCH_BYTES = 2 * SLICE_BYTES
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_max_batch_bytes(spark: SparkSession) -> str:
    """Return the session's Arrow batch size limit in bytes, or `BATCH_BYTES` if it is not set.

    Spark's default is 64 MB. A task holds several off-heap copies of a batch, and the allocators retain that memory.
    """
    return spark.conf.get(BATCH_BYTES_CONF_KEY, None) or str(BATCH_BYTES)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the limit from `get_max_batch_bytes` on the session, so it also applies to lazily evaluated results."""
    spark.conf.set(BATCH_BYTES_CONF_KEY, get_max_batch_bytes(spark))


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array, which must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(
        texts.type
    )
    _, offset_buf, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buf, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element `i` holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    offset_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buf, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for all `i`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def spans(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most `max_elements`. An oversized segment is yielded alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    arrays: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in slices of at most `max_bytes`. An oversized text is yielded alone, never split."""
    for texts in arrays:
        for row_slice in spans(flatten_binary_array(texts)[1], max_bytes):
            yield texts[row_slice]


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in slices with at most `max_bytes` of `text`. An oversized row is yielded alone, never split."""
    for batch in batches:
        for row_slice in spans(flatten_binary_array(batch["text"])[1], max_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by `keys` so that no group spans batches, yielding each batch with its group offsets.

    Intended for millions of tiny groups, where the per-group overhead of `applyInArrow` would dominate.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        if rows.num_rows:
            offsets = find_run_offsets(
                *(rows[key].to_numpy(zero_copy_only=False) for key in keys)
            )
            if len(offsets) > 2:
                yield rows[: offsets[-2]], offsets[:-1]
            pending = rows[offsets[-2] :]
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])
