"""Split texts into overlapping segments so that identical byte windows fall into segments with the same anchor.

A window's *anchor* is its minimizer: the substring of a fixed shorter length with the smallest hash, leftmost on ties.
It depends only on the window's bytes. A *segment* is a maximal run of windows with the same anchor position.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from foldwise.llm.batches import flatten_binary_array, iter_row_slices, find_run_offsets

# A 16-bit hash and a 16-bit position are packed into one uint32, which limits blocks to this many bytes.
_BLOCK_SIZE = 1 << 16
MAX_WINDOW = _BLOCK_SIZE // 2
SEGMENT_LOCATION_FIELDS = (
    "start int, length int, anchor_at int, anchor long, digest long"
)

# Odd multipliers that mix the low bits into the high bits.
_SPREAD = np.uint32(0x9E3779B1)
_COMBINE = np.uint32(0x85EBCA6B)


def cut_segments(
    window: int, anchor_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per segment: the input columns except `text`, then `SEGMENT_LOCATION_FIELDS`.

    `anchor` is the hash of the anchor and `digest` of the whole segment. Texts shorter than `window` are skipped.
    """
    for batch in iter_row_slices(batches):
        data, offsets = flatten_binary_array(batch["text"])
        if len(data) < window:
            continue
        run_starts, run_anchors = _find_anchor_runs(data, window, anchor_length)
        window_stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([run_starts, offsets[:-1], window_stops]))
        text_idx = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
        is_valid = (boundaries[:-1] < boundaries[1:]) & (
            boundaries[:-1] < window_stops[text_idx]
        )
        text_idx = text_idx[is_valid]
        starts = boundaries[:-1][is_valid]
        ends = boundaries[1:][is_valid] + window - 1
        anchor_starts = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]
        content = data.tobytes()
        parent_rows = batch.drop_columns("text").take(text_idx)
        location_columns = {
            "start": (starts - offsets[text_idx]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "anchor_at": (anchor_starts - starts).astype(np.int32),
            "anchor": _compute_digests(
                content, anchor_starts, anchor_starts + anchor_length
            ),
            "digest": _compute_digests(content, starts, ends),
        }
        yield pa.record_batch(
            dict(zip(parent_rows.column_names, parent_rows.columns)) | location_columns
        )


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor position changes, and the new anchor position at each."""
    run_starts, anchors = [], []
    positions = np.arange(_BLOCK_SIZE, dtype=np.uint32)
    for base in range(0, len(data) - window + 1, _BLOCK_SIZE - window + 1):
        hashes = (
            _sliding_window_reduce(
                data[base : base + _BLOCK_SIZE].astype(np.uint32),
                anchor_length,
                _combine_hashes,
            )
            * _SPREAD
        )
        packed_keys = hashes & np.uint32(0xFFFF0000) | positions[: len(hashes)]
        minimizers = _sliding_window_reduce(
            packed_keys, window - anchor_length + 1, np.minimum
        )
        first_idx = find_run_offsets(minimizers)[:-1]
        run_starts.append(base + first_idx)
        anchors.append(base + minimizers[first_idx].astype(np.uint16).astype(np.int64))
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    first_idx = find_run_offsets(anchors)[:-1]
    return run_starts[first_idx], anchors[first_idx]


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _COMBINE
    return (mixed ^ mixed >> np.uint32(15)) + right


def _compute_digests(
    content: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    digests = [
        xxh3_64_intdigest(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)
