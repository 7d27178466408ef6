"""Build an enhanced suffix array over one partition's segments and find maximal repeats in its LCP interval tree.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from foldwise.llm.batches import flatten_binary_array, offsets_to_parent_indices

# Sentinel for the preceding byte when a suffix has none, or when an interval's suffixes have different ones.
DIVERSE = -1


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes in ascending order. `common` is the longest common prefix (LCP) length with the next, or 0 if too short."""

    segment: np.ndarray
    start: np.ndarray
    length: np.ndarray
    common: np.ndarray
    before: np.ndarray
    is_copied: np.ndarray

    @classmethod
    def build(
        cls, segments: pa.RecordBatch, group_offsets: np.ndarray, min_length: int
    ) -> "SuffixArray":
        """Build the array from `(text, anchor_at, copies)` rows, where `group_offsets` delimits each anchor's rows.

        The array is sparse. A left-maximal repeat starts either where two segments with the same anchor diverge
        when read backwards from it, or at the start of a duplicated segment. Only those suffixes are sorted.
        """
        data, offsets = flatten_binary_array(segments["text"])
        anchor_at = segments["anchor_at"].to_numpy()
        is_copied = segments["copies"].to_numpy() > 1
        group_ids = offsets_to_parent_indices(group_offsets)
        order, reverse_lcp = _sort_substrings(
            data[::-1], len(data) - offsets[:-1] - anchor_at, anchor_at, group_ids
        )
        diverges_at = np.zeros((len(group_offsets) - 1, anchor_at.max() + 1), bool)
        diverges_at[
            group_ids[order][reverse_lcp >= 0], reverse_lcp[reverse_lcp >= 0]
        ] = True
        is_candidate = diverges_at[group_ids]
        is_candidate[is_copied, anchor_at[is_copied]] = True

        segment_idx, anchor_distance = np.nonzero(is_candidate)
        start = anchor_at[segment_idx] - anchor_distance
        length = np.diff(offsets)[segment_idx] - start
        is_valid = (start >= 0) & (length >= min_length)
        segment_idx = segment_idx[is_valid]
        start = start[is_valid]
        length = length[is_valid]
        order, lcp = _sort_substrings(
            data, offsets[segment_idx] + start, length, group_ids[segment_idx]
        )
        segment_idx = segment_idx[order]
        start = start[order]
        prev_bytes = np.where(
            start > 0, data[offsets[segment_idx] + start - 1].astype(np.int16), DIVERSE
        )
        lcp[lcp < min_length] = 0
        return cls(
            segment_idx, start, length[order], lcp, prev_bytes, is_copied[segment_idx]
        )

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield `(start_rank, stop_rank, length)` for each suffix interval holding the occurrences of a maximal repeat.

        A single stack-based pass visits the LCP intervals bottom-up. Every interval is right-maximal, and is
        reported if its suffixes have different preceding bytes. A suffix of a duplicated segment represents
        multiple occurrences, so it forms an interval on its own.
        """
        open_intervals = [[0, 0, DIVERSE]]
        leaf_depths = np.where(self.is_copied, self.length, 0).tolist()
        for rank, (leaf_depth, lcp, prev_byte) in enumerate(
            zip(leaf_depths, self.common.tolist(), self.before.tolist())
        ):
            start_rank = rank
            if leaf_depth > open_intervals[-1][0]:
                open_intervals.append([leaf_depth, rank, prev_byte])
            while open_intervals[-1][0] > lcp:
                depth, start_rank, interval_prev_byte = open_intervals.pop()
                if interval_prev_byte != prev_byte:
                    prev_byte = DIVERSE
                if prev_byte == DIVERSE:
                    yield start_rank, rank + 1, depth
            if open_intervals[-1][0] < lcp:
                open_intervals.append([lcp, start_rank, prev_byte])
            elif open_intervals[-1][2] != prev_byte:
                open_intervals[-1][2] = DIVERSE


def _sort_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of substrings within their groups, and each one's LCP with the next (-1 if last in its group)."""
    width = int(lengths.max(initial=0)) + 1
    substrings = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    substrings *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    order = np.lexsort((lengths, substrings.view(f"S{width}").ravel(), group_ids))
    substrings = substrings[order]
    lengths = lengths[order]
    group_ids = group_ids[order]
    is_mismatch = substrings[:-1] != substrings[1:]
    is_mismatch[:, -1] = True
    match_lengths = np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(lengths[:-1], lengths[1:])
    )
    lcp = np.full(len(order), -1)
    lcp[:-1] = np.where(group_ids[:-1] == group_ids[1:], match_lengths, -1)
    return order, lcp
