"""Vectorised word splitting for batches of texts, with words represented as byte ranges and 64-bit hashes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foldwise.llm.batches import counts_to_offsets, flatten_binary_array, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed unsigned 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain(hash_arrays: Sequence[np.ndarray], kind: int = 0) -> np.ndarray:
    """Combine hash arrays element-wise, in order. `kind` seeds the hash so that different kinds hash differently."""
    state = np.full(len(hash_arrays[0]), kind + 1, np.uint64)
    for hashes in hash_arrays:
        state *= _GOLDEN
        state += hashes
    return mix_hash64(state)


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts. Word `i` is `data[starts[i]:ends[i]]`, and text `t` has words `bounds[t]:bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split texts into maximal runs of non-separator bytes, lowercasing ASCII letters."""
        raw, offsets = flatten_binary_array(texts)
        data = raw.tobytes().lower()
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spelled(self, start_idx: int, stop_idx: int) -> list[bytes]:
        """Return the bytes of each word from `start_idx` up to, but excluding, `stop_idx`."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[start_idx:stop_idx], self.ends[start_idx:stop_idx]
            )
        ]

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `max_bytes` bytes. Words are read eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(_LANE_BYTES), strides=(1,)
        )
        sizes = (self.ends - self.starts).clip(0, max_bytes)
        state = mix_hash64(
            lanes[self.starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)]
        ) + sizes.astype(np.uint64)
        long_word_idx = np.flatnonzero(sizes > _LANE_BYTES)
        if len(long_word_idx):
            n_extra_lanes = (sizes[long_word_idx] - 1) // _LANE_BYTES
            word_idx = np.repeat(long_word_idx, n_extra_lanes)
            lane_offsets = concat_ranges(1, n_extra_lanes) * _LANE_BYTES
            extra_lanes = (
                lanes[self.starts[word_idx] + lane_offsets]
                & _LANE_MASKS[np.minimum(sizes[word_idx] - lane_offsets, _LANE_BYTES)]
            )
            state[long_word_idx] += np.add.reduceat(
                mix_hash64(extra_lanes ^ mix_hash64(lane_offsets)),
                counts_to_offsets(n_extra_lanes)[:-1],
            )
        return mix_hash64(state)


def grams(
    hashes: np.ndarray, offsets: np.ndarray, pattern: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram hashes and the per-text offsets. `pattern` gives the words' relative positions.

    `range(3)` gives trigrams, and `(0, 2)` gives bigrams that skip one word.
    """
    max_shift = max(pattern)
    n_positions = max(len(hashes) - max_shift, 0)
    all_ngrams = chain(
        [hashes[shift : shift + n_positions] for shift in pattern], kind=max_shift
    )
    counts = np.maximum(np.diff(offsets) - max_shift, 0)
    return all_ngrams[concat_ranges(offsets[:-1], counts)], counts_to_offsets(counts)


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, and the per-text offsets. Sorts `values` in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    unique_idx = np.flatnonzero(is_run_start[:-1])
    return values[unique_idx], np.searchsorted(unique_idx, offsets)
