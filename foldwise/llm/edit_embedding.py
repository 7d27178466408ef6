"""Embed edit distance into Hamming distance with shared random walks, and sample bits from the walks.

Based on Chakraborty, Goldenberg and Koucky (2016). At every step, a walk emits its current character and either
advances or stays, according to a random bit that depends only on the step and that character. Walks over two
texts therefore emit the same output until an edit, and resynchronise some time after it.

Each fingerprint bit hashes the character that one walk emitted at one step together with the next character,
since single characters match too often by chance. The step is chosen by reservoir sampling with shared
randomness: it is uniform over the whole walk, and the same for walks of nearly the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.batches import (
    counts_to_offsets,
    flatten_binary_array,
    find_run_offsets,
    iter_text_slices,
)
from foldwise.llm.words import mix_hash64

N_BITS = 512
N_WALKS = 2

_N_KEYS = 1 << 16
_RANDOM_TABLE_SIZE = 1 << 16
# Enough replacements in each reservoir for the longest string that Spark can hold.
_N_REPLACEMENTS = 64
# With this many active walks or fewer, a plain loop is faster than vectorised calls.
_ACTIVE_WALKS_THRESHOLD = 32


class EditEmbedding:
    """Random tables shared by all texts, derived deterministically from the seed."""

    def __init__(self, seed: int):
        def random_uint64(stream: int, size: int) -> np.ndarray:
            return mix_hash64(
                mix_hash64(np.array([4 * seed + stream]))
                + np.arange(size, dtype=np.uint64)
            )

        self._keys = random_uint64(0, 0x110000).astype(np.uint16)
        self._tapes = (
            (random_uint64(1, N_WALKS * (_RANDOM_TABLE_SIZE + _N_KEYS)) & np.uint64(1))
            .astype(np.intp)
            .reshape(N_WALKS, -1)
        )
        self._tape_bytes = [
            random_bits.astype(np.uint8).tobytes() for random_bits in self._tapes
        ]
        uniforms = (
            (random_uint64(2, _N_REPLACEMENTS * N_BITS) >> np.uint64(11)) + 1
        ).reshape(_N_REPLACEMENTS, N_BITS) / 2.0**53
        steps = [np.zeros(N_BITS)]
        for uniform in uniforms:
            steps.append(np.minimum(np.floor((steps[-1] + 1) / uniform), 2.0**40))
        self._sample_steps = (
            np.array(steps, np.int64)
            .reshape(-1, N_WALKS, N_BITS // N_WALKS)
            .swapaxes(0, 1)
        )

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return `N_BITS // 8` bytes per text, with bits grouped by walk. Empty texts map to all zeros."""
        offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
        keys = np.concatenate(
            [self._keys[_to_code_points(chunk)] for chunk in iter_text_slices([texts])]
        )
        bits = [self._sample_walk(walk, keys, offsets) for walk in range(N_WALKS)]
        return np.packbits(np.concatenate(bits).T, axis=1)

    def _sample_walk(
        self, walk: int, keys: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Run one walk over all texts at once. Later samples of a bit overwrite earlier ones until the text ends."""
        bits = np.zeros((N_BITS // N_WALKS, len(offsets) - 1), np.uint8)
        text_indices = np.arange(len(offsets) - 1)
        positions = offsets[:-1].copy()
        ends = offsets[1:]
        current_step = 0
        for step, bit_indices in self._schedule(walk):
            self._advance(walk, keys, positions, range(current_step, step))
            is_active, current_step = positions < ends, step
            text_indices = text_indices[is_active]
            positions = positions[is_active]
            ends = ends[is_active]
            if not len(text_indices):
                break
            bigrams = (
                keys[positions].astype(np.uint64) << np.uint64(16)
                | keys[np.minimum(positions + 1, ends - 1)]
            )
            bits[bit_indices[:, None], text_indices] = mix_hash64(
                mix_hash64(step * N_BITS + bit_indices)[:, None] ^ bigrams
            ) & np.uint64(1)
        return bits

    def _schedule(self, walk: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a walk's sampling steps in order, each with the indices of the bits it overwrites."""
        steps = self._sample_steps[walk].ravel()
        order = np.argsort(steps, kind="stable")
        run_offsets = find_run_offsets(steps[order]).tolist()
        for start, stop in zip(run_offsets, run_offsets[1:]):
            yield int(steps[order[start]]), order[start:stop] % (N_BITS // N_WALKS)

    def _advance(
        self, walk: int, keys: np.ndarray, positions: np.ndarray, steps: range
    ) -> None:
        """Advance `positions` in place. A position may overrun its text, in which case it is not sampled again."""
        if len(positions) > _ACTIVE_WALKS_THRESHOLD:
            random_bits = self._tapes[walk]
            for step in steps:
                positions += random_bits[step % _RANDOM_TABLE_SIZE :].take(
                    keys.take(positions, mode="clip")
                )
            return
        random_bits = self._tape_bytes[walk]
        char_keys = memoryview(keys)
        n_chars = len(keys)
        for i, position in enumerate(positions.tolist()):
            for step in steps:
                if position < n_chars:
                    position += random_bits[
                        step % _RANDOM_TABLE_SIZE + char_keys[position]
                    ]
            positions[i] = position


def _to_code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        flatten_binary_array(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
