"""Cache token ids per distinct piece of text, so repeated pieces use array lookups instead of being re-encoded."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.batches import flatten_binary_array
from foldwise.llm.words import Words

CACHE_ENTRIES = 1_000_000
ID_TYPE = np.dtype("<i4")

_MAX_CACHED_PIECE_BYTES = 32
_SLOTS_PER_ENTRY = 2


class PieceCache:
    """Direct-mapped cache for `encode`, which maps an array of pieces to one byte string of packed `ID_TYPE` ids each.

    Entries are stored in flat arrays. Each piece hashes to a single slot and is compared in full with the piece stored
    there, so a collision causes a cache miss but never a wrong id. There is no eviction because frequent pieces appear
    early: inserts are skipped when the slot is occupied or the cache is full. Long pieces are never cached.
    """

    def __init__(
        self, encode: Callable[[pa.Array], list[bytes]], entries: int = CACHE_ENTRIES
    ):
        self._encode, self._entries = encode, entries
        # Empty slots point to entry 0, a null sentinel that matches no piece.
        self._slots = np.zeros(_SLOTS_PER_ENTRY * entries + 1, np.int32)
        self._pieces = pa.array([None], pa.binary())
        self._packed = pa.array([b""], pa.binary())

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the offsets delimiting each piece's ids."""
        dict_encoded = pieces.dictionary_encode()
        data, offsets = flatten_binary_array(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(distinct_pieces)
        hashes = Words(
            data.tobytes(), offsets[:-1], offsets[1:], np.arange(len(offsets))
        ).hashes(_MAX_CACHED_PIECE_BYTES)
        slots = hashes % np.uint64(len(self._slots))
        entries = self._slots[slots]
        is_miss = pc.not_equal(
            self._pieces.take(entries), distinct_pieces.cast(pa.binary())
        ).fill_null(True)
        packed_ids = self._packed.take(entries).cast(pa.large_binary())
        miss_indices = pc.indices_nonzero(is_miss).to_numpy()
        if not len(miss_indices):
            return packed_ids
        uncached_pieces = distinct_pieces.take(miss_indices)
        encoded = pa.array(self._encode(uncached_pieces), pa.large_binary())
        self._keep(uncached_pieces, encoded, slots[miss_indices])
        return pc.replace_with_mask(packed_ids, is_miss, encoded)

    def _keep(self, pieces: pa.Array, packed_ids: pa.Array, slots: np.ndarray) -> None:
        is_cacheable = (self._slots[slots] == 0) & (
            np.diff(flatten_binary_array(pieces)[1]) <= _MAX_CACHED_PIECE_BYTES
        )
        next_entry = len(self._pieces)
        insert_indices = np.flatnonzero(is_cacheable)[: self._entries + 1 - next_entry]
        if len(insert_indices):
            self._pieces = pa.concat_arrays(
                [self._pieces, pieces.take(insert_indices).cast(pa.binary())]
            )
            self._packed = pa.concat_arrays(
                [self._packed, packed_ids.take(insert_indices).cast(pa.binary())]
            )
            self._slots[slots[insert_indices]] = next_entry + np.arange(
                len(insert_indices)
            )
