"""Byte-level byte-pair encoding (BPE) and decoding of text columns. Neither requires a shuffle."""

import base64
import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from foldwise.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
    spans,
    iter_text_slices,
    to_utf8_bytes,
)
from foldwise.llm.piece_cache import ID_TYPE, PieceCache
from foldwise.llm.pretokenize import Splitter

# Pieces up to this length use vectorised merging, one pair per piece per pass. Longer pieces use a heap.
_MAX_SHORT_PIECE_LENGTH = 64
_NO_MERGE = np.iinfo(np.int32).max
_IDS_PER_SLICE = 1 << 20


class BytePairCodec:
    """BPE tokeniser in which a token's id is its merge rank. There are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._splitter = Splitter()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        self._sizes = np.diff(flatten_binary_array(self._tokens)[1])

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as vocab_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, vocab_file)
                }
            )

    def encode(self, text: Column | str) -> Column:
        """Tokenise text into a struct of token `ids` and their starting byte `offsets`, treating null as empty."""

        @arrow_udf("struct<ids: array<int>, offsets: array<int>>")
        def encode_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.encode_arrays(arrays)

        return encode_texts(to_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Null decodes to empty bytes; an out-of-range id raises an error."""

        @arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self.decode_array(id_lists)

        return decode_ids(ids)

    def encode_arrays(self, arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode the Arrow arrays of one task. See `encode`."""
        cache = PieceCache(self._merge)
        for texts in iter_text_slices(arrays):
            data, text_offsets = flatten_binary_array(texts)
            piece_offsets = self._splitter.piece_bounds(data, text_offsets)
            ids, piece_id_offsets = cache.ids(to_binary_array(data, piece_offsets))
            id_offsets = piece_id_offsets[np.searchsorted(piece_offsets, text_offsets)]
            starts = counts_to_offsets(self._sizes.take(ids))[:-1] - np.repeat(
                text_offsets[:-1], np.diff(id_offsets)
            )
            fields = [
                to_list_array(ids, id_offsets),
                to_list_array(starts.astype(np.int32), id_offsets),
            ]
            yield pa.StructArray.from_arrays(fields, ["ids", "offsets"])

    def decode_array(self, id_lists: pa.Array) -> pa.Array:
        """Decode one Arrow array of token id lists. See `decode`."""
        chunks = [pa.array([], pa.binary())]
        for row_slice in spans(flatten_list_array(id_lists)[1], _IDS_PER_SLICE):
            ids, id_offsets = flatten_list_array(id_lists[row_slice])
            data, token_offsets = flatten_binary_array(self._tokens.take(ids))
            chunks.append(to_binary_array(data, token_offsets[id_offsets]))
        return pa.concat_arrays(chunks)

    def _merge(self, pieces: pa.Array) -> list[bytes]:
        """Return each piece's token ids packed as bytes. Pieces already in the vocabulary skip merging."""
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        vocab_ids = np.array(
            [self._ranks.get(piece, -1) for piece in piece_bytes], ID_TYPE
        )
        packed = to_binary_array(vocab_ids, np.arange(len(vocab_ids) + 1)).to_numpy(
            zero_copy_only=False
        )
        is_short = np.diff(flatten_binary_array(pieces)[1]) <= _MAX_SHORT_PIECE_LENGTH
        short_idx = np.flatnonzero((vocab_ids < 0) & is_short)
        packed[short_idx] = to_binary_array(
            *self._merge_together(pieces.take(short_idx))
        ).to_numpy(zero_copy_only=False)
        for index in np.flatnonzero((vocab_ids < 0) & ~is_short):
            packed[index] = np.array(
                self._merge_alone(piece_bytes[index]), ID_TYPE
            ).tobytes()
        return packed.tolist()

    def _merge_together(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply vectorised BPE: each pass merges every piece's leftmost lowest-rank pair, until none remain."""
        data, offsets = flatten_binary_array(pieces)
        ids = self._byte_ids[data]
        piece_idx = offsets_to_parent_indices(offsets)
        positions = np.arange(len(data))
        final_ids = np.full(len(data), -1, ID_TYPE)
        while len(ids):
            piece_offsets = find_run_offsets(piece_idx)
            pair_ranks = self._merged[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            pair_ranks[piece_offsets[1:] - 1] = _NO_MERGE
            best_idx = (
                np.minimum.reduceat(
                    pair_ranks << 32 | np.arange(len(ids)), piece_offsets[:-1]
                )
                & 0xFFFFFFFF
            )
            can_merge = pair_ranks[best_idx] != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(piece_offsets))
            best_idx = best_idx[can_merge]
            final_ids[positions[~is_active]] = ids[~is_active]
            ids[best_idx], is_active[best_idx + 1] = pair_ranks[best_idx], False
            ids = ids[is_active]
            piece_idx = piece_idx[is_active]
            positions = positions[is_active]
        token_starts = np.flatnonzero(final_ids >= 0)
        return final_ids[token_starts], np.searchsorted(token_starts, offsets)

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Apply heap-based BPE to one piece of any length. `ends[i]` is the end of the token starting at byte `i`."""
        size, ranks = len(piece), self._ranks
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        candidates = []

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and ends[start] < size
                and (pair := piece[start : ends[ends[start]]]) in ranks
            ):
                heapq.heappush(candidates, (ranks[pair], start, start + len(pair)))

        for start in range(size):
            push_candidate(start)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
