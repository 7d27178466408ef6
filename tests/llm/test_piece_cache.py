import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.piece_cache import ID_TYPE, PieceCache

# The long pieces are identical in the prefix used for hashing.
PIECE_STRATEGY = st.sampled_from(
    [b"", b"\0", b"a", b"a\0", b"x" * 32, b"x" * 33, b"x" * 32 + b"y"]
) | st.binary(max_size=3)


def one_id_per_byte(pieces):
    return [np.array(list(piece), ID_TYPE).tobytes() for piece in pieces.to_pylist()]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(PIECE_STRATEGY, max_size=12), max_size=5),
    st.sampled_from([0, 1, 3, 100]),
)
def test_returns_correct_ids_on_hash_collisions(batches, cache_size):
    cache = PieceCache(one_id_per_byte, cache_size)
    for pieces in batches:
        ids, bounds = cache.ids(pa.array(pieces, pa.binary()))
        assert [
            bytes(ids[start:end].tolist()) for start, end in zip(bounds, bounds[1:])
        ] == pieces


def test_only_new_or_oversized_pieces_miss_cache():
    encode_calls = []

    def encode(pieces):
        encode_calls.append(pieces.to_pylist())
        return one_id_per_byte(pieces)

    cache, long_piece = PieceCache(encode), b"x" * 33
    for pieces in ([b"a", long_piece, b"a"], [b"b", b"a", long_piece], [b"a", b"b"]):
        cache.ids(pa.array(pieces))
    assert encode_calls == [[b"a", long_piece], [b"b", long_piece]]
