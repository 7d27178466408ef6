"""Tokenise documents with a `tokenizers` vocabulary and split long documents into pieces."""

from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from foldwise.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    flatten_binary_array,
    concat_ranges,
    iter_row_slices,
)
from foldwise.llm.piece_cache import ID_TYPE, PieceCache
from foldwise.llm.words import WHITE_SPACE

_WORDS_PER_LINE = 128
_WHITE_SPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return `(doc_id, piece, start, length, ids)` for each piece, with token ids packed as little-endian 32-bit integers.

    Each document is encoded without special tokens, terminated with `end_id`, and split every `capacity` tokens.
    `start` is the piece's token offset in its document. A null or empty text produces only `end_id`. Every row is
    treated as a document, even if its id is null or duplicated.

    Set `by_word` if the tokenizer drops whitespace and never merges a letter with the punctuation after it.
    Frequent words are then tokenised once per Python worker, which is much faster and gives the same ids.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    per_worker = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    tokenize_partition = partial(
        _tokenize_and_split, per_worker, capacity, end_id, by_word
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_and_split(
    per_worker: Broadcast,
    capacity: int,
    end_id: int,
    by_word: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches):
        inputs, doc_offsets = (
            _split_words(batch["text"])
            if by_word
            else (batch["text"], np.arange(batch.num_rows + 1))
        )
        token_ids, token_offsets = _get_worker_cache(per_worker.value, by_word).ids(
            inputs
        )
        token_ids = np.insert(token_ids, token_offsets[doc_offsets[1:]], end_id)
        doc_lengths = np.diff(token_offsets[doc_offsets]) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        piece_lengths = np.minimum(
            doc_lengths[doc_idx] - piece_idx * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": piece_lengths,
                "ids": to_binary_array(token_ids, counts_to_offsets(piece_lengths)),
            }
        )


def _get_worker_cache(worker_state: dict, by_word: bool) -> PieceCache:
    """Get or create the worker's cache. It is stored in the broadcast value, which a worker reuses across tasks."""
    if "cache" not in worker_state:
        # Release memory that Arrow's pool retained from earlier tasks, since the tokenizer cannot reuse it.
        pa.default_memory_pool().release_unused()
        encode = _encode_words if by_word else _encode_texts
        worker_state["cache"] = PieceCache(
            partial(encode, Tokenizer.from_str(worker_state["definition"]))
        )
    return worker_state["cache"]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and before punctuation that follows a letter. Return the words and per-text offsets."""
    raw, offsets = flatten_binary_array(texts)
    data = raw.tobytes().translate(_WHITE_SPACE_TO_SPACE)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_letter, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (_IS_LETTER, _IS_PUNCTUATION)
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[:-1] | is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    inclusive_ends = np.flatnonzero(is_boundary[1:] & ~is_space)
    packed = np.frombuffer(data.translate(None, b" "), np.uint8)
    return to_binary_array(
        packed, counts_to_offsets(inclusive_ends + 1 - starts)
    ), np.searchsorted(starts, offsets)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> list[bytes]:
    """Encode words as joined lines to amortise per-call overhead, then map tokens back to words by offset."""
    words = words.cast(pa.string())
    word_strings = words.to_numpy(zero_copy_only=False)
    word_offsets = counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    token_ids, token_starts = [], []
    for start in range(0, len(words), _WORDS_PER_LINE):
        encoding = tokenizer.encode(
            " ".join(word_strings[start : start + _WORDS_PER_LINE]),
            add_special_tokens=False,
        )
        token_ids += encoding.ids
        token_starts.append(
            word_offsets[start]
            + np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        )
    token_offsets = np.searchsorted(np.concatenate(token_starts), word_offsets)
    return (
        to_binary_array(np.array(token_ids, ID_TYPE), token_offsets)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
