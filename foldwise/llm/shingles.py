"""Find the word shingles each document shares with other documents, ordered by ascending document frequency.

One row per shingle would be several times the size of the corpus. Instead, documents are hash-partitioned into
chunks. Each chunk pre-aggregates its shingle counts and sends one packed request to each hash-range bucket. The
bucket sums the counts and responds with the shingles that occur at least twice. A chunk sends each shingle only
once, however frequent it is.

Counts are keyed by the leading bits of the hash. Collisions only overestimate a shingle's frequency, which
affects the ordering but not the shingle sets.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from foldwise.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    flatten_binary_array,
    iter_row_slices,
    find_run_offsets,
    to_utf8_bytes,
)
from foldwise.llm.words import WHITE_SPACE, Words, distinct_per_text, grams

CHUNK_BYTES = 4 << 20

_CHUNKS_PER_BUCKET = 2
_KEY_BITS = 32
_LEVELS_PER_DOUBLING = 4
_MESSAGE_SCHEMA = "chunk long, bucket long, keys binary, numbers binary"
_PROFILE_SCHEMA = "doc_id long, n_shingles long, digest binary, shared binary, prefix array<long>, list_entries double"


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets.

    Texts with fewer than `shingle_size` words are zero-padded. Texts with no words produce no shingles.
    """
    words = Words.of(texts, WHITE_SPACE)
    pad_counts = np.where(
        words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0
    )
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0
    )
    return distinct_per_text(
        *grams(
            padded_hashes,
            counts_to_offsets(words.counts + pad_counts),
            range(shingle_size),
        )
    )


def build_shingle_profiles(
    docs: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per `doc_id`, with the size (`n_shingles`) and 128-bit `digest` of its shingle set.

    If at least `threshold_pct` percent of the set occurs in other documents, these columns are also populated:
    - `shared`: the shared shingles, packed as 64-bit hashes;
    - `prefix`: the rarest shingles, for prefix filtering. Any set that meets the similarity threshold has two
      of them in its own prefix, one of which comes before the last element of either prefix;
    - `list_entries`: the approximate sum of the document frequencies of the prefix shingles.
    """
    texts = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).filter("doc_id is not null")
    n_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    n_chunks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / chunk_bytes),
    )
    unused_bits = np.uint64(
        64 - _KEY_BITS - (n_chunks // _CHUNKS_PER_BUCKET).bit_length()
    )
    chunks = texts.withColumn("chunk", pmod(xxhash64("doc_id"), lit(n_chunks))).groupBy(
        "chunk"
    )

    def count_chunk_shingles(chunk: pa.Table) -> pa.Table:
        hashes = [
            build_shingle_sets(batch["text"], shingle_size)[0]
            for batch in _iter_deduplicated_slices(chunk)
        ]
        return _build_count_requests(
            chunk["chunk"][0].as_py(), np.concatenate(hashes) >> unused_bits
        )

    def build_chunk_profiles(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        keys, levels = _parse_count_responses(responses)
        profile_batches = []
        for batch in _iter_deduplicated_slices(chunk):
            hashes, offsets = build_shingle_sets(batch["text"], shingle_size)
            key_idx = np.searchsorted(keys, hashes >> unused_bits)
            shingle_levels = np.where(
                keys[key_idx] == hashes >> unused_bits, levels[key_idx], 0
            )
            profile_batches.append(
                _profiles(
                    batch["doc_id"], hashes, shingle_levels, offsets, threshold_pct
                )
            )
        return pa.Table.from_batches(profile_batches)

    responses = (
        chunks.applyInArrow(count_chunk_shingles, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_build_count_responses, _MESSAGE_SCHEMA)
    )
    return chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
        build_chunk_profiles, _PROFILE_SCHEMA
    )


def _iter_deduplicated_slices(chunk: pa.Table):
    """Iterate over slices of a chunk, deduplicated by `doc_id` by keeping the lexicographically greatest text."""
    sorted_docs = chunk.sort_by([("doc_id", "ascending"), ("text", "descending")])
    return iter_row_slices(
        sorted_docs.take(
            find_run_offsets(sorted_docs["doc_id"].to_numpy())[:-1]
        ).to_batches()
    )


def _build_count_requests(chunk_id: int, keys: np.ndarray) -> pa.Table:
    keys.sort()
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    counts = np.minimum(np.diff(run_offsets), 255).astype(np.uint8)
    buckets = (keys >> np.uint64(_KEY_BITS)).astype(np.int64)
    bucket_offsets = find_run_offsets(buckets)
    return pa.table(
        {
            "chunk": np.full(len(bucket_offsets) - 1, chunk_id),
            "bucket": buckets[bucket_offsets[:-1]],
            "keys": to_binary_array(keys.astype(np.uint32), bucket_offsets),
            "numbers": to_binary_array(counts, bucket_offsets),
        }
    )


def _build_count_responses(bucket: pa.Table) -> pa.Table:
    """Return each chunk's keys that occur at least twice overall, with their frequency levels (log-scaled counts)."""
    keys = flatten_binary_array(bucket["keys"].combine_chunks())[0].view(np.uint32)
    counts, offsets = flatten_binary_array(bucket["numbers"].combine_chunks())
    indexed_keys = np.sort(
        keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    run_offsets = find_run_offsets(indexed_keys >> np.uint64(32))
    totals = np.diff(counts_to_offsets(counts[order])[run_offsets])
    levels = np.empty(len(keys), np.uint8)
    levels[order] = np.repeat(
        (_LEVELS_PER_DOUBLING * np.log2(totals)).astype(np.uint8), np.diff(run_offsets)
    )
    shared_idx = np.flatnonzero(levels)
    shared_offsets = np.searchsorted(shared_idx, offsets)
    packed = {
        "keys": to_binary_array(keys[shared_idx], shared_offsets),
        "numbers": to_binary_array(levels[shared_idx], shared_offsets),
    }
    return pa.table(
        {"chunk": bucket["chunk"], "bucket": bucket["bucket"], **packed}
    ).filter(np.diff(shared_offsets) > 0)


def _parse_count_responses(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's shared keys in ascending order, ending in a max-value sentinel, and their frequency levels."""
    responses = responses.sort_by("bucket")
    levels, offsets = flatten_binary_array(responses["numbers"].combine_chunks())
    buckets = np.repeat(
        responses["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    keys = buckets << np.uint64(_KEY_BITS) | flatten_binary_array(
        responses["keys"].combine_chunks()
    )[0].view(np.uint32)
    return np.append(keys, ~np.uint64(0)), np.append(levels, np.uint8(0))


def _profiles(
    doc_ids: pa.Array,
    hashes: np.ndarray,
    levels: np.ndarray,
    offsets: np.ndarray,
    threshold_pct: int,
) -> pa.RecordBatch:
    sizes = np.diff(offsets)
    overlap_slack = (
        np.diff(counts_to_offsets(levels > 0)[offsets])
        - (sizes * threshold_pct + 99) // 100
    )
    shared, prefixes, list_entries = ([None] * len(sizes) for _ in range(3))
    for doc_idx in np.flatnonzero((overlap_slack >= 0) & (sizes > 0)).tolist():
        doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
        order = np.argsort(levels[doc_slice], kind="stable")[
            np.count_nonzero(levels[doc_slice] == 0) :
        ]
        prefix_idx = order[: overlap_slack[doc_idx] + 2]
        shared[doc_idx], prefixes[doc_idx] = hashes[doc_slice][order].tobytes(), hashes[
            doc_slice
        ][prefix_idx].view(np.int64)
        list_entries[doc_idx] = np.exp2(
            levels[doc_slice][prefix_idx] / _LEVELS_PER_DOUBLING
        ).sum()
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "list_entries": pa.array(list_entries, pa.float64()),
        }
    )
