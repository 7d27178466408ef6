"""Near-duplicate detection by LSH banding of fingerprints whose Hamming distance approximates edit distance.

As in Zhang and Zhang, "EmbedJoin" (2017), texts that match on a band of sampled bits become candidates and are
verified by exact edit distance, so there are no false positives. False negatives are possible when edits are so
numerous or so long that both walks stay out of sync for a large part of the text.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    conv,
    greatest,
    levenshtein,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    posexplode,
    sha2,
    substring,
    when,
    xxhash64,
    zip_with,
)

from foldwise.llm.batches import to_binary_array, iter_text_slices
from foldwise.llm.components import components
from foldwise.llm.edit_embedding import N_BITS, EditEmbedding
from foldwise.llm.scratch import scratch_tables
from foldwise.llm.tiles import BLOCK_ITEMS, deal_tiles, iter_tiles, assign_items_to_hubs
from foldwise.workspace import materialize

MAX_EDITS = 32

_BAND_DIGITS = 8
_EMBEDDING_BATCH_BYTES = 32 << 20


def fingerprint(text: Column | str, seed: int = 0) -> Column:
    """Return a deterministic fingerprint of the full text as 128 hex digits. Null is treated as an empty string."""

    @arrow_udf("binary")
    def embed_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embedding = EditEmbedding(seed)
        for texts in iter_text_slices(arrays, _EMBEDDING_BATCH_BYTES):
            yield to_binary_array(
                embedding.fingerprints(texts).ravel(),
                np.arange(len(texts) + 1) * (N_BITS // 8),
            )

    return lower(F.hex(embed_texts(_sanitize_text(text))))


def bands(prints: Column | str) -> Column:
    """Split a fingerprint into 16 integer bands of 32 bits each."""
    starts = range(1, N_BITS // 4, _BAND_DIGITS)
    return array(
        *(
            conv(substring(prints, start, _BAND_DIGITS), 16, 10).cast("long")
            for start in starts
        )
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits, rescaled so that chance (50%) or worse is 0 and identical is 1."""
    band_distances = zip_with(
        bands(left), bands(right), lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    return greatest(
        lit(0.0),
        1 - 2 * aggregate(band_distances, lit(0), lambda acc, x: acc + x) / N_BITS,
    )


def near_duplicate_edit_distance(
    text_cols: tuple[str, str], prints: tuple[str, str], max_edits: int = MAX_EDITS
) -> Column:
    """Return the edit distance between two text columns, or null if it exceeds `max_edits` or no band matches."""
    is_candidate = array_contains(
        zip_with(*map(bands, prints), lambda left, right: left == right), True
    )
    return when(
        is_candidate,
        nullif(levenshtein(*map(_sanitize_text, text_cols), max_edits), lit(-1)),
    )


def cluster_near_duplicates(
    docs: DataFrame, max_edits: int = MAX_EDITS, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return `(doc_id, class_id)` for every row, where `class_id` is the smallest id in the row's cluster.

    Clusters are the connected components of verified candidate pairs. Identical texts always share a cluster,
    and null is treated as an empty string. Duplicate rows are preserved.
    """
    digest = sha2(_sanitize_text("text"), 256).alias("item_id")
    with scratch_tables(docs.sparkSession) as store:
        distinct_texts = docs.select(_sanitize_text("text").alias("text")).distinct()
        items = store(
            distinct_texts.select(
                digest, "text", bands(fingerprint("text")).alias("bands")
            )
        )
        signatures = items.select("item_id", posexplode("bands")).select(
            "item_id", xxhash64("pos", "col")
        )
        items_with_hubs = assign_items_to_hubs(
            items, signatures.toDF("item_id", "signature"), store
        )
        candidates = items_with_hubs.withColumn("clique", lit(None).cast("string"))
        tiles = deal_tiles(candidates, octet_length("text"), store, block_items)
        edges = store(
            tiles.mapInArrow(
                partial(_verify_tile_candidates, max_edits),
                "node string, parent string",
            )
        )
        roots = components(edges, store)
        members = docs.select("doc_id", digest).join(
            roots, col("item_id") == col("node"), "left"
        )
        members = store(
            members.select("doc_id", coalesce("root", "item_id").alias("root"))
        )
        class_ids = store(
            members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
        )
        return materialize(members.join(class_ids, "root").select("doc_id", "class_id"))


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most `max_edits`, tracking the furthest row reached on each diagonal."""
    target_diagonal = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(max_edits + 1 if abs(target_diagonal) <= max_edits else 0):
        previous, furthest = furthest, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            row = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal - 1, -1),
                previous.get(diagonal + 1, -2) + 1,
            )
            max_row = min(len(left), len(right) - diagonal)
            row = min(row, max_row)
            for stride in (256, 16, 1):
                while row + stride <= max_row and right.startswith(
                    left[row : row + stride], row + diagonal
                ):
                    row += stride
            furthest[diagonal] = row
        if furthest.get(target_diagonal) == len(left):
            return True
    return False


def _sanitize_text(text: Column | str) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _verify_tile_candidates(
    max_edits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs, skipping pairs that are already connected."""
    for tile in iter_tiles(batches):
        texts = tile["text"].to_pylist()
        band_values = tile["bands"].flatten().to_numpy().reshape(tile.num_rows, -1)
        roots = np.arange(tile.num_rows)
        for i in range(1, tile.num_rows):
            for j in np.flatnonzero(
                (band_values[:i] == band_values[i]).any(axis=1)
            ).tolist():
                if roots[i] != roots[j] and is_within_edit_distance(
                    texts[i], texts[j], max_edits
                ):
                    min_root, max_root = sorted(roots[[i, j]])
                    roots[roots == max_root] = min_root
        non_roots = np.flatnonzero(roots != np.arange(tile.num_rows))
        if len(non_roots):
            yield pa.record_batch(
                {
                    "node": tile["item_id"].take(non_roots),
                    "parent": tile["item_id"].take(roots[non_roots]),
                }
            )
