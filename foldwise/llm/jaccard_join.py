"""An exact, size-aware Jaccard similarity self-join on word shingles.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018):

1. Sets are deduplicated, and each is reduced to a prefix of its rarest shingles.
2. Small (*light*) sets enumerate all pairs of their prefix shingles, which are far more selective than one shingle.
3. Large (*heavy*) sets have too many pairs, so they scan the inverted lists of their prefix shingles instead.
4. The size boundary between the two is chosen to minimise the estimated cost.

Candidate sets are compared in tiles. A tile emits a count and one edge per set, never the full list of pairs. In
large groups of near-duplicates, provably similar sets are counted without pairwise comparison; see `cliques`.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    lit,
    log2,
    max_by,
    octet_length,
    posexplode,
    sha2,
    struct,
    xxhash64,
)

from foldwise.llm.batches import (
    flatten_binary_array,
    flatten_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from foldwise.llm.cliques import clique_links, with_cliques
from foldwise.llm.components import components, label_connected_components
from foldwise.llm.scratch import scratch_tables
from foldwise.llm.shingles import CHUNK_BYTES, build_shingle_profiles
from foldwise.llm.tiles import BLOCK_ITEMS, deal_tiles, iter_tiles, assign_items_to_hubs
from foldwise.workspace import materialize

# Shuffling one row costs about as much as scanning this many inverted list entries inside a tile.
ROW_COST = 200

_SIZE_BANDS_PER_DOUBLING = 8
_MAX_MATRIX_CELLS = 1 << 22
_ROWS_PER_BATCH = 10_000


def cluster_similar_documents(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    block_items: int = BLOCK_ITEMS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return `(doc_id, n_shingles, component_id, n_links)` for each.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct sequences of
    `n_words` consecutive words, or its whole word sequence if that is shorter. Two documents match when their
    Jaccard similarity is at least `percent` / 100. `n_links` counts a document's matches, including exact
    duplicates, and `component_id` is the smallest id in its connected component. Shingles are compared by
    64-bit hashes.

    Null, empty and blank texts have no shingles and no matches. Rows with the same id count as one document,
    using the maximum `text` value; rows with a null id are ignored. `boundary` overrides the minimum size of a
    heavy set. `boundary`, `block_items` and `chunk_bytes` do not affect the result.
    """
    if not 50 < percent <= 100 or n_words < 1:
        raise ValueError(
            "percent must be over 50 and at most 100, and n_words at least 1"
        )
    with scratch_tables(docs.sparkSession) as store:
        profiles = store(build_shingle_profiles(docs, n_words, percent, chunk_bytes))
        first_value_aggs = [
            first(name).alias(name)
            for name in ("n_shingles", "shared", "prefix", "list_entries")
        ]
        by_digest = profiles.filter("list_entries is not null").groupBy("digest")
        sets = store(
            by_digest.agg(
                F.min("doc_id").alias("item_id"),
                count("*").alias("copies"),
                *first_value_aggs,
            )
        )

        signatures = _build_signatures(
            sets, find_optimal_size_boundary(sets) if boundary is None else boundary
        )
        items = sets.select("item_id", "n_shingles", "copies", "shared")
        candidates = with_cliques(
            assign_items_to_hubs(items, signatures, store), percent, block_items, store
        )
        tiles = deal_tiles(candidates, octet_length("shared"), store, block_items)
        tile_edges = tiles.mapInArrow(
            partial(_compare_tiles, percent), "node long, parent long, partners long"
        )
        edges = store(tile_edges.unionByName(clique_links(candidates, store)))

        roots = components(
            edges.filter("parent < node").select("node", "parent"), store
        )
        matched_nodes = (
            edges.groupBy("node")
            .agg(F.sum("partners").alias("partners"))
            .join(roots, "node", "left")
        )
        set_components = sets.select("digest", "item_id", "copies").join(
            matched_nodes, col("item_id") == col("node"), "left"
        )
        members = profiles.select("doc_id", "n_shingles", "digest").join(
            set_components, "digest", "left"
        )
        component_id = coalesce("root", "item_id", "doc_id").alias("component_id")
        n_links = (coalesce("copies", lit(1)) - 1 + coalesce("partners", lit(0))).alias(
            "n_links"
        )
        return materialize(
            members.select("doc_id", "n_shingles", component_id, n_links)
        )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate `docs`, keeping one row for the smallest id in each `cluster_similar_documents` component.

    Rows with a null id skip the similarity join and are deduplicated by exact text.
    """
    duplicates = cluster_similar_documents(docs, n_words, percent).filter(
        "component_id < doc_id"
    )
    # Key null-id rows by their text hash to avoid skewing them all into one task.
    key = coalesce(
        col("doc_id").cast("string"), sha2(coalesce("text", lit("")), 256)
    ).alias("key")
    keyed_docs = docs.select(key, struct("*").alias("row"))
    retained_docs = keyed_docs.join(
        duplicates.select(col("doc_id").cast("string").alias("key")), "key", "left_anti"
    )
    return (
        retained_docs.groupBy("key")
        .agg(max_by("row", struct("row.text")).alias("row"))
        .select("row.*")
    )


def find_optimal_size_boundary(sets: DataFrame) -> int:
    """Return the size boundary with the lowest total cost: smaller sets enumerate pairs, the rest scan lists.

    Costs are aggregated into log-scale size bands, so at most a few hundred rows are collected.
    """
    n_prefix = F.size("prefix").cast("double")
    bands = sets.groupBy(
        floor(_SIZE_BANDS_PER_DOUBLING * log2("n_shingles")).alias("band")
    ).agg(
        F.max("n_shingles").alias("largest"),
        F.sum(ROW_COST * n_prefix * (n_prefix - 1) / 2).alias("as_light"),
        F.sum(ROW_COST * (n_prefix - 1) + col("list_entries")).alias("as_heavy"),
    )
    sorted_bands = sorted(bands.collect())
    n_light = int(
        np.argmin(
            np.cumsum([0.0, *(band.as_light - band.as_heavy for band in sorted_bands)])
        )
    )
    return sorted_bands[n_light - 1].largest + 1 if n_light else 0


def _build_signatures(sets: DataFrame, boundary: int) -> DataFrame:
    """Build the blocking keys used to find each set's candidate matches.

    With a threshold above 50 percent, distinct matching sets share at least two shingles and the smaller is over
    half the size of the larger. A light set is therefore also added to the inverted lists, unless it is too
    small to match any heavy set.
    """
    size = col("n_shingles")
    n_prefix = F.size("prefix")
    exploded = sets.filter(size < boundary).select(
        "item_id", "prefix", posexplode("prefix").alias("place", "first")
    )
    pairs = exploded.withColumn(
        "second", explode(F.slice("prefix", col("place") + 2, n_prefix))
    )
    postings = sets.filter(2 * size > boundary).select(
        "item_id", explode(F.slice("prefix", 1, n_prefix - 1))
    )
    return pairs.select(
        "item_id", xxhash64("first", "second").alias("signature")
    ).union(postings)


def _compare_tiles(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for tile in iter_tiles(batches):
        buffer.append(_find_tile_links(tile, percent))
        n_buffered += buffer[-1].num_rows + 1
        if n_buffered >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _find_tile_links(tile: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Return each matched set's smallest connected id and its count of matching documents within this tile."""
    ids, sizes, copies, block = (
        tile[name].to_numpy() for name in ("item_id", "n_shingles", "copies", "block")
    )
    data, offsets = flatten_binary_array(tile["shared"])
    intersection = _pairwise_intersection_sizes(
        data.view(np.uint64), offsets_to_parent_indices(offsets // 8), len(ids)
    )
    adjacency = 100 * intersection >= percent * (sizes[:, None] + sizes - intersection)
    np.fill_diagonal(adjacency, True)
    parents = ids[label_connected_components(adjacency)]
    np.fill_diagonal(adjacency, False)

    # A pair can appear in several tiles. Count it only at its smallest common hub, in the tile for its two blocks.
    hubs, hub_offsets = flatten_list_array(tile["hubs"])
    is_earlier_hub = hubs < tile["hub"][0].as_py()
    count_mask = adjacency & (
        _pairwise_intersection_sizes(
            hubs[is_earlier_hub],
            offsets_to_parent_indices(hub_offsets)[is_earlier_hub],
            len(ids),
        )
        == 0
    )
    if tile["low_block"][0] != tile["high_block"][0]:
        count_mask &= block[:, None] != block
    if tile["clique"].null_count < tile.num_rows:
        clique = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
        count_mask &= (clique[:, None] != clique) | (clique < 0)
    has_match = adjacency.any(axis=1)
    return pa.record_batch(
        {
            "node": ids[has_match],
            "parent": parents[has_match],
            "partners": (count_mask @ copies)[has_match],
        }
    )


def _pairwise_intersection_sizes(
    elements: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets, scanning inverted lists as matrix products."""
    intersection = np.zeros((n_sets, n_sets), np.int64)
    if not len(elements):
        return intersection
    order = np.argsort(elements)
    offsets = find_run_offsets(elements[order])
    lengths = np.diff(offsets)
    starts = offsets[:-1][lengths > 1]
    lengths = lengths[lengths > 1]
    chunk_size = max(1, _MAX_MATRIX_CELLS // n_sets)
    for i in range(0, len(starts), chunk_size):
        chunk_lengths = lengths[i : i + chunk_size]
        incidence = np.zeros((n_sets, len(chunk_lengths)), np.float32)
        incidence[
            set_indices[
                order[concat_ranges(starts[i : i + chunk_size], chunk_lengths)]
            ],
            np.repeat(np.arange(len(chunk_lengths)), chunk_lengths),
        ] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
