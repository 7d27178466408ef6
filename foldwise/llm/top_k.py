"""Exact top-k inner product search, using a dual-tree search over every pair of query and data blocks."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from foldwise.llm.batches import (
    flatten_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from foldwise.llm.cover_tree import CoverTree, find_candidate_pairs
from foldwise.operators.skew import get_shuffle_partitions

BLOCK_ROWS = 8192

_LONG_RANGE = 2.0**63

# DuckDB equivalent of `queries.nearest_vectors`, for vectors of equal length.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def quantise_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantise each component to `floor(scale * x)` as a long. Null, non-finite and out-of-range values become null."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < _LONG_RANGE, floor(scaled))

    return transform(embedding, quantise_component)


def find_top_k(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's top `k` vectors by inner product, excluding its own id.

    Both inputs have `vec_id` and an integer array `vector`. Ranks start at 1, and ties go to the smaller id.
    Shorter vectors are zero-padded. Rows are dropped if the id, the vector or any component is null, or if the
    squared norm overflows a long. For duplicate ids, the lexicographically greatest vector is kept.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    shapes = [
        df.agg(count("*"), F.max(size("vector"))).first() for df in (queries, vectors)
    ]
    n_dims = max(1, *(max_length or 0 for _, max_length in shapes))
    n_query_blocks, n_data_blocks = (
        max(1, math.ceil(n_rows / block_rows)) for n_rows, _ in shapes
    )

    n_partitions = max(get_shuffle_partitions(vectors.sparkSession), n_data_blocks)
    join_keys = ["query_block", "data_block"]
    query_trees = _build_block_trees(
        queries, n_query_blocks, n_dims, n_data_blocks
    ).toDF("query_block", "queries", "data_block")
    data_trees = _build_block_trees(
        vectors, n_data_blocks, n_dims, n_query_blocks
    ).toDF("data_block", "data", "query_block")
    query_trees, data_trees = (
        df.repartition(n_partitions, *join_keys) for df in (query_trees, data_trees)
    )
    tiles = query_trees.join(data_trees.hint("merge"), join_keys)
    candidates = tiles.mapInArrow(
        partial(_search_tiles, k), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.filter(col("vec_id").isNotNull() & (squared_norm < _LONG_RANGE))


def _build_block_trees(
    df: DataFrame, n_blocks: int, n_dims: int, n_replicas: int
) -> DataFrame:
    """Return `(block, tree, partner)`, building each block's tree once and replicating it per block of the other side."""

    def build_tree(block: pa.Table) -> pa.Table:
        values, offsets = flatten_list_array(block["vector"].combine_chunks())
        ids = block["vec_id"].to_numpy()
        matrix = np.zeros((block.num_rows, n_dims), np.int64)
        matrix[
            offsets_to_parent_indices(offsets), concat_ranges(0, np.diff(offsets))
        ] = values
        order = np.lexsort((*matrix.T[::-1], ids))
        unique_idx = order[find_run_offsets(ids[order])[1:] - 1]
        return pa.table(
            {
                "block": block["block"][:1],
                "tree": [
                    CoverTree.build(ids[unique_idx], matrix[unique_idx]).to_bytes()
                ],
            }
        )

    blocks = df.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks))).groupBy(
        "block"
    )
    partner_blocks = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
    return blocks.applyInArrow(build_tree, "block long, tree binary").withColumn(
        "partner", partner_blocks
    )


def _search_tiles(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's top-k candidates per query. Searches for `k + 1`, since one may be a self-match."""
    for batch in batches:
        for serialized_trees in zip(batch["queries"], batch["data"]):
            query_tree, data_tree = (
                CoverTree.from_bytes(tree.as_py()) for tree in serialized_trees
            )
            for query_idx, data_idx in find_candidate_pairs(
                query_tree, data_tree, k + 1
            ):
                query_points, inverse_idx = np.unique(query_idx, return_inverse=True)
                scores = sum(
                    query_dim[query_idx] * data_dim[data_idx]
                    for query_dim, data_dim in zip(
                        query_tree.points.T, data_tree.points.T
                    )
                )
                vec_ids, pair_idx = data_tree.ids_at(data_idx, k + 1)
                order = np.lexsort((vec_ids, -scores[pair_idx], inverse_idx[pair_idx]))
                offsets = find_run_offsets(inverse_idx[pair_idx][order])

                query_ids, point_idx = query_tree.ids_at(query_points)
                n_top = np.minimum(np.diff(offsets), k + 1)[point_idx]
                top_idx = order[concat_ranges(offsets[point_idx], n_top)]
                query_ids = np.repeat(query_ids, n_top)
                candidates = pa.record_batch(
                    {
                        "query_id": query_ids,
                        "vec_id": vec_ids[top_idx],
                        "score": scores[pair_idx][top_idx],
                    }
                )
                yield candidates.filter(query_ids != vec_ids[top_idx])
