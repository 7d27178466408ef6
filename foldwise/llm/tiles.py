"""Co-locate items that share a signature in bounded-size tiles, without enumerating candidate pairs.

A signature's *hub* is its smallest item id, and each item is replicated once for each of its hubs.
Similar items share most of their signatures, so they have few hubs regardless of how many signatures they have.
A hub's items are hash-partitioned into blocks, and each pair of blocks forms a tile. The exception is a clique,
whose items are already known to be connected: its blocks are paired only with blocks outside the clique.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from foldwise.llm.batches import rebatch_by_group
from foldwise.llm.scratch import Store
from foldwise.operators.skew import get_shuffle_partitions

BLOCK_ITEMS = 512
BLOCK_BYTES = 4 << 20
TILE_KEYS = ("hub", "low_block", "high_block")


def assign_items_to_hubs(
    items: DataFrame, signatures: DataFrame, store: Store
) -> DataFrame:
    """Return the `items` that share a signature, with a `hubs` array added. `signatures` holds `(item_id, signature)`."""
    id_ranges = signatures.groupBy("signature").agg(
        F.min("item_id").alias("hub"), F.max("item_id").alias("last")
    )
    hubs = store(id_ranges.filter("hub < last").drop("last"))
    item_hubs = (
        signatures.join(hubs, "signature")
        .groupBy("item_id")
        .agg(collect_set("hub").alias("hubs"))
    )
    return store(items.join(item_hubs, "item_id"))


def deal_tiles(
    items_with_hubs: DataFrame,
    item_bytes: Column,
    store: Store,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Replicate the output of `assign_items_to_hubs` into tiles, adding the `TILE_KEYS` and `block` columns.

    Each partition is sorted by tile and `item_id`. `item_bytes` is the size of an item. Two items with a common
    hub are guaranteed to share a tile unless they have the same non-null `clique` value.
    """
    assignments = items_with_hubs.withColumn("hub", explode("hubs"))
    large_hubs = store(_find_large_hubs(assignments, item_bytes, block_items))
    n_outer = coalesce("n_outer", lit(1))
    n_inner = coalesce("n_inner", lit(0))
    is_inner = col("clique") == col("inner_clique")
    item_hash = xxhash64("item_id")
    return (
        assignments.join(large_hubs, "hub", "left")
        .withColumn("n_met", when(is_inner, n_outer).otherwise(n_outer + n_inner))
        .filter("n_met > 0")
        .withColumn(
            "block",
            when(is_inner, n_outer + pmod(item_hash, n_inner)).otherwise(
                pmod(item_hash, n_outer)
            ),
        )
        .withColumn("other", explode(sequence(lit(0), col("n_met") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(*items_with_hubs.columns, *TILE_KEYS, "block")
        .repartition(get_shuffle_partitions(items_with_hubs.sparkSession), *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "item_id")
    )


def iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile from a single partition of the `deal_tiles` output."""
    for batch, offsets in rebatch_by_group(batches, TILE_KEYS):
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield batch[start:stop]


def _find_large_hubs(
    assignments: DataFrame, item_bytes: Column, block_items: int
) -> DataFrame:
    """Return the hubs that need multiple blocks: `n_inner` for the largest clique and `n_outer` for the other items."""

    def count_blocks(n_items: Column, n_bytes: Column) -> Column:
        return ceil(
            greatest(n_items / block_items, least(n_items, n_bytes / BLOCK_BYTES))
        )

    clique_stats = assignments.groupBy("hub", "clique").agg(
        count("*").alias("n"), F.sum(item_bytes).alias("size")
    )
    largest_clique = F.max(
        when(col("clique").isNotNull(), struct("n", "size", "clique"))
    ).alias("largest")
    hub_stats = clique_stats.groupBy("hub").agg(
        F.sum("n").alias("n"), F.sum("size").alias("size"), largest_clique
    )
    inner_count = zeroifnull("largest.n")
    inner_bytes = zeroifnull("largest.size")
    return hub_stats.filter(count_blocks(col("n"), col("size")) > 1).select(
        "hub",
        col("largest.clique").alias("inner_clique"),
        count_blocks(inner_count, inner_bytes).alias("n_inner"),
        count_blocks(col("n") - inner_count, col("size") - inner_bytes).alias(
            "n_outer"
        ),
    )
