"""Find cliques in large groups of near-duplicates without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so all sets within half the distance threshold of a common
centre form a clique. The centre of each large hub is computed by majority vote over a sample of its sets. Any
centre yields a valid clique; a poor one only yields a smaller clique and leaves more sets to be compared in tiles.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from foldwise.llm.batches import flatten_binary_array
from foldwise.llm.scratch import Store

_CENTRE_SAMPLE_SIZE = 32


def with_cliques(
    sets: DataFrame, percent: int, hub_size_threshold: int, store: Store
) -> DataFrame:
    """Add a `clique` column to `(item_id, n_shingles, shared, hubs)` rows.

    Sets in the same clique are guaranteed to meet the similarity threshold; null means unknown. Each set is
    compared with the centre of its largest hub, provided that hub has more than `hub_size_threshold` sets.
    """
    assignments = sets.select("item_id", explode("hubs").alias("clique"))
    large_hubs = store(
        assignments.groupBy("clique")
        .agg(count("*").alias("n_seats"))
        .filter(col("n_seats") > hub_size_threshold)
    )
    if large_hubs.isEmpty():
        return sets.withColumn("clique", lit(None).cast("long"))
    primary_hubs = (
        assignments.join(large_hubs, "clique")
        .groupBy("item_id")
        .agg(F.max(struct("n_seats", "clique")).alias("home"))
    )
    candidates = store(
        sets.join(primary_hubs, "item_id").select(
            "item_id", "n_shingles", "shared", "home.*"
        )
    )
    sample = candidates.filter(
        pmod(xxhash64("item_id"), "n_seats") < _CENTRE_SAMPLE_SIZE
    )
    centres = store(
        sample.groupBy("clique").applyInArrow(
            _compute_majority_centre, "clique long, centre binary"
        )
    )

    sizes = col("n_shingles"), octet_length("centre") / 8
    size_filtered = candidates.join(centres, "clique").filter(
        200 * least(*sizes) >= (100 + percent) * greatest(*sizes)
    )
    members = store(
        size_filtered.mapInArrow(
            partial(_check_centre_similarity, percent), "item_id long, clique long"
        )
    )
    return sets.join(members, "item_id", "left")


def clique_links(sets: DataFrame, store: Store) -> DataFrame:
    """Return `(node, parent, partners)` for each clique member.

    `parent` is the smallest id in the clique, and `partners` is the sum of the other members' `copies`.
    """
    members = store(
        sets.filter("clique is not null").select("item_id", "clique", "copies")
    )
    totals = store(
        members.groupBy("clique").agg(
            F.min("item_id").alias("parent"), F.sum("copies").alias("total")
        )
    )
    return members.join(totals, "clique").selectExpr(
        "item_id AS node", "parent", "total - copies AS partners"
    )


def _compute_majority_centre(voters: pa.Table) -> pa.Table:
    """Return the shingles that occur in more than half of the sampled sets."""
    shingles, counts = np.unique(
        flatten_binary_array(voters["shared"].combine_chunks())[0].view(np.uint64),
        return_counts=True,
    )
    return pa.table(
        {
            "clique": voters["clique"][:1],
            "centre": [shingles[2 * counts > voters.num_rows].tobytes()],
        }
    )


def _check_centre_similarity(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def intersection_size(*packed_sets: pa.Scalar) -> int:
        return len(
            np.intersect1d(
                *(np.frombuffer(packed.as_py(), np.uint64) for packed in packed_sets),
                assume_unique=True
            )
        )

    for batch in batches:
        intersection = np.fromiter(
            map(intersection_size, batch["shared"], batch["centre"]), np.int64
        )
        union = (
            batch["n_shingles"].to_numpy()
            + np.diff(flatten_binary_array(batch["centre"])[1]) // 8
            - intersection
        )
        yield batch.select(["item_id", "clique"]).filter(
            200 * intersection >= (100 + percent) * union
        )
