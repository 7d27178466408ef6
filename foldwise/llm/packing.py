"""Bin-pack document pieces into fixed-capacity sequences using a single plan for the whole corpus.

Pieces of equal length are interchangeable. Spark counts pieces per length, `packing_plan` allocates slots for those
counts, and each piece is assigned to a slot by its rank among pieces of the same length.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from foldwise.llm.packing_plan import N_GROUPS, Slot, plan_slots
from foldwise.operators.skew import (
    get_group_row_limit,
    add_join_hint,
    get_shuffle_partitions,
)
from foldwise.workspace import materialize, create_small_df


def pack_pieces(
    pieces: DataFrame, capacity: int, n_groups: int = N_GROUPS
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence. Sequences are filled contiguously from 0.

    `pieces` must have `doc_id`, `piece` and `length` columns; a length outside 1 to `capacity` raises `ValueError`.
    Other columns are preserved, but existing `sequence_id` and `offset` columns are overwritten. Every row gets a
    unique position, even if its id is null or duplicated.
    """
    rows = materialize(
        pieces.select(col("length").cast("long"), struct("*").alias("row"))
    )
    counts = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    slots = plan_slots(counts, capacity, n_groups)
    plan = create_small_df(
        pieces.sparkSession, slots, ", ".join(f"{name} long" for name in Slot._fields)
    )

    slot_rank = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    joined = _rank_within_length(rows, counts).join(
        add_join_hint(plan, len(slots)), "length"
    )
    row = col("row").withField(
        "sequence_id", col("first_sequence") + floor(slot_rank / per_sequence)
    )
    row = row.withField(
        "offset", col("first_offset") + slot_rank % per_sequence * col("length")
    )
    return (
        joined.filter((slot_rank >= 0) & (slot_rank < col("n_pieces")))
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's packed `ids` in offset order and return `(sequence_id, ids, doc_ids, offsets)`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    ).alias("ids")
    metadata_cols = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", concatenated_ids, *metadata_cols)
    )


def _rank_within_length(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Assign each piece a zero-based rank among pieces of the same length.

    Frequent lengths are salted to avoid skew. Ranks in each salt bucket are offset by the size of earlier buckets.
    """
    spark = rows.sparkSession
    tokens_per_task = sum(
        length * n for length, n in counts.items()
    ) / get_shuffle_partitions(spark)
    rows_per_task = min(
        get_group_row_limit(spark), sum(counts.values()) / get_shuffle_partitions(spark)
    )
    salt_counts = [
        (length, math.ceil(n / min(rows_per_task, tokens_per_task / length)))
        for length, n in counts.items()
    ]
    salts = create_small_df(spark, salt_counts, "length long, n long")
    salt = pmod(xxhash64("row.doc_id", "row.piece"), "n")
    salted = rows.join(add_join_hint(salts, len(counts)), "length").select(
        "length", salt.alias("salt"), "row"
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    buckets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    return salted.join(buckets, ["length", "salt"]).select(
        "length", "row", (col("before") + local_rank - 1).alias("rank")
    )
