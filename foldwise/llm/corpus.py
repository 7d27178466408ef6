"""Helpers for reading corpus tables, locating vocabulary files, and deterministic splitting and sampling."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    lit,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)

_HASH_RANGE = 1 << 52


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables from `<data_dir>/<name>.parquet`:

    - `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
    - `labels`: `doc_id`, `toxic`
    - `embeddings`: `vec_id`, `embedding`
    - `conversations`: `conv_id`, `turn`, `role`, `text`
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def owner() -> Column:
    """Return a join key that matches results to their source row, even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("owner")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_per_class(
    df: DataFrame, label_col: str, class_sizes: dict, max_per_class: int
) -> DataFrame:
    """Sample up to `max_per_class` rows from each class in `class_sizes`, a map of approximate row counts.

    Rows are selected by a hash of `doc_id` and numbered from 1 in `draw`. A hash threshold downsamples large
    classes to about twice their quota before the shuffle.
    """
    unit_hash = pmod(xxhash64("doc_id"), lit(_HASH_RANGE)) / _HASH_RANGE
    fractions = create_map(
        *(
            lit(x)
            for label, size in class_sizes.items()
            for x in (label, 2 * max_per_class / size)
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(label_col).orderBy(unit_hash, *df.columns)
    )
    downsampled = df.filter(unit_hash < try_element_at(fractions, col(label_col)))
    return downsampled.withColumn("draw", row_number).filter(
        col("draw") <= max_per_class
    )
