"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. A stage consumes the
previous stage's output, and all but the last preserve the columns of `docs`. The first stage drops null and empty
texts, and the third drops duplicate rows; a stage that receives such rows anyway handles them as documented by its
operator. Empty input produces empty output.

Each stage lowers the session's Arrow batch size unless it is already configured. `run` restores that setting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from foldwise.llm.batches import (
    BATCH_BYTES_CONF_KEY,
    get_max_batch_bytes,
    configure_arrow_batch_size,
)
from foldwise.llm.corpus import in_fold, read_corpus
from foldwise.llm.jaccard_join import drop_near_duplicates
from foldwise.llm.language_id import LanguageIdentifier
from foldwise.llm.packing import pack_pieces
from foldwise.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from foldwise.llm.repeats import strip_repeats
from foldwise.llm.toxicity import ToxicityModel
from foldwise.operators.skew import ensure_min_parallelism
from foldwise.workspace import resolve_job_dir, settings


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose compression-based language identification is ambiguous."""
    configure_arrow_batch_size(spark)
    identifier = LanguageIdentifier.fit(docs.filter(~in_fold(0, 5)))
    return identifier.keep_identified(ensure_min_parallelism(docs, "doc_id"))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    configure_arrow_batch_size(spark)
    labels = read_corpus(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    model = ToxicityModel.fit(read_corpus(spark, sf_dir, "documents"), labels)
    return model.keep_clean(ensure_min_parallelism(docs, "doc_id"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates (five-word shingles, Jaccard threshold 0.8), keeping each group's lowest id."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that still occurs more than once, and drop documents left empty."""
    configure_arrow_batch_size(spark)
    stripped = strip_repeats(ensure_min_parallelism(docs, "doc_id"))
    return (
        stripped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else stripped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a 4,096-token sequence."""
    configure_arrow_batch_size(spark)
    return pack_pieces(
        build_training_pieces(ensure_min_parallelism(docs, "doc_id")), SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_non_toxic),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet under the stage's name."""
    job_dir = resolve_job_dir(spark, "corpus", output_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    with settings(spark, {BATCH_BYTES_CONF_KEY: get_max_batch_bytes(spark)}):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{job_dir}/{name}")
            docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs
