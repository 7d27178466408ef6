"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from foldwise.llm.batches import to_binary_array, flatten_list_array
from foldwise.llm.byte_bpe import BytePairCodec
from foldwise.llm.corpus import in_fold, read_corpus, vocabulary_path
from foldwise.llm.jaccard_join import cluster_similar_documents
from foldwise.llm.language_id import LanguageIdentifier
from foldwise.llm.license_templates import BASE_PHRASES
from foldwise.llm.licenses import scan_licenses
from foldwise.llm.packing import pack_pieces
from foldwise.llm.repeats import remove_repeats
from foldwise.llm.token_pieces import tokenize_into_pieces
from foldwise.llm.top_k import quantise_embedding, find_top_k
from foldwise.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from foldwise.operators.skew import ensure_min_parallelism

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on four fifths of the documents and predict every document's language.

    Returns one row per document: `doc_id`, `held_out`, `lang_pred`, `score` (the margin) and `rejected`.
    """
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    prediction = (
        LanguageIdentifier.fit(docs.filter(~held_out)).predict("text").alias("guess")
    )
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", "guess.*"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE, then decode the token ids.

    Returns one row per document: `doc_id`, `n_tokens`, and the SHA-256 of the ids and of the decoded bytes.
    """
    codec = BytePairCodec.from_file(
        vocabulary_path("byte_bpe_50k.tiktoken", vocabulary_dir)
    )

    # Spark runs this UDF in the same Python process as the encoder, so the ids are never copied to the JVM and back.
    @arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def decode_and_digest(encoded: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in (tokens.field("ids") for tokens in encoded):
            digests = map(
                _sha256,
                (to_binary_array(*flatten_list_array(ids)), codec.decode_array(ids)),
            )
            fields = [ids.value_lengths().cast(pa.int64()), *digests]
            yield pa.StructArray.from_arrays(
                fields, ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    digest_col = decode_and_digest(codec.encode("text")).alias("digested")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", digest_col)
        .select("doc_id", "digested.*")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` and `n_links`.
    """
    return cluster_similar_documents(read_corpus(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and summarize the result.

    Returns one row per document: its size, the number of bytes and spans removed, and the SHA-256 of the remainder.
    """
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens.

    Returns one row per piece: its position in the document, the CRC-32 of its ids, `sequence_id` and `offset`.
    """
    return pack_pieces(
        build_training_pieces(_read_documents(spark, data_dir), vocabulary_dir).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def build_training_pieces(
    docs: DataFrame, vocabulary_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with word-level BPE into pieces that fit a sequence, adding the CRC-32 of each piece's ids."""
    vocabulary = vocabulary_path("word_bpe_49k.json", vocabulary_dir)
    pieces = tokenize_into_pieces(
        docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding whose id is divisible by 100, find the top 10 other embeddings by inner product.

    Components are scaled by 1,024 and rounded down, so scores are exact. Returns one row per query and rank.
    """
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantise_embedding("embedding", 1024).alias("vector")
    )
    return find_top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses whose names or notices it contains.

    Returns one row per document. `n_base`, `first_word`, `last_word` and `base_labels` cover only the four base
    phrases. `labels` covers all templates, and `score` is the highest match score, or 0 if there is no match.
    """

    def join_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels and score every document.

    Returns one row per document: `doc_id`, `held_out`, `score` and `predicted` (1 if the score is at least 0.7).
    """
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_corpus(spark, data_dir, "documents"), "doc_id")


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values.to_pylist()], pa.string()
    )
