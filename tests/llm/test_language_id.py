import zlib

import pytest
from pyspark.sql.functions import col

from foldwise.llm.corpus import read_corpus, sample_per_class
from foldwise.llm.language_id import LanguageIdentifier
from foldwise.llm.queries import document_languages
from foldwise.workspace import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns

ENGLISH = (
    "the weather was rather cold that morning and nobody wanted to leave their house"
)
GERMAN = "das wetter war ziemlich kalt an diesem morgen und niemand wollte sein haus verlassen"
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def test_identifies_language_of_held_out_documents(spark, data_dir):
    rows = (
        document_languages(spark, data_dir)
        .join(read_corpus(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == row.lang and not row.rejected for row in held_out
    ) >= 0.98 * len(held_out)


def test_rejects_low_margin_predictions_and_texts_without_letters(spark):
    rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, GERMAN, "de"),
        (3, None, "fr"),
        (4, "ignored", None),
    ]
    identifier = LanguageIdentifier.fit(create_small_df(spark, rows, LABELLED_SCHEMA))
    expected = {
        "NOBODY!! WANTED!! WEATHER!!": ("en", False),
        f"{GERMAN} " * 20_000: ("de", False),
        "ξένη γλώσσα": ("de", True),
        "12 + 34 🙂": ("und", True),
        "": ("und", True),
        None: ("und", True),
    }
    docs_df = with_conflicting_columns(
        documents(spark, list(expected)), "score", "rejected"
    )
    predictions = docs_df.select("text", identifier.predict("text")).collect()
    assert {
        text: (prediction.lang_pred, prediction.rejected)
        for text, prediction in predictions
    } == expected
    assert (
        sorted(identifier.keep_identified(docs_df).collect())
        == sorted(docs_df.collect())[:2]
    )


@pytest.mark.parametrize("rows, name", [([], "und"), ([(1, ENGLISH, "en")], "en")])
def test_model_with_at_most_one_language_keeps_all_texts_with_letters(
    spark, rows, name
):
    identifier = LanguageIdentifier.fit(create_small_df(spark, rows, LABELLED_SCHEMA))
    identified_df = identifier.keep_identified(documents(spark, EDGE_CASE_TEXTS))
    assert sorted(
        identified_df.select(
            "doc_id", identifier.predict("text")["lang_pred"]
        ).collect()
    ) == [(doc_id, name) for doc_id in (3, 5, 6, 7)]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).select(
        col("id").alias("doc_id"), (col("id") < 5).cast("string").alias("lang")
    )
    first_sample, second_sample = (
        sorted(
            sample_per_class(
                df.repartition(n_partitions), "lang", {"true": 5, "false": 2995}, 50
            ).collect()
        )
        for n_partitions in (2, 7)
    )
    assert first_sample == second_sample and len(first_sample) == 55
