import zlib

import numpy as np
import pytest

from foldwise.llm.corpus import read_corpus
from foldwise.llm.ftrl import FtrlOptimiser
from foldwise.llm.queries import toxicity_scores
from foldwise.llm.toxicity import ToxicityModel
from foldwise.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_ftrl_update_matches_hand_computed_values():
    optimiser = FtrlOptimiser(alpha=2, beta=1, l1=0.3, l2=0.25)
    z = np.zeros(3)
    n = np.zeros(3)
    optimiser.learn(z, n, np.array([0, 2]), np.array([1.0, 0.5]), label=1)
    assert (z.tolist(), n.tolist()) == ([-0.5, 0, -0.25], [0.25, 0, 0.0625])
    assert optimiser.weights(z, n) == pytest.approx([0.2, 0, 0])


def test_predicts_held_out_labels(spark, data_dir):
    rows = (
        toxicity_scores(spark, data_dir)
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    clean_preds, toxic_preds = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) <= 0.02 and np.mean(toxic_preds) >= 0.6


def test_learns_toxic_word_combinations(spark):
    # "red ... herring" is a synthetic toxic phrase. Non-toxic texts contain both words, but far apart.
    texts = [
        (
            f"{generate_text(seed, 30)} red {generate_text(-seed, 1)} herring"
            if seed % 4 == 0
            else f"herring {generate_text(seed, 31)} red"
        )
        for seed in range(1500)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(1500)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (-1, 1),
    ]
    docs_df = documents(spark, [*texts, None, texts[1]], [*range(1500), 3, 1])
    model = ToxicityModel.fit(
        with_conflicting_columns(docs_df, "toxic", "draw"),
        create_small_df(spark, labels, LABELS_SCHEMA),
        700,
    )
    assert len(model.features) < 200

    unseen_texts = [
        *EDGE_CASE_TEXTS,
        "a herring is not red",
        "you RED old herring",
        generate_text(0, 200_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, unseen_texts), "score")
    assert sorted(model.keep_clean(docs_df).collect()) == [
        row for row in sorted(docs_df.collect()) if row.doc_id != 9
    ]
    assert model.keep_clean(documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(3, 1)], [(0, 0), (1, 1)]])
def test_keeps_all_documents_when_training_data_is_insufficient(spark, labels):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert ToxicityModel.fit(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA)
    ).keep_clean(docs_df).count() == len(EDGE_CASE_TEXTS)
