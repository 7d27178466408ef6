from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.edit_embedding import EditEmbedding
from foldwise.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    cluster_near_duplicates,
    near_duplicate_edit_distance,
    is_within_edit_distance,
)
from foldwise.workspace import create_small_df
from tests.llm.support import documents, generate_text, with_conflicting_columns


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(max_examples=400, deadline=None)
@given(
    st.text("ab", max_size=9),
    st.text("ab", max_size=9),
    st.integers(0, 6),
    st.sampled_from(["", "a" * 300]),
)
def test_edit_distance_check_matches_reference(left, right, limit, prefix):
    assert is_within_edit_distance(prefix + left, prefix + right, limit) == (
        edit_distance(left, right) <= limit
    )


def test_fingerprint_is_independent_of_batching():
    texts = ["", "é🙂", *(generate_text(seed, seed) for seed in range(100))]
    embedding = EditEmbedding(0)
    unbatched = np.concatenate(
        [embedding.fingerprints(pa.array([text])) for text in texts[::7]]
    )
    assert np.array_equal(embedding.fingerprints(pa.array(texts))[::7], unbatched)


def test_similarity_reflects_fraction_of_unchanged_text(spark):
    text = generate_text(0, 1000)
    unrelated_text = generate_text(1, 1000)
    long_text = generate_text(2, 60_000)
    midpoint = len(text) // 2
    cases = [
        (text, text, 1, 1, 0),
        (None, "", 1, 1, 0),
        (text, f"{text[:100]}🙂{text[100:]}", 0.8, 1, 1),
        (text, text[:midpoint] + unrelated_text[:midpoint], 0.35, 0.65, None),
        (
            long_text,
            long_text[: len(long_text) // 2] + generate_text(3, 30_000),
            0.35,
            0.65,
            None,
        ),
        (text, unrelated_text, 0, 0.15, None),
    ]
    pairs_df = create_small_df(
        spark, cases, "a string, b string, low double, high double, edits int"
    )
    fingerprints_df = pairs_df.withColumns(
        {"pa": fingerprint("a"), "pb": fingerprint("b")}
    )
    result_df = fingerprints_df.select(
        "low",
        "high",
        "edits",
        fingerprint_similarity("pa", "pb"),
        near_duplicate_edit_distance(("a", "b"), ("pa", "pb")),
    )
    for (
        low,
        high,
        expected_distance,
        similarity,
        actual_distance,
    ) in result_df.collect():
        assert low <= similarity <= high and actual_distance == expected_distance


def test_clusters_near_duplicates_and_separates_unrelated_texts(spark):
    originals = [generate_text(seed, 400) for seed in range(6)]
    texts = [
        f"{text[: 300 * variant]}x{text[300 * variant :]}"
        for text in originals
        for variant in range(6)
    ]
    ids = [*range(36), 36, 37, 0, None]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None, "", texts[0], texts[7]], ids), "item_id", "root"
    )
    expected = [*((doc_id, doc_id // 6 * 6) for doc_id in range(38)), (0, 0), (None, 6)]
    assert Counter(
        map(tuple, cluster_near_duplicates(docs_df, block_items=3).collect())
    ) == Counter(expected)
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
