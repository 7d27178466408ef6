import duckdb
import numpy as np
import pytest

from foldwise.llm.cover_tree import CoverTree, find_candidate_pairs
from foldwise.llm.queries import nearest_vectors
from foldwise.llm.top_k import NEAREST_VECTORS_SQL, quantise_embedding, find_top_k
from foldwise.workspace import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        neighbour_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids[:k], 1)
        )


@pytest.mark.parametrize(
    "width, spread", [(2, 2), (3, 1000), (40, 10**8)], ids=["ties", "prunable", "huge"]
)
def test_top_k_matches_brute_force(spark, width, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (600, width))
    vectors[::3] = vectors[0]
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_top_k(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 4, block_rows=250
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(vectors, range(0, 600, 2), 4)
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("CartesianProduct", "NestedLoopJoin")
    )


def test_search_prunes_entire_subtrees(monkeypatch):
    points = np.random.default_rng(1).integers(-(10**4), 10**4, (4000, 2))
    data_tree = CoverTree.build(np.arange(4000), points)
    query_tree = CoverTree.build(np.arange(20), points[:20] // 100 + 5000)
    visited, original_below = [], CoverTree.below
    monkeypatch.setattr(
        CoverTree,
        "below",
        lambda tree, nodes: visited.append(original_below(tree, nodes)) or visited[-1],
    )
    assert (
        sum(
            len(queries)
            for queries, _ in find_candidate_pairs(query_tree, data_tree, 3)
        )
        >= 60
    )
    assert len(np.unique(np.concatenate(visited))) < len(data_tree.centre) / 10


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.3]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (3, [-1.0]),
        (None, [9.0]),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("inf")]),
        (8, [3e38]),
        (9, [1e12]),
    ]
    embeddings_df = create_small_df(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = with_conflicting_columns(
        embeddings_df.withColumn("vector", quantise_embedding("embedding", 2)),
        "block",
        "score",
    )
    result_df = find_top_k(vectors_df.filter("vec_id in (0, 4, 6)"), vectors_df, 10)
    assert sorted(result_df.collect()) == [(0, 1, 1, 8), (0, 2, 2, 0), (0, 3, 3, -2)]
    empty_df = create_small_df(spark, [], VECTORS_SCHEMA)
    assert (
        find_top_k(empty_df, vectors_df, 3).collect()
        == find_top_k(vectors_df, empty_df, 3).collect()
        == []
    )


def test_sample_nearest_vectors_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        assert_same_rows(
            nearest_vectors(spark, data_dir),
            conn.sql(NEAREST_VECTORS_SQL).to_arrow_table(),
        )
