import random
import re
from itertools import combinations

import pytest

from foldwise.llm import jaccard_join
from foldwise.llm.components import components
from foldwise.llm.jaccard_join import (
    find_optimal_size_boundary,
    drop_near_duplicates,
    cluster_similar_documents,
)
from foldwise.llm.scratch import scratch_tables
from foldwise.llm.tiles import deal_tiles
from foldwise.workspace import find_paths, get_checkpoint_root, create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    replace_random_words,
)


def brute_force_components(texts, n_words=5, percent=80):
    """Return `(n_shingles, component_id, n_links)` per document ID using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - n_words, 0) + 1) if words else ()
        shingles[doc_id] = {tuple(words[start : start + n_words]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    n_links = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            n_links[left] += 1
            n_links[right] += 1
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(clusters[doc_id]), n_links[doc_id])
        for doc_id in shingles
    }


def collect_components(df):
    return {doc_id: tuple(row)[1:] for doc_id, row in collect_by_id(df).items()}


def make_mixed_corpus():
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "a b c",
        "A  b\nC",
        "a b c d",
        "É é 漢字 🙂".lower(),
    ]
    for seed, length in enumerate((9, 14, 30, 60, 200, 3000)):
        base = generate_text(seed, length)
        texts += [base, base.upper(), f"{base} more", f"less {base} more"]
        texts += [
            replace_random_words(base, 1 + length * variant // 400, variant)
            for variant in range(12)
        ]
    words = generate_text("chain", 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [generate_text(seed, 30, vocabulary=2) for seed in range(40)]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"boundary": 0, "block_items": 4, "chunk_bytes": 20_000},
        {"boundary": 58},
        {"boundary": 10**6},
    ],
    ids=["by_cost", "all_heavy_in_small_blocks", "both_kinds", "all_light"],
)
def test_jaccard_join_matches_brute_force(spark, options):
    texts = make_mixed_corpus()
    assert collect_components(
        cluster_similar_documents(documents(spark, texts), **options)
    ) == brute_force_components(dict(enumerate(texts)))


def test_supports_custom_shingle_size_and_threshold(spark):
    texts = [generate_text(seed, 3 + seed % 9, vocabulary=4) for seed in range(150)]
    clusters_df = cluster_similar_documents(
        documents(spark, texts), n_words=2, percent=51, boundary=5, block_items=16
    )
    assert collect_components(clusters_df) == brute_force_components(
        dict(enumerate(texts)), 2, 51
    )


def test_cliques_and_neighbouring_sets_match_brute_force(spark):
    # Two overlapping clusters, with variants ranging from well above to well below the similarity threshold.
    original = generate_text("crowd", 200)
    bases = (original, replace_random_words(original, 3, "rival"))
    texts = [
        replace_random_words(base, variant % 6, variant)
        for base in bases
        for variant in range(150)
    ]
    texts += texts[:40]
    assert collect_components(
        cluster_similar_documents(documents(spark, texts), block_items=16)
    ) == brute_force_components(dict(enumerate(texts)))


def test_counts_clique_links_without_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []

    def deal_tiles_spy(*args):
        tiles_df = deal_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "deal_tiles", deal_tiles_spy)
    base = generate_text("crowd", 60)
    clusters_df = cluster_similar_documents(
        documents(spark, [f"{base} copy{index}" for index in range(20_000)])
    )
    assert clusters_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 19_999, 20_000)
    ]
    assert tile_row_counts == [0]


def test_deduplication_uses_inclusive_threshold_and_keeps_one_document_per_cluster(
    spark,
):
    nine_words = "a b c d e f g h i"
    long_text = generate_text(0, 200_000)
    texts = [
        nine_words,
        "a b c d e f g h",
        "b c d e f g h",
        nine_words,
        "same id",
        None,
        nine_words,
        nine_words,
        long_text,
        f"{long_text} end",
    ]
    ids = [-5, 7, 8, -5, 9, 9, None, None, 20, 21]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "key", "row", "component_id", "chunk", "a.b"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (-5, nine_words),
        (8, "b c d e f g h"),
        (9, "same id"),
        (None, nine_words),
        (20, long_text),
    ]
    assert sorted(
        (tuple(row)[:2] for row in deduplicated_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows_and_cleans_up_scratch_tables(spark):
    existing_paths = find_paths(spark, f"{get_checkpoint_root(spark)}/scratch-*")
    assert cluster_similar_documents(documents(spark, [])).collect() == []
    assert (
        find_paths(spark, f"{get_checkpoint_root(spark)}/scratch-*") == existing_paths
    )


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(entries_per_shingle):
        rows = [
            (size, list(range(size // 5 + 2)), entries_per_shingle * (size // 5 + 2))
            for size in (20, 200, 2000)
        ]
        return find_optimal_size_boundary(
            create_small_df(
                spark, rows, "n_shingles long, prefix array<long>, list_entries double"
            )
        )

    assert [
        compute_boundary(2.0),
        compute_boundary(1e3),
        compute_boundary(1e4),
        compute_boundary(1e6),
    ] == [0, 21, 201, 2001]


def test_long_shuffled_path_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(300), 300)
    edges_df = create_small_df(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node long, parent long",
    )
    with scratch_tables(spark) as store:
        assert dict(components(edges_df, store).collect()) == dict.fromkeys(
            range(1, 300), 0
        )
