import re
from collections import Counter

from foldwise.llm.corpus import read_corpus
from foldwise.llm.license_templates import BASE_PHRASES
from foldwise.llm.licenses import scan_licenses
from foldwise.llm.queries import license_mentions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = [
        (label, phrase.lower().encode().split()) for label, phrase in BASE_PHRASES
    ]
    matches = [
        (i, label)
        for label, tokens in phrases
        for i in range(len(words))
        if words[i : i + len(tokens)] == tokens
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_base_phrase_positions_match_brute_force(
    spark, tiny_dir, tmp_path, either_route
):
    texts = [row.text for row in read_corpus(spark, tiny_dir, "documents").collect()]
    texts += [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by\ncc cc by by",
        "mit licensed, émit license, MIT\x00LICENSE",
        "apache",
    ]
    texts += [
        "license",
        "gnu general private license general public license",
        f"{generate_text(0, 200_000)} Apache License",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(license_mentions(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in actual] == list(map(brute_force, texts))
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all(row.score == bool(row.labels) for row in actual)


def test_matches_edited_notice_across_alignment_diagonals(spark):
    words = [f"n{index}" for index in range(30)]
    edited = [
        *words[:8],
        "extra",
        "words",
        *words[8:15],
        *words[16:23],
        "other",
        *words[24:],
    ]
    texts = [["lead", "in", *edited], words * 2, words[:20], words[15:] + words[:15]]
    actual = collect_by_id(
        scan_licenses(
            documents(spark, [" ".join(text) for text in texts]),
            [("own", " ".join(words))],
        )
    )
    assert [
        [tuple(match) for match in actual[doc_id].matches] for doc_id in range(4)
    ] == [
        [(2, 31, 0, "own", 28 / 31)],
        [(0, 30, 0, "own", 1.0), (30, 30, 0, "own", 1.0)],
        [],
        [],
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = documents(
        spark, ["cc by", "cc by", "none", "mit license"], [1, 1, 1, None]
    )
    actual = scan_licenses(
        with_conflicting_columns(docs_df, "owner", "bands", "matches")
    ).collect()
    assert Counter((row.doc_id, len(row.matches)) for row in actual) == {
        (1, 1): 2,
        (1, 0): 1,
        (None, 1): 1,
    }
    assert scan_licenses(documents(spark, [])).collect() == []
