import random
import re
from collections import Counter, defaultdict

import pytest

from foldwise.llm.repeats import remove_repeats, find_repeat_occurrences, strip_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    replace_random_words,
)


def brute_force_deduplicate(texts, min_length):
    """Return `(n_bytes, spans, kept)` per text, finding duplicates by counting every `min_length`-byte window."""
    texts = [(text or "").encode() for text in texts]
    windows = [
        [
            text[start : start + min_length]
            for start in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    results = []
    for text, text_windows in zip(texts, windows):
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(text_windows):
            if counts[window] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                len(text),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


def collect_dedup_results(df):
    return [
        (row.n_bytes, [tuple(span) for span in row.spans], row.kept)
        for _, row in sorted(collect_by_id(df).items())
    ]


def test_remove_repeats_matches_brute_force(spark):
    passage = generate_text("passage", 60)
    base = generate_text("base", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        "a" * 200,
        "b" * 201,
        "é€" * 300,
        "\0" * 150 + "x" + "\0" * 260,
    ]
    texts += [
        f"{generate_text(seed, seed * 7)} {passage} {generate_text(-seed - 1, 90 - seed * 3)}"
        for seed in range(30)
    ]
    texts += [replace_random_words(base, 6, seed) for seed in range(20)]
    texts += [
        f"{delimiter}{generate_text(size, 60)[:size]}{delimiter}"
        for size in (199, 200, 201)
        for delimiter in "<>"
    ]
    texts += [f"{generate_text('long', 40_000)} {passage} {generate_text('long', 100)}"]
    assert collect_dedup_results(
        remove_repeats(documents(spark, texts))
    ) == brute_force_deduplicate(texts, 200)


@pytest.mark.parametrize(
    ("min_length", "crowd"), [(14, 2048), (14, 2)], ids=["whole", "crowded"]
)
def test_dense_repeats_match_brute_force(spark, min_length, crowd):
    rng = random.Random(3)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(90))) for _ in range(60)]
    assert collect_dedup_results(
        remove_repeats(documents(spark, texts), min_length, crowd)
    ) == brute_force_deduplicate(texts, min_length)


def test_repeat_groups_are_maximal_and_include_all_occurrences(spark):
    long_text = generate_text("shared", 300)
    passage = generate_text("passage", 150)
    substring = long_text[700:905]
    texts = [
        f"A{long_text}B",
        f"CC{long_text}D",
        f"EEE{substring}F",
        f"G{passage}H{passage}I",
        f"JJ{passage}",
        generate_text("alone", 100),
    ]
    groups = defaultdict(list)
    for row in find_repeat_occurrences(documents(spark, texts)).collect():
        groups[row.repeat_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert sorted(
        (length, count, sorted(occurrences))
        for (_, length, count), occurrences in groups.items()
    ) == [
        (205, 3, [(0, 701), (1, 702), (2, 3)]),
        (len(passage), 3, [(3, 1), (3, len(passage) + 2), (4, 2)]),
        (len(long_text), 2, [(0, 1), (1, 2)]),
    ]


def test_strip_repeats_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text("passage", 60)
    duplicate = generate_text("copied", 60)
    # In UTF-8, é and ũ share their last byte, and é and è share their first byte.
    texts = [
        f"one é{passage}é two",
        f"three ũ{passage}è four",
        duplicate,
        duplicate,
        None,
        "",
        "clean",
        "same id",
    ]
    docs_df = documents(spark, texts, [1, None, 3, 3, 4, 5, 6, 1])
    docs_df = with_conflicting_columns(
        docs_df, "owner", "row", "spans", "data", "is_whole"
    )
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.columns == docs_df.columns
    expected = [
        (1, "one  two"),
        (None, "three  four"),
        (4, None),
        (5, ""),
        (6, "clean"),
        (1, "same id"),
    ]
    assert Counter(tuple(row)[:2] for row in stripped_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
