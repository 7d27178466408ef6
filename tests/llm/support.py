"""Helpers for building small test corpora. All text is synthetic."""

import random

from foldwise.workspace import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 345",
    "É é 漢字 🙂",
    "nul\x00byte",
    "It's  we'll\r\n\r\n'RE",
]


def documents(spark, texts, ids=None):
    """Create a two-partition DataFrame of documents, numbered from 0 unless `ids` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(2)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' as `{name}`" for name in names))


def generate_text(seed, n_words, vocabulary=5000):
    """Generate a string of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text, n_changes, seed):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
