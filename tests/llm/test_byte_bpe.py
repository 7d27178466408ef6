import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.batches import flatten_binary_array
from foldwise.llm.byte_bpe import BytePairCodec
from foldwise.llm.corpus import read_corpus, vocabulary_path
from foldwise.llm.piece_cache import PieceCache
from foldwise.llm.pretokenize import Automaton, Splitter
from foldwise.llm.queries import token_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# The pre-tokenization regex for this vocabulary.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPLITTER = Splitter()


@pytest.fixture(scope="module")
def ranks():
    with open(vocabulary_path("byte_bpe_50k.tiktoken"), "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("' \n\xa0stmdrvelS1.é漢🙂", max_size=12), max_size=20))
def test_splitter_matches_reference_regex(texts):
    data, offsets = flatten_binary_array(pa.array(texts, pa.string()))
    bounds = SPLITTER.piece_bounds(data, offsets)
    pieces = [
        data[start:end].tobytes().decode() for start, end in zip(bounds, bounds[1:])
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_scan_supports_non_synchronizing_automaton():
    symbols = np.random.default_rng(0).integers(0, 2, 1000, np.uint8)
    assert (
        Automaton(3, 2, lambda state, symbol: (state + symbol) % 3).scan(symbols)
        == symbols.cumsum() % 3
    ).all()


def test_token_ids_match_tiktoken_for_contractions_and_all_unicode_planes(
    ranks, expected_ids
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("''  stmdrvellx\n\xa01.é", k=rng.randrange(14)))
        for _ in range(10_000)
    ]
    texts += [
        f"a{chr(code)}'s 1{chr(code)} "
        for code in range(0, 0x110000, 61)
        if not 0xD800 <= code < 0xE000
    ]
    encoded = BytePairCodec(ranks).encode_arrays(iter([pa.array(texts)]))
    assert [ids for batch in encoded for ids in batch.field("ids").to_pylist()] == list(
        map(expected_ids, texts)
    )


def test_full_cache_still_encodes_all_pieces():
    cache = PieceCache(
        lambda pieces: [np.int32(len(piece)).tobytes() for piece in pieces.to_pylist()],
        entries=1,
    )
    for _ in range(2):
        assert cache.ids(pa.array([b"a", b"bb", b"a", b"ccc"]))[0].tolist() == [
            1,
            2,
            1,
            3,
        ]


def test_edge_case_texts_round_trip_with_correct_offsets(spark, ranks, expected_ids):
    codec = BytePairCodec(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "<|endoftext|>",
        "=" * 5001,
        "ab" * 3000,
        " " * 300,
        generate_text(0, 250_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "offsets"
    )
    encoded_df = docs_df.select("text", codec.encode("text").alias("tokens"))
    rows = encoded_df.select(
        "text", "tokens.*", codec.decode("tokens.ids").alias("decoded")
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.ids == expected_ids(row.text or "")
            and row.decoded == (row.text or "").encode()
        )
        assert (
            row.offsets
            == np.cumsum([0, *map(token_lengths.get, row.ids)])[:-1].tolist()
        )
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_sample_document_digests_match_reference(spark, tiny_dir, expected_ids):
    actual = collect_by_id(token_round_trip(spark, tiny_dir))
    for doc in read_corpus(spark, tiny_dir, "documents").collect():
        ids = np.array(expected_ids(doc.text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, doc.text.encode())
        )
        assert actual[doc.doc_id] == (doc.doc_id, len(ids), *digests)
