import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm.corpus import read_corpus, vocabulary_path
from foldwise.llm.packing import pack_pieces, assemble_sequences
from foldwise.llm.packing_plan import build_linear_groups, plan_slots
from foldwise.llm.queries import packed_documents
from foldwise.llm.token_pieces import tokenize_into_pieces
from foldwise.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def n_sequences(placements, capacity):
    """Count sequences, asserting that `(sequence, offset, length)` placements are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence] and offset + length <= capacity
        sequence_lengths[sequence] += length
    return len(sequence_lengths)


def expand_slots(slots):
    for slot in slots:
        for sequence, position in (
            divmod(n, slot.per_sequence) for n in range(slot.n_pieces)
        ):
            yield slot.first_sequence + sequence, slot.first_offset + position * slot.length, slot.length


def expected_pieces(texts, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)), st.integers(1, 12))
def test_plan_assigns_each_piece_exactly_once(counts, n_groups):
    slots = plan_slots(counts, 40, n_groups)
    ranks = sorted(
        (slot.length, slot.first_rank + n)
        for slot in slots
        for n in range(slot.n_pieces)
    )
    assert ranks == sorted(
        (length, rank) for length, count in counts.items() for rank in range(count)
    )
    n_sequences(expand_slots(slots), 40)


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    groups = build_linear_groups({90: 1, 80: 4, 70: 1, 60: 3}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 2), (70, 1)],
        60: [(60, 3)],
    }


def test_configuration_packing_uses_fewer_sequences_than_best_fit():
    # Best-fit packing pairs the length-40 pieces and needs 350 sequences.
    assert n_sequences(expand_slots(plan_slots({40: 300, 30: 600}, 100)), 100) == 300
    assert len(plan_slots({40: 3 * 10**12, 30: 6 * 10**12, 1: 10**12}, 100)) < 20


@pytest.mark.parametrize(
    "vocabulary, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, vocabulary, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b. it's,'s x.́ J̌ e ́ ΟΔΟΣ. İ \xa0 \x1c",
        "a " * 63,
    ]
    texts += ["a " * 64, generate_text(0, 5000), "z" * 500]
    actual = tokenize_into_pieces(
        documents(spark, texts), vocabulary_path(vocabulary), 64, 1, by_word
    ).collect()
    assert sorted(map(tuple, actual)) == list(
        expected_pieces(enumerate(texts), vocabulary, 64)
    )


def test_packs_every_row_without_overlap(spark, either_route):
    rows = [
        (None if n % 50 == 0 else n // 2, 0, 7 if n % 3 == 0 else 1 + n * n % 32)
        for n in range(600)
    ]
    pieces_df = with_conflicting_columns(
        create_small_df(spark, rows, PIECES_SCHEMA), "row", "rank", "offset", "salt"
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "binary(repeat('x', int(length))) as ids"), 32
    )
    actual = packed_df.collect()
    assert Counter(row[:3] for row in actual) == Counter(rows) and {
        row.rank for row in actual
    } == {"clash"}
    sequence_count = n_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 32
    )
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == sequence_count and sum(
        len(row.ids) for row in sequences
    ) == sum(row[2] for row in rows)


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(create_small_df(spark, [], PIECES_SCHEMA), 8).collect() == []
    with pytest.raises(ValueError):
        pack_pieces(create_small_df(spark, [(1, 0, 9)], PIECES_SCHEMA), 8)


def test_sample_document_packing_is_near_optimal(spark, tiny_dir):
    actual = sorted(packed_documents(spark, tiny_dir).collect())
    texts = sorted(
        read_corpus(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(texts, "word_bpe_49k.json", 4096)
    ]
    assert [row[:5] for row in actual] == expected
    sequence_count = n_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 4096
    )
    assert sequence_count <= sum(row.length for row in actual) / 4096 + 2
