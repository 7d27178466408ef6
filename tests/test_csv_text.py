import csv
import io
import itertools
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, when

from foldwise.functions.arrays import all_finite
from foldwise.functions.csv_text import number_list, split_quoted, to_number, to_numbers
from foldwise.workspace import create_small_df
from tests.awkward_data import INVALID_CELLS, VALID_CELLS


def apply(spark, column_fn, texts):
    df = create_small_df(spark, enumerate(texts), "place int, text string")
    return [
        row[1] for row in sorted(df.select("place", column_fn(col("text"))).collect())
    ]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for size in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=size)
    ]


def parse_rfc4180_fields(line):
    """Split a line into fields with an RFC 4180 state machine. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"':
            if state == "plain":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def parse_finite_number(cell):
    try:
        number = float(cell)
    except ValueError:
        return None
    return (
        number
        if math.isfinite(number) and set(cell) <= set("0123456789eE+-. ")
        else None
    )


def test_split_quoted_matches_reference_parser_on_short_lines(spark):
    lines = generate_all_strings('a," ', 6)
    assert apply(spark, split_quoted, lines) == [
        parse_rfc4180_fields(line) for line in lines
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text(st.characters(codec="utf-8", exclude_characters="\r\n")), min_size=1
        ),
        min_size=1,
    )
)
def test_csv_fields_round_trip(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    assert apply(spark, split_quoted, buffer.getvalue().split("\n")[:-1]) == rows


def test_long_quoted_line_does_not_cause_stack_overflow(spark):
    line = ",".join(['"a""b"'] * 50_000 + ['"' + '""' * 50_000 + '"'])
    assert apply(spark, split_quoted, [line, line + '"']) == [
        ['a"b'] * 50_000 + ['"' * 50_000],
        None,
    ]


@pytest.mark.parametrize(
    "read",
    [
        to_number,
        lambda cell: when(
            all_finite(to_numbers(array(cell))), to_numbers(array(cell))[0]
        ),
        lambda cell: when(
            all_finite(number_list(cell)["values"]), number_list(cell)["total"]
        ),
    ],
    ids=["to_number", "to_numbers", "number_list"],
)
def test_number_parsers_accept_only_finite_decimals(spark, read):
    cells = (
        generate_all_strings("1.e+- ", 5)
        + VALID_CELLS
        + INVALID_CELLS
        + ["1\n", "0.1234567890123456789"]
    )
    assert apply(spark, read, cells) == [parse_finite_number(cell) for cell in cells]


def test_malformed_lines_do_not_affect_other_lines_in_chunk(spark):
    lines = [
        ",".join([str(number)] * 40_000 + ["x" if number % 3 == 1 else " -1"])
        for number in range(200)
    ]
    actual = apply(
        spark, lambda text: number_list(text).dropFields("values"), [None, "", *lines]
    )
    assert actual == [None, None] + [
        None if n % 3 == 1 else (-1, n, 40_000 * n - 1) for n in range(200)
    ]
