"""Expressions that split CSV lines and parse their cells.

Spark's CSV reader needs one schema for all rows and one column per field. These expressions return
an array per line instead, so they support ten thousand columns as well as tables that mix lines
from many files with different schemas.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from foldwise.functions.numbers import is_finite

MISSING_VALUES = ("", "NA", "NaN")

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_DECIMAL_CHARS_PATTERN = r"[0-9eE+\-. ]*"
# Possessive quantifiers avoid a stack overflow when matching very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_BYTES_PER_CHUNK = 1 << 20


def split_plain(line: Column) -> Column:
    """Split a line on every comma, treating quotes as ordinary characters."""
    return split(line, ",")


def split_quoted(line: Column) -> Column:
    """Split an RFC 4180 line into unquoted, untrimmed fields. Return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split_plain(line)).when(
        _full_match(line, _VALID_LINE_PATTERN), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_missing(cell: Column) -> Column:
    """Check whether the cell is a missing-value marker."""
    return cell.isin(*MISSING_VALUES)


def is_integer(cell: Column) -> Column:
    """Check whether the cell consists of ASCII digits with an optional sign and surrounding spaces."""
    return _full_match(cell, _INTEGER_PATTERN)


def to_number(cell: Column) -> Column:
    """Parse the cell as a double, returning null unless it is a finite decimal number.

    A plain cast would also accept `3f`, `0x1p3`, `inf` and `NaN`.
    """
    number = cell.try_cast("double")
    return when(_full_match(cell, _DECIMAL_PATTERN) & is_finite(number), number)


def to_numbers(cells: Column) -> Column:
    """Parse an array of cells as doubles, using a single regex match for the whole array.

    The result is null if any cell contains a character that is invalid in a decimal number. Other
    unparseable cells become null elements, and cells that overflow become infinite.
    """
    return when(
        _full_match(concat_ws("", cells), _DECIMAL_CHARS_PATTERN),
        cells.try_cast("array<double>"),
    )


def number_list(text: Column) -> Column:
    """Parse comma-separated numbers into a struct of `values`, `lowest`, `highest` and `total`.

    The result is null if any cell is not a decimal number; cells that overflow become infinite. Intended for
    lines with thousands of cells: Spark's `split` and cast allocate several objects per cell while Arrow's
    kernels allocate none, which saves several times the Python UDF overhead.
    """
    schema = "values array<double>, lowest double, highest double, total double"
    return arrow_udf(_parse_number_batches, schema)(text)


def _parse_number_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows_per_chunk = max(1, len(texts) * _BYTES_PER_CHUNK // max(1, texts.nbytes))
        for start in range(0, len(texts), rows_per_chunk):
            yield _parse_number_array(texts.slice(start, rows_per_chunk))


def _parse_number_array(texts: pa.Array) -> pa.Array:
    matches = pc.match_substring_regex(
        texts, rf"\A{_DECIMAL_PATTERN}(?:,{_DECIMAL_PATTERN})*\z"
    )
    is_valid = matches.fill_null(False).to_numpy(zero_copy_only=False)
    cells = pc.split_pattern(pc.replace_substring(texts.filter(is_valid), " ", ""), ",")
    lists = cells.cast(pa.list_(pa.float64()))
    values = lists.values.to_numpy()
    starts = lists.offsets.to_numpy()[:-1]
    aggregates = [
        ufunc.reduceat(values, starts) for ufunc in (np.minimum, np.maximum, np.add)
    ]
    parsed = pa.StructArray.from_arrays(
        [lists, *aggregates], ["values", "lowest", "highest", "total"]
    )
    return parsed.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
