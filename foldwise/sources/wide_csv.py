"""Read a labelled CSV dataset of any width and split its lines into valid samples and rejected lines.

Lines are read as text and split into a single array column, because Spark takes far longer to plan
a schema of ten thousand columns than to read the data.
"""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from foldwise.defaults import TARGET_COLUMN
from foldwise.errors import UnusableData
from foldwise.functions.arrays import array_literal, remove_at
from foldwise.functions.csv_text import number_list, split_plain, split_quoted
from foldwise.functions.numbers import is_finite
from foldwise.operators.samples import Samples, encode_labels
from foldwise.operators.skew import add_join_hint, ensure_min_parallelism
from foldwise.sources.tables import wide_row_options, write_table
from foldwise.workspace import resolve_job_dir, materialize, create_small_df

STATUS_OK = "ok"


@dataclass(frozen=True)
class Header:
    """The column names of a dataset. One column is the target class; all others are features.

    If `quoted` is true, lines follow RFC 4180. Otherwise every comma is a delimiter.
    """

    names: tuple[str, ...]
    target: str = TARGET_COLUMN
    quoted: bool = True

    def __post_init__(self):
        if self.names.count(self.target) != 1 or len(self.names) < 2:
            raise UnusableData(
                f"the header needs exactly one {self.target!r} column and a feature"
            )

    @property
    def feature_names(self) -> list[str]:
        return [name for name in self.names if name != self.target]

    @property
    def width(self) -> int:
        return len(self.names) - 1

    def digest(self) -> str:
        """Return a SHA-256 fingerprint of the header."""
        return hashlib.sha256(repr(self).encode()).hexdigest()

    def names_at(self, indices: Iterable[int]) -> list[str]:
        """Return the feature names at the given indices of the feature array."""
        names = self.feature_names
        return [names[index] for index in indices]

    def describe(self, index: Column) -> tuple[Column, Column]:
        """Return the `column_no` and `column_name` columns for a feature index."""
        name = array_literal(self.feature_names, "string")[index]
        return index.cast("long").alias("column_no"), name.alias("column_name")

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return a `(column_no, column_name)` lookup table that maps feature indices to names."""
        return create_small_df(
            spark, enumerate(self.feature_names), "column_no long, column_name string"
        )


@dataclass(frozen=True)
class CsvLines:
    """A header and its data lines `(row_id, line_text)`. IDs are unique and increase in file order."""

    header: Header
    lines: DataFrame


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options. If `has_ids` is true, the first column holds unique integer row IDs.

    If `crlf` is true, both CRLF and LF line endings are accepted. Otherwise CR is treated as data.
    """

    target: str = TARGET_COLUMN
    quoted: bool = True
    has_ids: bool = False
    crlf: bool = True


def read_csv(
    spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
) -> CsvLines:
    """Read a CSV file, or a directory of part files in name order. The first non-empty line is the header.

    Each part file may start with the header. All other lines, including blank lines and repeated headers,
    are treated as data so that none is silently dropped. Without an ID column, the row ID is the line
    number, which does not depend on how Spark splits the files.
    """
    raw_df = spark.read.text(path, lineSep="\n")
    line = col("value")
    if csv_format.crlf:
        line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    header_line = _read_header_line(spark, raw_df.inputFiles(), line)
    split_fn = split_quoted if csv_format.quoted else split_plain
    names = (
        create_small_df(spark, [(header_line,)], "value string")
        .select(split_fn(col("value")))
        .first()[0]
    )
    if names is None:
        raise UnusableData(f"the header of {path} has broken quoting")

    text_df = raw_df.select(
        line.alias("value"), "_metadata.file_path", "_metadata.file_block_start"
    )
    lines_df = (
        _extract_line_ids(text_df, header_line)
        if csv_format.has_ids
        else _assign_line_ids(text_df, header_line)
    )
    return CsvLines(
        Header(
            tuple(names[csv_format.has_ids :]), csv_format.target, csv_format.quoted
        ),
        lines_df,
    )


def write_csv(source: CsvLines, path: str, has_ids: bool = True) -> CsvFormat:
    """Write the lines to a new directory of gzipped part files, with the header in the first file.

    If `has_ids` is true, each line is prefixed with its row ID; otherwise lines are sorted by row ID.
    Returns the format that `read_csv` needs to read the same lines back.
    """
    header = source.header
    names = [
        '"' + name.replace('"', '""') + '"' if header.quoted else name
        for name in header.names
    ]
    if has_ids:
        names = ["row_id", *names]
        lines_df = source.lines.select(concat_ws(",", "row_id", "line_text"))
    else:
        lines_df = source.lines.orderBy("row_id").select("line_text")
    header_df = create_small_df(
        lines_df.sparkSession, [(",".join(names),)], "value string"
    )
    header_df.union(lines_df).write.text(path, compression="gzip")
    return CsvFormat(header.target, header.quoted, has_ids, crlf=False)


def parse_lines(
    lines_df: DataFrame, header: Header, allow_negative: bool = False
) -> DataFrame:
    """Add `class_name`, `features`, `feature_sum` and `status` (the rejection reason, or null if valid).

    Negative features are rejected unless `allow_negative` is true. Materialize the result before
    filtering on it, or Spark will parse once for the filter and again for the rows that pass.
    """
    line = col("line_text")
    parsed_line = _parse_unquoted_line(line, header)
    if header.quoted:
        parsed_line = when(
            line.contains('"'), _parse_quoted_line(line, header)
        ).otherwise(parsed_line)
    is_complete = array_size("numbers.values").eqNullSafe(header.width)
    status = (
        when(isnull("cut.fits"), "bad_quoting")
        .when(~col("cut.fits"), "wrong_width")
        .when(
            ~(is_complete & is_finite("numbers.lowest") & is_finite("numbers.highest")),
            "bad_number",
        )
        .when(lit(not allow_negative) & (col("numbers.lowest") < 0), "negative")
        .when(col("cut.class_name") == "", "no_class")
        .when(isnull("row_id"), "no_id")
    )
    parsed_df = lines_df.withColumn("cut", parsed_line).withColumn(
        "numbers", number_list(col("cut.cells"))
    )
    return parsed_df.select(
        *lines_df.columns,
        "cut.class_name",
        col("numbers.values").alias("features"),
        col("numbers.total").alias("feature_sum"),
        status.alias("status"),
    )


def read_samples(
    source: CsvLines, positive_class: str | None = None, allow_negative: bool = False
) -> Samples:
    """Parse a dataset once and return its samples, dropping invalid lines."""
    parsed_df = _parse_and_materialize(source, allow_negative, "line_text")
    return encode_labels(
        parsed_df.filter("is_readable"), source.header.width, positive_class
    )


def validate_lines(
    source: CsvLines, positive_class: str | None = None, allow_negative: bool = False
) -> tuple[Samples, DataFrame]:
    """Return a dataset's samples and all its parsed lines. Lines accepted as samples have `status` `ok`."""
    parsed_df = _parse_and_materialize(source, allow_negative)
    samples = encode_labels(
        parsed_df.filter("is_readable"), source.header.width, positive_class
    )
    class_status = when(col("class_name").isin(*samples.classes), STATUS_OK).otherwise(
        "extra_class"
    )
    return samples, parsed_df.withColumn(
        "status", coalesce("status", class_status)
    ).drop("is_readable")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the ID, status and text of every rejected line, for quarantine."""
    return validated_df.filter(col("status") != STATUS_OK).select(
        "row_id", "status", "line_text"
    )


def _parse_and_materialize(
    source: CsvLines, allow_negative: bool, *drop_cols: str
) -> DataFrame:
    """Write the parsed lines to a table, so IDs and classes can be read without scanning features or text.

    The table is unpartitioned so rows stream through each task. Partitioning would make each task sort
    all its parsed features first.
    """
    parsed_df = parse_lines(
        ensure_min_parallelism(source.lines, "row_id"), source.header, allow_negative
    ).drop(*drop_cols)
    flagged_df = parsed_df.withColumn("is_readable", isnull("status"))
    return write_table(
        flagged_df,
        resolve_job_dir(flagged_df.sparkSession, "parsed"),
        **wide_row_options(source.header.width),
    )


def _parse_unquoted_line(line: Column, header: Header) -> Column:
    """Parse a line into a struct without splitting it into an array.

    The fields are `fits` (the field count matches the header), `class_name` and `cells` (the feature text).
    """
    target_idx = header.names.index(header.target)
    feature_segments = [
        substring_index(line, ",", count)
        for count in (target_idx, target_idx - header.width)
        if count
    ]
    # The leading fields, one comma and the last field add up to the line length only if the field count is correct.
    leading_len, last_len = (
        octet_length(substring_index(line, ",", count)) for count in (header.width, -1)
    )
    return struct(
        (leading_len + 1 + last_len == octet_length(line)).alias("fits"),
        substring_index(
            substring_index(line, ",", target_idx - header.width - 1), ",", 1
        ).alias("class_name"),
        concat_ws(",", *feature_segments).alias("cells"),
    )


def _parse_quoted_line(line: Column, header: Header) -> Column:
    """Parse a quoted line into `(fits, class_name, cells)`. All fields are null if the quoting is malformed."""
    target_idx = header.names.index(header.target)

    def to_struct(fields: Column) -> Column:
        return struct(
            (array_size(fields) == len(header.names)).alias("fits"),
            get(fields, target_idx).alias("class_name"),
            array_join(remove_at(fields, target_idx), ",").alias("cells"),
        )

    return transform(array(split_quoted(line)), to_struct)[0]


def _read_header_line(spark: SparkSession, files: list[str], line: Column) -> str:
    for file in sorted(files):
        first_row = (
            spark.read.text(unquote(file), lineSep="\n")
            .filter(line != "")
            .select(line)
            .first()
        )
        if first_row:
            return first_row[0]
    raise UnusableData("the CSV has no header")


def _extract_line_ids(text_df: DataFrame, header_line: str) -> DataFrame:
    """Extract row IDs from the first field and drop one header line per file. Line order does not matter."""
    is_header = col("value") == header_line
    header_counts_df = materialize(
        text_df.filter(is_header)
        .groupBy("file_path", "value")
        .count()
        .filter("count > 1")
    )
    extra_headers_df = header_counts_df.select(
        "value", explode(sequence(lit(2), "count"))
    ).select("value")
    parts = split("value", ",", 2)
    row_id = btrim(parts[0], lit('"')).try_cast("long")
    line = coalesce(get(parts, 1), lit(""))
    return (
        text_df.filter(~is_header)
        .select("value")
        .union(extra_headers_df)
        .select(row_id.alias("row_id"), line.alias("line_text"))
    )


def _assign_line_ids(text_df: DataFrame, header_line: str) -> DataFrame:
    """Assign zero-based line numbers: the index within a file split plus the line count of earlier splits.

    Spark may split the files differently on each scan, so they are scanned once and materialized.
    """
    split_keys = ["file_path", "file_block_start"]
    indexed_df = materialize(
        text_df.withColumn("serial", monotonically_increasing_id())
    )
    first_non_empty = F.min(when(col("value") != "", col("serial"))).alias("opening")
    split_stats_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.min("serial").alias("first"), first_non_empty
    )
    # These windows process one row per split, so their input is no larger than the split list Spark used to plan the scan.
    offset = (
        F.sum("size").over(Window.orderBy(*split_keys)) - col("size") - col("first")
    )
    first_non_empty_id = F.min(col("opening") + col("shift")).over(
        Window.partitionBy("file_path")
    )
    offsets_df = materialize(
        split_stats_df.withColumn("shift", offset).select(
            *split_keys, "shift", first_non_empty_id.alias("opening_no")
        )
    )
    numbered_df = indexed_df.join(
        add_join_hint(offsets_df, offsets_df.count()), split_keys
    ).withColumn("row_id", expr("serial + shift"))
    is_data = (col("row_id") != col("opening_no")) | (col("value") != header_line)
    return numbered_df.filter(is_data).select("row_id", col("value").alias("line_text"))
