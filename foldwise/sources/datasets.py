"""Readers that load a data directory's datasets and parameter grid in the formats that operators expect."""

from pyspark.sql import SparkSession

from foldwise.operators.samples import Samples, typed_samples
from foldwise.sources.tables import read_table
from foldwise.sources.wide_csv import CsvLines, Header

SPECIMEN_WIDTH = 64


def read_spectra_header(spark: SparkSession, data_dir: str) -> Header:
    """Read the column names of the wide spectra dataset."""
    columns = (
        read_table(spark, data_dir, "spectra_columns").toArrow().sort_by("column_no")
    )
    return Header(tuple(columns["column_name"].to_pylist()), quoted=False)


def read_spectra_csv(spark: SparkSession, data_dir: str) -> CsvLines:
    """Read the wide spectra dataset, whose header and lines are stored in separate tables."""
    return CsvLines(
        read_spectra_header(spark, data_dir),
        read_table(spark, data_dir, "spectra_lines"),
    )


def read_specimen_samples(spark: SparkSession, data_dir: str) -> Samples:
    """Read the labelled samples of the tall specimens dataset."""
    return typed_samples(read_table(spark, data_dir, "specimens"), SPECIMEN_WIDTH)


def read_param_grids(
    spark: SparkSession, data_dir: str
) -> dict[str, list[tuple[str, float]]]:
    """Read each model's grid as a list of `(param_name, param_value)` pairs, indexed by `param_idx`."""
    grids: dict[str, list[tuple[str, float]]] = {}
    for entry in sorted(read_table(spark, data_dir, "param_grid").collect()):
        grid = grids.setdefault(entry.model_name, [])
        if entry.param_idx != len(grid):
            raise ValueError(
                f"the grid of {entry.model_name} is not numbered 0, 1, 2, ..."
            )
        grid.append((entry.param_name, entry.param_value))
    return grids
