"""Readers for raw transaction exports.

Exports are header-and-pipe delimited text.  Every column is read as text, so
no value is lost to type inference; typing happens later with strict parsers.
A landed export may also be stored as text Parquet, which is read the same way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardlake.schema import text_schema


def _csv_reader(spark: SparkSession, separator: str):
    return (
        spark.read.option("header", True)
        .option("sep", separator)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
    )


def header_columns(spark: SparkSession, path: str, separator: str = "|", glob: str | None = None) -> list[str]:
    """Column names from the header of the delimited file(s) at ``path``."""
    reader = _csv_reader(spark, separator)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path).columns


def scan_csv_delimited(spark: SparkSession, path: str, separator: str = "|") -> DataFrame:
    """One delimited file (or folder) with a header; every column as text.

    Empty and quoted-empty fields read as NULL, short lines are padded with
    NULLs and surplus fields are cut.
    """
    columns = header_columns(spark, path, separator)
    return _csv_reader(spark, separator).schema(text_schema(tuple(columns))).csv(path)


def scan_csv_directory(spark: SparkSession, folder: str, separator: str = "|") -> DataFrame:
    """Every ``*.csv`` file directly in ``folder``, as text rows.

    Fails when the folder holds no ``.csv`` file, and when a file's header
    lists the columns in another order than the first file's header.
    """
    try:
        columns = header_columns(spark, folder, separator, glob="*.csv")
    except AnalysisException as err:
        raise FileNotFoundError(f"no .csv export file in {folder}") from err
    if not columns:
        raise FileNotFoundError(f"no .csv export file in {folder}")
    return (
        _csv_reader(spark, separator)
        .option("pathGlobFilter", "*.csv")
        .option("enforceSchema", False)
        .schema(text_schema(tuple(columns)))
        .csv(folder)
    )


def read_text_parquet(spark: SparkSession, path: str) -> DataFrame:
    """An export landed as Parquet with text columns."""
    return spark.read.parquet(path)


def read_export(spark: SparkSession, path: str, fmt: str = "csv", separator: str = "|") -> DataFrame:
    """Raw export rows from a CSV folder or a text-Parquet table."""
    if fmt == "csv":
        return scan_csv_directory(spark, path, separator)
    if fmt == "parquet":
        return read_text_parquet(spark, path)
    raise ValueError(f"unsupported export format {fmt!r}")
