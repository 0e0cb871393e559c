"""Turn raw export text into typed transaction rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.parse import strict_double, strict_int, strict_timestamp
from cardlake.schema import DATE_PART, NUMERIC_TYPES, TIME_PART, TS

_PARSERS = {"int": strict_int, "double": strict_double}


def merge_date_time(df: DataFrame) -> DataFrame:
    """Replace ``trans_date`` and ``trans_time`` by the UTC timestamp ``trans_date_trans_time``.

    The timestamp takes the place of ``trans_date``; every other column keeps
    its position and value.  Without both parts the input passes unchanged.
    """
    if DATE_PART not in df.columns or TIME_PART not in df.columns:
        return df
    text = F.concat(F.col(DATE_PART), F.lit(" "), F.col(TIME_PART))
    cols = []
    for name in df.columns:
        if name == DATE_PART:
            cols.append(strict_timestamp(text).alias(TS))
        elif name != TIME_PART:
            cols.append(F.col(name))
    return df.select(*cols)


def parse_merged_timestamp(df: DataFrame, column: str = TS) -> DataFrame:
    """Parse a timestamp column that arrives as text; a typed column passes unchanged."""
    if column in df.columns and isinstance(df.schema[column].dataType, T.StringType):
        return df.withColumn(column, strict_timestamp(F.col(column)))
    return df


def cast_columns(df: DataFrame, types: Mapping[str, str] = NUMERIC_TYPES) -> DataFrame:
    """Give numeric columns their types; junk text becomes NULL, never an error.

    Absent columns are skipped; a column that is already numeric is left alone.
    """
    casts = {}
    for name, kind in types.items():
        if name in df.columns and isinstance(df.schema[name].dataType, T.StringType):
            casts[name] = _PARSERS[kind](F.col(name))
    return df.withColumns(casts) if casts else df


def type_export(df: DataFrame) -> DataFrame:
    """Time merge (or parse of a merged column) followed by the numeric casts."""
    return cast_columns(parse_merged_timestamp(merge_date_time(df)))


def typed_expr(raw_columns: list[str], name: str):
    """The typed value of one column computed straight from raw text, raw columns kept."""
    if name == TS and name not in raw_columns and DATE_PART in raw_columns and TIME_PART in raw_columns:
        return strict_timestamp(F.concat(F.col(DATE_PART), F.lit(" "), F.col(TIME_PART)))
    if name == TS:
        return strict_timestamp(F.col(name))
    kind = NUMERIC_TYPES.get(name)
    return _PARSERS[kind](F.col(name)) if kind else F.col(name)
