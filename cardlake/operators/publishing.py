"""Last steps before a dataset is written: partition defaults and internal columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.schema import INTERNAL_COLUMNS
from cardlake.settings import DEFAULT_CATEGORY


def default_partition_value(
    df: DataFrame, keys: Iterable[str] = ("category",), default: str = DEFAULT_CATEGORY
) -> DataFrame:
    """NULL or empty text in a partition key becomes ``default``.

    Without this, Spark would write such rows to a default-partition folder
    that reads back as NULL.  Other values, case and padding included, stay.
    """
    fixes = {}
    for key in keys:
        if key in df.columns and isinstance(df.schema[key].dataType, T.StringType):
            col = F.col(key)
            fixes[key] = F.when(col.isNull() | (col == ""), F.lit(default)).otherwise(col)
    return df.withColumns(fixes) if fixes else df


def drop_internal_columns(df: DataFrame, names: Iterable[str] = INTERNAL_COLUMNS) -> DataFrame:
    """Remove internal account columns where present.  This does not anonymise rows."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df
