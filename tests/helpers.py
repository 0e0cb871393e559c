"""Shared helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import types as T

from cardlake.schema import EXPORT_COLUMNS


def export_rows(spark, rows: list[dict], columns=EXPORT_COLUMNS):
    """A text DataFrame in the export layout; unspecified fields are NULL."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    data = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(data, schema)


def norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def as_bag(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
