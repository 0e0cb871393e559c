"""Rounding and ratio helpers shared by the fraud metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round half to even to two decimals, as Python's ``round(x, 2)`` does."""
    return F.rint(x * 100) / 100


def fraud_rate_pct(frauds: Column, total: Column) -> Column:
    """frauds / total * 100 rounded to two decimals; NULL when total is 0."""
    return round2(F.try_divide(frauds.cast("double"), total) * 100)


def is_fraud(label: Column) -> Column:
    """Only the label 1 is fraud; 0, 2 and NULL are not."""
    return F.coalesce(label == 1, F.lit(False))
