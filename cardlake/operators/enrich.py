"""Time-of-day features derived from the transaction timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.timeparts import (
    DEFAULT_PERIOD_FALLBACK,
    period_of_hour,
    utc_hour,
    utc_weekday,
)
from cardlake.schema import TS


def hour_of_day(df: DataFrame, ts: str = TS) -> DataFrame:
    return df.withColumn("hour_of_day", utc_hour(F.col(ts)))


def day_of_week(df: DataFrame, ts: str = TS) -> DataFrame:
    return df.withColumn("day_of_week", utc_weekday(F.col(ts)))


def transaction_period(
    df: DataFrame,
    mapping: Mapping[str, Sequence[int]] | None = None,
    fallback: str = DEFAULT_PERIOD_FALLBACK,
    ts: str = TS,
) -> DataFrame:
    """Period label of the UTC hour; NULL times take the fallback label."""
    return df.withColumn("transaction_period", period_of_hour(utc_hour(F.col(ts)), mapping, fallback))


def period_from_mapping(
    df: DataFrame,
    mapping: Mapping[str, Sequence[int]] | None = None,
    fallback: str = DEFAULT_PERIOD_FALLBACK,
    hour: str = "hour_of_day",
) -> DataFrame:
    """Recompute ``transaction_period`` from an existing hour column and any mapping.

    A mapping that puts one hour under two labels raises ``ValueError``.
    """
    return df.withColumn("transaction_period", period_of_hour(F.col(hour), mapping, fallback))


def enrich_time_features(
    df: DataFrame,
    mapping: Mapping[str, Sequence[int]] | None = None,
    fallback: str = DEFAULT_PERIOD_FALLBACK,
    ts: str = TS,
) -> DataFrame:
    """Append hour_of_day, day_of_week and transaction_period in one projection."""
    hour = utc_hour(F.col(ts))
    return df.withColumns({
        "hour_of_day": hour,
        "day_of_week": utc_weekday(F.col(ts)),
        "transaction_period": period_of_hour(hour, mapping, fallback),
    })
