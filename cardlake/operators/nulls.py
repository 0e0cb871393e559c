"""Missing-value rules: drop rows missing a critical field, fill the others."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

_FLOATING = (T.DoubleType, T.FloatType)


def _require(df: DataFrame, names: Iterable[str], what: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} columns not in the input: {missing}")


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns.  Empty strings are values."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def any_missing(df: DataFrame, critical: Iterable[str]) -> Column:
    critical = list(critical)
    _require(df, critical, "critical")
    cond = F.lit(False)
    for name in critical:
        cond = cond | is_missing(df, name)
    return cond


def drop_null_critical(df: DataFrame, critical: Iterable[str]) -> DataFrame:
    """Drop rows where any critical column is NULL (or NaN); an empty list keeps all."""
    critical = list(critical)
    if not critical:
        return df
    return df.where(~any_missing(df, critical))


def fill_null_defaults(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by per-column defaults."""
    if not fills:
        return df
    _require(df, fills, "fill")
    return df.withColumns({
        name: F.when(is_missing(df, name), F.lit(value).cast(df.schema[name].dataType))
        .otherwise(F.col(name))
        for name, value in fills.items()
    })


def null_drop_audit(df: DataFrame, critical: Iterable[str]) -> DataFrame:
    """One row: rows_before, rows_after and rows_dropped for the critical-NULL drop."""
    missing = any_missing(df, critical) if list(critical) else F.lit(False)
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~missing).alias("rows_after"),
    ).withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))


def observe_null_drop(df: DataFrame, critical: Iterable[str], name: str = "null_drop") -> tuple[DataFrame, Observation]:
    """Attach the drop audit as an observed metric, filled by the first action.

    The counts ride along the scan the job already does, so auditing costs no
    extra pass over the data.
    """
    observation = Observation(name)
    critical = list(critical)
    missing = any_missing(df, critical) if critical else F.lit(False)
    observed = df.observe(
        observation,
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~missing).alias("rows_after"),
    )
    return observed, observation


def log_null_drop(observation: Observation, critical: Iterable[str]) -> dict:
    """Log the dropped count when positive; returns the audit as a dict."""
    values = dict(observation.get)
    values["rows_dropped"] = values["rows_before"] - values["rows_after"]
    if values["rows_dropped"] > 0:
        log.warning("Dropped %d rows with NULL in critical columns %s", values["rows_dropped"], list(critical))
    return values


def apply_null_policy(df: DataFrame, critical: Iterable[str], fills: Mapping[str, object]) -> DataFrame:
    """Critical-NULL drop first, then the fills on the rows left."""
    return fill_null_defaults(drop_null_critical(df, critical), fills)
