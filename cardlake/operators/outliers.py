"""Global z-score outlier filtering."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(col: Column) -> Column:
    """Non-NULL, not NaN and not infinite."""
    x = col.cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _finite_value(name: str) -> Column:
    col = F.col(name).cast("double")
    return F.when(finite(col), col)


def column_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with ``mean_<c>`` and ``stddev_<c>`` (sample) over finite values of each column.

    All statistics come from a single aggregate, so one pass serves every rule.
    """
    aggs = []
    for name in columns:
        aggs.append(F.avg(_finite_value(name)).alias(f"mean_{name}"))
        aggs.append(F.stddev_samp(_finite_value(name)).alias(f"stddev_{name}"))
    return df.agg(*aggs)


def column_mean_stddev(df: DataFrame, column: str = "amt") -> DataFrame:
    """Mean and sample standard deviation of one column, as the outlier rule uses them."""
    stats = column_stats(df, [column])
    return stats.select(
        F.col(f"mean_{column}").alias("mean"), F.col(f"stddev_{column}").alias("stddev")
    )


def within_bounds(value: Column, mean: Column, sd: Column, k: float) -> Column:
    """Finite and inside mean ± k·sd (inclusive); any finite value passes when sd is NULL or 0."""
    x = value.cast("double")
    spread = F.lit(float(k)) * sd
    in_range = (x >= mean - spread) & (x <= mean + spread)
    return finite(x) & (sd.isNull() | (sd == 0) | in_range)


def taken_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_stats`` computed now, so that several readers judge by the very same bounds."""
    stats = column_stats(df, columns)
    return df.sparkSession.createDataFrame([stats.first()], stats.schema)


def zscore_filter(df: DataFrame, thresholds: Mapping[str, float], stats: DataFrame | None = None) -> DataFrame:
    """Keep rows whose every rule column lies within its z-score bounds.

    The statistics row is computed over the input, unless ``stats`` already
    holds it, and attached with a broadcast join against that single row, so
    the statistics are never recomputed on the result.
    """
    if not thresholds:
        return df
    columns = list(thresholds)
    joined = df.crossJoin(F.broadcast(column_stats(df, columns) if stats is None else stats))
    keep = F.lit(True)
    for name, k in thresholds.items():
        keep = keep & within_bounds(
            F.col(name), F.col(f"mean_{name}"), F.col(f"stddev_{name}"), k
        )
    return joined.where(keep).select(*[F.col(c) for c in df.columns])
