"""Days on which a category's fraud rate moves to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.rates import is_fraud
from cardlake.functions.timeparts import utc_date
from cardlake.schema import TS


def best_cuts(rows: np.ndarray, frauds: np.ndarray, least_days: int, cost: float) -> list[int]:
    """Where to cut a series of days so that each period has one fraud rate.

    The cuts have the greatest log likelihood less ``cost`` for each; with equal
    values fewer cuts win, then the earlier ones.  From the last day backwards, the
    best split of the days that are left is known for each day.
    """
    days = len(rows)
    n, f = np.concatenate([[0], np.cumsum(rows)]), np.concatenate([[0], np.cumsum(frauds)])
    value, cuts, following = np.full(days + 1, -np.inf), np.zeros(days + 1, int), np.full(days + 1, days)
    value[days] = cost  # the last period follows no cut
    for start in range(days - least_days, -1, -1):
        ends = np.arange(start + least_days, days + 1)
        of, hit = n[ends] - n[start], f[ends] - f[start]
        clean = of - hit
        fit = hit * np.log(np.maximum(hit, 1) / of) + clean * np.log(np.maximum(clean, 1) / of)
        total = fit - cost + value[ends]
        # Values that differ by rounding only are equal.
        equal = np.flatnonzero(total >= total.max() - 1e-9)
        after = cuts[ends[equal]] + (ends[equal] < days)
        chosen = equal[after.argmin()]
        value[start], cuts[start], following[start] = total[chosen], after.min(), ends[chosen]
    found, at = [], int(following[0])
    while at < days:
        found.append(at)
        at = int(following[at])
    return found


def category_fraud_shifts(curated: DataFrame, least_days: int = 7, cost: float = 10.0) -> DataFrame:
    """The first day of each new level of fraud, with the rates of the periods before and after it.

    Rows are summed by category and UTC day first, so a task holds the days of one
    category, never its transactions.  A period has at least ``least_days`` days
    with transactions; a greater ``cost`` reports only greater shifts.
    """

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        rows, frauds = days["n"].to_numpy(), days["frauds"].to_numpy()
        found = best_cuts(rows, frauds, least_days, cost) if len(days) >= 2 * least_days else []
        edges = [0, *found, len(days)]
        rates = [frauds[a:b].sum() / rows[a:b].sum() for a, b in zip(edges, edges[1:], strict=False)]
        return pd.DataFrame({
            "category": days["category"][found], "day": days["day"][found],
            "rate_before": rates[:-1], "rate_after": rates[1:],
        })

    daily = curated.where(F.col(TS).isNotNull()).groupBy("category", utc_date(F.col(TS)).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_fraud(F.col("is_fraud"))).alias("frauds")
    )
    return daily.groupBy("category").applyInPandas(cut, "category string, day date, rate_before double, rate_after double")
