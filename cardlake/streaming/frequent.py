"""The most frequent merchants of a stream, from a summary of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.plans.directories import merchant_name

COUNTERS = 2000
SUMMARY_SCHEMA = "merchant_name string, transactions bigint"


def count_merchants(rows: DataFrame) -> DataFrame:
    """Exact counts per merchant; the row with the name NULL counts all of them.

    Rows are counted per delivered text first, and only these texts are normalised.
    """
    texts = rows.where("merchant IS NOT NULL").groupBy("merchant").agg(F.count(F.lit(1)).alias("n"))
    named = texts.select(merchant_name(F.col("merchant")).alias("merchant_name"), "n").where("merchant_name != ''")
    return named.rollup("merchant_name").agg(F.sum("n").alias("transactions"))


def merge_summaries(summary: DataFrame, counts: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One summary of at most ``counters`` merchants from two, or from a summary and exact counts.

    Where more merchants have a count, the largest count that finds no place is taken off
    all of them.  Each such step takes as much off at least ``counters`` + 1 merchants, so
    a merchant's count is never too high, and too low by at most 1 / (``counters`` + 1)
    of all rows, in whatever order they come (Misra and Gries).
    """
    merged = summary.unionByName(counts).groupBy("merchant_name").agg(F.sum("transactions").alias("transactions"))
    # The row with the total comes first: no merchant has more rows, and NULL sorts before names.
    top = merged.orderBy(F.desc("transactions"), F.asc_nulls_first("merchant_name")).limit(counters + 2)
    # At most that many rows are left, so one task can look at all of them.
    everything = Window.partitionBy(F.lit(0))
    surplus = F.when(F.count(F.lit(1)).over(everything) == counters + 2, F.min("transactions").over(everything)).otherwise(0)
    left = F.when(F.col("merchant_name").isNull(), F.col("transactions")).otherwise(F.col("transactions") - surplus)
    return top.select("merchant_name", left.alias("transactions")).where("transactions > 0")


def frequent_merchants(summary: DataFrame, share: float = 0.01, counters: int = COUNTERS) -> DataFrame:
    """Merchants with at least ``share`` of all rows, with their count and share.

    A merchant just below is reported too if its count could be too low by as much as
    it lacks, which is at most 1 / (``counters`` + 1) of all rows.
    """
    total = summary.where("merchant_name IS NULL").select(F.col("transactions").alias("n"))
    least = F.col("n") * (share - 1 / (counters + 1))
    # The total is a single row.
    return summary.where("merchant_name IS NOT NULL").join(F.broadcast(total), F.col("transactions") >= least).select(
        "merchant_name", "transactions", (F.col("transactions") / F.col("n")).alias("share")
    )
