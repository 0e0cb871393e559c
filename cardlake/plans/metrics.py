"""Fraud metrics over the curated dataset.

Each metric is a partial aggregate (count, count_if, sum, avg, min, max), so
a group's rows are combined inside each task before any shuffle and hot
groups cost no more than cold ones.  Inputs should be a pruned read of the
curated dataset; only the referenced columns are scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.rates import fraud_rate_pct, is_fraud, round2
from cardlake.functions.timeparts import utc_date
from cardlake.plans.materialize import materialize
from cardlake.schema import TS


def _fraud() -> Column:
    return is_fraud(F.col("is_fraud"))


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(_fraud()).alias("total_fraud"),
    ]


def _rate() -> Column:
    return fraud_rate_pct(F.col("total_fraud"), F.col("total_transactions")).alias("fraud_rate_pct")


def fraud_summary(curated: DataFrame) -> DataFrame:
    """One row: total_transactions, total_fraud, fraud_rate_pct, avg_transaction_value, avg_fraud_value."""
    return curated.agg(
        *_counts(),
        F.avg("amt").alias("_avg"),
        F.avg(F.when(_fraud(), F.col("amt"))).alias("_avg_fraud"),
    ).select(
        "total_transactions",
        "total_fraud",
        _rate(),
        round2(F.col("_avg")).alias("avg_transaction_value"),
        round2(F.col("_avg_fraud")).alias("avg_fraud_value"),
    )


def fraud_breakdown(curated: DataFrame, keys: dict[str, Column], with_totals: bool = True) -> DataFrame:
    """Counts and rate per group; NULL group keys are left out."""
    not_null = F.lit(True)
    for expr in keys.values():
        not_null = not_null & expr.isNotNull()
    grouped = curated.where(not_null).groupBy(*[e.alias(k) for k, e in keys.items()]).agg(*_counts())
    cols = [*keys, "total_transactions", "total_fraud", _rate()] if with_totals else [*keys, "total_fraud", _rate()]
    return grouped.select(*cols)


def most_fraud_first(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col("total_fraud").desc(), F.col(key).asc())


def fraud_by_category(curated: DataFrame) -> DataFrame:
    """Fraud count and rate per category, most fraud first, then category."""
    return most_fraud_first(fraud_breakdown(curated, {"category": F.col("category")}, False), "category")


def fraud_by_period(curated: DataFrame) -> DataFrame:
    """Fraud count and rate per period of day, most fraud first."""
    return most_fraud_first(
        fraud_breakdown(curated, {"period": F.col("transaction_period")}, False), "period"
    )


def rank_all(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in ``order``, without gathering the rows in one task.

    Rows are range-partitioned by the order and written with their range number,
    because partitioning them again would draw other range bounds.  Each range
    counts its rows, and a range's first position is the count of all earlier
    ranges (one row per range, so broadcasting the offsets is bounded by the
    partition count).  Within a range rows are numbered by a window on the range id.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_offset", F.coalesce(F.sum("_rows").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_range", "_offset")
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return numbered.join(F.broadcast(offsets), "_range").select(
        (F.col("_offset") + F.col("_rn")).cast("int").alias(name), *df.columns
    )


def order_by_fraud_count(breakdown: DataFrame, key: str = "category") -> DataFrame:
    """Explicit 1-based position by total_fraud descending, then key ascending; every group appears."""
    return rank_all(breakdown, [F.col("total_fraud").desc(), F.col(key).asc()])


def fraud_by_day_of_week(curated: DataFrame) -> DataFrame:
    return fraud_breakdown(curated, {"day_of_week": F.col("day_of_week")})


def fraud_by_hour_of_day(curated: DataFrame) -> DataFrame:
    return fraud_breakdown(curated, {"hour_of_day": F.col("hour_of_day")})


def fraud_by_category_period(curated: DataFrame) -> DataFrame:
    return fraud_breakdown(
        curated, {"category": F.col("category"), "period": F.col("transaction_period")}
    )


def fraud_by_state(curated: DataFrame) -> DataFrame:
    return fraud_breakdown(curated, {"state": F.col("state")})


def fraud_rate_cube(curated: DataFrame) -> DataFrame:
    """Pairs, category subtotals, period subtotals and the grand total.

    ``level`` is the grouping id: 0 pair, 1 category subtotal, 2 period
    subtotal, 3 grand total.  Rows are counted once per pair; the subtotals are
    sums over that small table.
    """
    pairs = curated.groupBy("category", F.col("transaction_period").alias("period")).agg(*_counts())
    cube = pairs.cube("category", "period").agg(
        F.grouping_id().alias("level"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total_transactions", "total_fraud")],
    )
    return cube.select(
        F.col("level").cast("int").alias("level"), "category", "period",
        "total_transactions", "total_fraud", _rate(),
    )


def top_groups(counted: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top ``k`` rows with a 1-based position; each task keeps only its own top ``k``."""
    top = counted.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("position"), *counted.columns)


def top_fraud_merchants(curated: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with most fraud, ties by merchant ascending."""
    counted = fraud_breakdown(curated, {"merchant": F.col("merchant")})
    return top_groups(counted, [F.col("total_fraud").desc(), F.col("merchant").asc()], k)


def top_active_cards(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cards with most rows and their share of all rows."""
    per_card = curated.where(F.col("cc_num").isNotNull()).groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    total = curated.agg(F.count(F.lit(1)).alias("_all"))
    top = top_groups(per_card, [F.col("transactions").desc(), F.col("cc_num").asc()], k)
    return top.crossJoin(F.broadcast(total)).select(
        "position", "cc_num", "transactions",
        (F.col("transactions") / F.col("_all")).alias("share"),
    )


def daily_fraud_trend(curated: DataFrame) -> DataFrame:
    """Per UTC day: counts, rate, total amount and fraud amount."""
    daily = curated.where(F.col(TS).isNotNull()).groupBy(utc_date(F.col(TS)).alias("day")).agg(
        *_counts(),
        F.sum("amt").alias("_amount"),
        F.sum(F.when(_fraud(), F.col("amt")).otherwise(F.lit(0.0))).alias("_fraud_amount"),
    )
    return daily.select(
        "day", "total_transactions", "total_fraud", _rate(),
        round2(F.col("_amount")).alias("total_amount"),
        round2(F.col("_fraud_amount")).alias("fraud_amount"),
    )


def rolling_7day_category_fraud(curated: DataFrame, days: int = 7) -> DataFrame:
    """Per category and active day: counts over that day and the six before it.

    Rows are first reduced to one row per (category, day), so the per-category
    window runs over at most one row per calendar day.
    """
    daily = (
        curated.where(F.col(TS).isNotNull() & F.col("category").isNotNull())
        .groupBy("category", utc_date(F.col(TS)).alias("day"))
        .agg(*_counts())
    )
    w = Window.partitionBy("category").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "category", "day",
        F.sum("total_transactions").over(w).alias("total_transactions"),
        F.sum("total_fraud").over(w).alias("total_fraud"),
    )
    return rolled.select("category", "day", "total_transactions", "total_fraud", _rate())


def category_fraud_drilldown(curated: DataFrame, category: str) -> DataFrame:
    """The five headline figures for one category; always one row.

    The filter on the partition column lets the scan read that folder only.
    """
    rows = curated.where(F.col("category") == F.lit(category))
    return fraud_summary(rows).select(F.lit(category).alias("category"), "*")


def card_fraud_profile(curated: DataFrame) -> DataFrame:
    """Per card: rows, frauds, total amount, first and last time, distinct merchants."""
    return curated.where(F.col("cc_num").isNotNull()).groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(_fraud()).alias("frauds"),
        round2(F.sum("amt")).alias("total_amount"),
        F.min(TS).alias("first_time"),
        F.max(TS).alias("last_time"),
        F.count_distinct("merchant").alias("merchants"),
    )


def amount_quantiles_by_category(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per category.

    Quantile sketches merge across tasks, so the error in rank stays within
    1/accuracy of the group size whatever the data volume.
    """
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    return curated.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    ).select(
        "category", "rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_cards_by_category(curated: DataFrame, log_entries: int = 16) -> DataFrame:
    """Distinct cards per category from one theta sketch each.

    A sketch keeps up to 2^``log_entries`` hashes: it is exact for categories
    with fewer cards than that and within about one percent for larger ones.
    """
    return curated.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("cc_num", log_entries)).cast("bigint").alias("cards"),
    )


def merchant_category_drift(curated: DataFrame) -> DataFrame:
    """Merchants whose transactions carry two or more category texts.

    Per merchant: transactions, the distinct categories (sorted), the most
    frequent one (ties to the smaller text) and its share.  Counts are partial
    aggregates per (merchant, category), so a dominant merchant stays cheap.
    """
    pairs = curated.where(F.col("merchant").isNotNull() & F.col("category").isNotNull()).groupBy(
        "merchant", "category").agg(F.count(F.lit(1)).alias("_n"))
    per_merchant = pairs.groupBy("merchant").agg(
        F.sum("_n").cast("bigint").alias("transactions"),
        F.array_sort(F.collect_list("category")).alias("categories"),
        F.min_by("category", F.struct((-F.col("_n")).alias("_k"), F.col("category").alias("_c"))).alias("top_category"),
        F.max("_n").alias("_top"),
    )
    return per_merchant.where(F.size("categories") >= 2).select(
        "merchant", "transactions", "categories", "top_category",
        (F.col("_top") / F.col("transactions")).alias("top_share"),
    )


def daily_card_spend_outliers(curated: DataFrame, factor: float = 3.0, min_days: int = 5) -> DataFrame:
    """Card-days whose spend is at least ``factor`` times the card's median daily spend.

    Spend per (card, UTC day) is a partial aggregate; the exact median runs per
    card over at most one value per calendar day, so its size is bounded by the
    time span, not by the card's row count.  Only cards with ``min_days`` or
    more active days are judged; amounts are rounded to cents before comparing.
    """
    daily = (
        curated.where(F.col("cc_num").isNotNull() & F.col(TS).isNotNull())
        .groupBy("cc_num", utc_date(F.col(TS)).alias("day"))
        .agg(F.count(F.lit(1)).alias("transactions"), round2(F.sum("amt")).alias("day_amount"))
    )
    per_card = daily.groupBy("cc_num").agg(
        round2(F.median("day_amount")).alias("median_day_amount"), F.count(F.lit(1)).alias("_days")
    )
    judged = daily.join(per_card.where(F.col("_days") >= min_days), "cc_num")
    ratio = F.try_divide(F.col("day_amount"), F.col("median_day_amount"))
    return judged.where(
        (F.col("median_day_amount") > 0) & (F.col("day_amount") >= F.lit(float(factor)) * F.col("median_day_amount"))
    ).select("cc_num", "day", "transactions", "day_amount", "median_day_amount", ratio.alias("ratio"))
