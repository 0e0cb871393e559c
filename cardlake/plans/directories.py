"""Directories that replace details repeated on every transaction: merchants and cardholders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parse import strict_date
from cardlake.functions.unicode import composed
from cardlake.plans.materialize import materialize

CARDHOLDER_COLUMNS = ("ssn", "first", "last", "gender", "street", "city", "state", "zip", "job", "dob")
# Added to a 32-bit number, it leaves none below zero.
ABOVE_ZERO = 1 << 31


def _most_frequent(value: str, count: str = "n") -> Column:
    """The value with the largest count, ties to the smallest value; NULL values are passed over."""
    order = F.struct((-F.col(count)).alias("k"), F.col(value).alias("v"))
    return F.min(F.when(F.col(value).isNotNull(), order))["v"]


def merchant_name(merchant: Column) -> Column:
    """The text that all spellings of a merchant share: composed, in lower case, with single inner spaces."""
    return F.lower(F.regexp_replace(F.trim(composed(merchant)), " +", " "))


def merchant_master(rows: DataFrame) -> DataFrame:
    """One entry per merchant over the spelling variants of its name.

    ``merchant_name`` is the text in composed form and lower case with single
    inner spaces; ``merchant_id`` is its SHA-256, so it never depends on other
    merchants.  Rows are first counted per text, category and card, and only
    those counts are normalised and read by the three reports.
    """
    counted = rows.where(F.col("merchant").isNotNull()).groupBy("merchant", "category", "cc_num").agg(F.count(F.lit(1)).alias("n"))
    category = F.nullif(F.trim(F.lower("category")), F.lit(""))
    named = materialize(
        counted.select(merchant_name(F.col("merchant")).alias("merchant_name"), "merchant", category.alias("category"), "cc_num", "n").where("merchant_name != ''"),
        "merchant-visits",
    )
    texts = named.groupBy("merchant_name", "merchant").agg(F.sum("n").alias("n")).groupBy("merchant_name").agg(
        _most_frequent("merchant").alias("display_name"), F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("transactions")
    )
    categories = named.groupBy("merchant_name", "category").agg(F.sum("n").alias("n")).groupBy("merchant_name").agg(
        _most_frequent("category").alias("category")
    )
    cards = named.groupBy("merchant_name").agg(F.count_distinct("cc_num").alias("cards"))
    return texts.join(categories, "merchant_name").join(cards, "merchant_name").select(
        "merchant_name", F.sha2("merchant_name", 256).alias("merchant_id"), "display_name", "spellings", "category",
        "transactions", "cards",
    )


def cardholder_master(rows: DataFrame) -> DataFrame:
    """One record per card with the value that most of its rows support, for each personal column.

    ``contested`` names the columns for which a card shows several values.  Values
    are counted per card and column before they are normalised, so a card with
    very many rows costs no more than its distinct values.
    """
    rows = rows.where(F.col("cc_num").isNotNull())
    values = F.array(*[
        # Numbers are moved above zero and padded, so that they sort as text.
        F.struct(F.lit(c).alias("column"), (
            F.lpad((F.col(c).cast("bigint") + ABOVE_ZERO).cast("string"), 10, "0") if c == "zip" else F.col(c)
        ).alias("value"))
        for c in CARDHOLDER_COLUMNS
    ])
    counted = rows.select("cc_num", F.inline(values)).where(F.col("value").isNotNull()).groupBy(
        "cc_num", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    clean = F.trim(composed(F.col("value")))
    counted = counted.select("cc_num", "column", clean.alias("value"), "n").withColumn(
        "value", F.when(F.col("column") == "gender", F.upper("value")).otherwise(F.col("value"))
    )
    countable = (F.col("value") != "") & ((F.col("column") != "dob") | strict_date(F.col("value")).isNotNull())
    best = (
        counted.where(countable).groupBy("cc_num", "column", "value").agg(F.sum("n").alias("n"))
        .groupBy("cc_num", "column").agg(_most_frequent("value").alias("value"), F.count(F.lit(1)).alias("values"))
        .groupBy("cc_num").agg(
            *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in CARDHOLDER_COLUMNS],
            F.array_sort(F.collect_list(F.when(F.col("values") > 1, F.col("column")))).alias("contested"),
        )
    )
    cards = rows.groupBy("cc_num").agg(F.count(F.lit(1)).alias("transactions"))
    details = [(F.col(c).cast("bigint") - ABOVE_ZERO).cast("int").alias(c) if c == "zip" else F.col(c) for c in CARDHOLDER_COLUMNS]
    return cards.join(best, "cc_num", "left").select(
        "cc_num", *details, "transactions", F.coalesce("contested", F.array().cast("array<string>")).alias("contested")
    )
