"""All known versions of each transaction, so that figures can be recomputed as of any date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.rates import fraud_rate_pct, is_fraud, round2
from cardlake.functions.timeparts import utc_date
from cardlake.operators.dedup import drop_duplicate_transactions, latest_restatement
from cardlake.operators.nulls import drop_null_critical, fill_null_defaults
from cardlake.operators.publishing import default_partition_value
from cardlake.operators.typing import type_export
from cardlake.plans.feeds import prepared_restatements
from cardlake.plans.materialize import materialize
from cardlake.schema import RESTATED_AT, TS
from cardlake.settings import QualityRules

VERSION_COLUMNS = [TS, "category", "merchant", "amt", "is_fraud"]


def transaction_version_history(export: DataFrame, restated: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """One row per version: the exported one first, then one restatement for each time it was restated.

    A version is valid from its restatement (NULL for the exported one) to that
    of the next.  Restatements of the same time are decided as the merge into
    the curated dataset decides them, so the current version is the one it keeps.
    """
    rules = rules or QualityRules()
    kept = drop_duplicate_transactions(drop_null_critical(type_export(export), rules.critical))
    first = default_partition_value(fill_null_defaults(kept, rules.fills)).select(
        "trans_num", F.lit("export").alias("source"), F.lit(None).cast("timestamp").alias("valid_from"), *VERSION_COLUMNS
    )
    prepared = prepared_restatements(restated, rules).where(F.col("trans_num").isNotNull())
    one_per_time = latest_restatement(prepared.withColumn("_version", F.struct("trans_num", RESTATED_AT)), key="_version")
    later = one_per_time.select("trans_num", F.lit("restatement").alias("source"), F.col(RESTATED_AT).alias("valid_from"), *VERSION_COLUMNS)
    in_order = Window.partitionBy("trans_num").orderBy("source", F.col("valid_from").asc_nulls_first())
    versions = first.where(F.col("trans_num").isNotNull()).unionByName(later).withColumns({
        "version": F.row_number().over(in_order),
        "valid_to": F.lead("valid_from").over(in_order),
        "is_current": F.lead("source").over(in_order).isNull(),
    })
    return versions.select("trans_num", "version", "source", "valid_from", "valid_to", "is_current", *VERSION_COLUMNS)


def fraud_figures_as_known(versions: DataFrame, unnumbered: DataFrame) -> DataFrame:
    """Fraud figures of each month as they were known at the end of this and every later month.

    ``versions`` comes from ``transaction_version_history``.  ``unnumbered`` has the
    transactions without a number, which no correction reaches.  A version stands
    from the end of the month in which it came to the end of the month in which
    the next one came.  Versions are summed by month and by these two ends, and
    only the sums, a few for each pair of months, are repeated for the month ends
    between them.  Transactions without a time belong to no month.
    """

    def month(time: str) -> Column:
        return F.trunc(utc_date(F.col(time)), "month")

    always = F.lit(None).cast("date")
    # A version that a later one without a time replaces never stands.
    replaced = ~F.col("is_current") & F.col("valid_to").isNull()
    rows = versions.select(
        month(TS).alias("month"), month("valid_from").alias("since"), month("valid_to").alias("until"), replaced.alias("replaced"),
        "is_fraud", "amt",
    ).unionByName(unnumbered.select(
        month(TS).alias("month"), always.alias("since"), always.alias("until"), F.lit(False).alias("replaced"), "is_fraud", "amt"
    ))
    fraud = is_fraud(F.col("is_fraud"))
    sums = materialize(rows.groupBy("month", "since", "until", "replaced").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(fraud).alias("frauds"),
        F.coalesce(F.sum(F.when(fraud, F.col("amt"))), F.lit(0.0)).alias("amount"),
    ), "monthly-versions")
    months = sums.select(F.explode(F.array("month", "since")).alias("m")).where("m IS NOT NULL").distinct()
    ends = F.array(*[F.lit(row.m) for row in months.collect()]).cast("array<date>")
    stands = F.filter(ends, lambda end: (
        (end >= F.col("month")) & (F.col("since").isNull() | (F.col("since") <= end)) & (F.col("until").isNull() | (end < F.col("until")))
    ))
    known = sums.where("month IS NOT NULL AND NOT replaced").withColumn("end", F.explode(stands))
    return known.groupBy("month", F.last_day("end").alias("as_of")).agg(
        F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds"), F.sum("amount").alias("amount")
    ).select(
        "month", "as_of", "transactions", "frauds", fraud_rate_pct(F.col("frauds"), F.col("transactions")).alias("fraud_rate_pct"),
        round2(F.col("amount")).alias("fraud_amount"),
    )
