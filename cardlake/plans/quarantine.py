"""Rows the standard job rejects, kept with the rule that rejected them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.dedup import split_repeated
from cardlake.operators.outliers import column_stats, within_bounds
from cardlake.operators.typing import typed_expr
from cardlake.schema import NUMERIC_TYPES, TS, TYPED_COLUMNS
from cardlake.settings import QualityRules


def quarantine_rejected_rows(raw: DataFrame, rules: QualityRules | None = None,
                             use_z_score_filter: bool = True, stats: DataFrame | None = None,
                             deduplicated: bool = False) -> DataFrame:
    """Raw rows (text as delivered) that curation does not write, with ``reason``.

    'critical_null' when a critical field is missing after typing, otherwise
    'outlier' when a rule column falls outside the job's z-score bounds.  The
    statistics are the job's own: pass the row it used as ``stats``; otherwise they
    are taken over the typed rows that pass the drop.  With ``deduplicated``, all
    rows of a transaction but the one that deduplication keeps are a 'duplicate'.
    Kept rows plus quarantined rows always equal the input rows.
    """
    rules = rules or QualityRules()
    thresholds = {n: r.threshold for n, r in rules.outliers.items()} if use_z_score_filter else {}
    # Deduplication orders the rows of a transaction by time, then by all typed columns.
    order = [TS, *[c for c in TYPED_COLUMNS if c not in (TS, "trans_num")]] if deduplicated else []
    needed = list(dict.fromkeys([*rules.critical, *thresholds, *order]))
    # Typed copies of the columns that rules need ride next to the untouched raw text.
    rows = raw.select("*", *[typed_expr(raw.columns, c).alias(f"_t_{c}") for c in needed])
    critical = F.lit(False)
    for c in rules.critical:
        value = F.col(f"_t_{c}")
        critical = critical | value.isNull()
        if NUMERIC_TYPES.get(c) == "double":
            critical = critical | F.isnan(value)
    rows = rows.withColumn("_critical", critical)
    reason = F.when(F.col("_critical"), F.lit("critical_null"))
    if deduplicated:
        typed_then_raw = [F.col(f"_t_{c}").asc_nulls_last() for c in order] + [F.col(c).asc_nulls_last() for c in raw.columns]
        place = F.row_number().over(Window.partitionBy("trans_num").orderBy(*typed_then_raw))
        alone, shared = split_repeated(rows.withColumn("_key", F.when(~F.col("_critical"), F.col("trans_num"))), "_key")
        rows = shared.withColumn("_place", place).unionByName(alone.withColumn("_place", F.lit(1)))
        reason = reason.when(F.col("_place") > 1, F.lit("duplicate"))
    if thresholds:
        if stats is None:
            survivors = rows.where(~F.col("_critical")).select(*[F.col(f"_t_{c}").alias(c) for c in thresholds])
            stats = column_stats(survivors, list(thresholds))
        rows = rows.crossJoin(F.broadcast(stats))
        keep = F.lit(True)
        for name, k in thresholds.items():
            keep = keep & within_bounds(
                F.col(f"_t_{name}"), F.col(f"mean_{name}"), F.col(f"stddev_{name}"), k
            )
        reason = reason.when(~keep, F.lit("outlier"))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *raw.columns, "reason"
    )
