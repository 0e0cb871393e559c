"""Curation across both export feeds and the corrections feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parse import strict_timestamp
from cardlake.operators.dedup import drop_duplicate_transactions, latest_restatement
from cardlake.operators.enrich import enrich_time_features
from cardlake.operators.nulls import drop_null_critical, fill_null_defaults
from cardlake.operators.outliers import zscore_filter
from cardlake.operators.publishing import default_partition_value
from cardlake.operators.typing import type_export
from cardlake.plans.curation import outlier_thresholds, publishable
from cardlake.plans.materialize import materialize
from cardlake.schema import CURATED_COLUMNS, RESTATED_AT, TYPED_COLUMNS
from cardlake.settings import QualityRules


def typed_feeds(export: DataFrame, merged: DataFrame) -> DataFrame:
    """Both feeds typed with their own layout, then matched by column name."""
    a = type_export(export).select(*TYPED_COLUMNS)
    b = type_export(merged).select(*TYPED_COLUMNS)
    return a.unionByName(b)


def dedup_across_feeds(export: DataFrame, merged: DataFrame) -> DataFrame:
    """One typed row per transaction number over both feeds; NULL numbers all stay."""
    return drop_duplicate_transactions(typed_feeds(export, merged))


def curate_all_feeds(export: DataFrame, merged: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Type, enrich, drop critical NULLs, one row per trans_num over both feeds, fill, z-score, publish."""
    rules = rules or QualityRules()
    rows = enrich_time_features(typed_feeds(export, merged), rules.period_mapping, rules.period_fallback)
    # Written once: the outlier statistics and the filter both read the deduplicated rows.
    rows = materialize(drop_duplicate_transactions(drop_null_critical(rows, rules.critical)), "deduplicated-feeds")
    return publishable(zscore_filter(fill_null_defaults(rows, rules.fills), outlier_thresholds(rules)))


def prepared_restatements(restated: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Corrections typed and enriched like the export, critical drop, fills, category default."""
    rules = rules or QualityRules()
    rows = type_export(restated).withColumn(RESTATED_AT, strict_timestamp(F.col(RESTATED_AT)))
    rows = enrich_time_features(rows, rules.period_mapping, rules.period_fallback)
    rows = fill_null_defaults(drop_null_critical(rows, rules.critical), rules.fills)
    return default_partition_value(rows)


def winning_restatements(restated: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """One restatement per trans_num: latest restated_at, then fraud first, then the other columns."""
    return latest_restatement(prepared_restatements(restated, rules))


def restated_label_changes(export: DataFrame, restated: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Transactions whose fraud label the winning restatement changes (NULL differs from a value)."""
    rules = rules or QualityRules()
    kept = drop_duplicate_transactions(drop_null_critical(type_export(export), rules.critical))
    old = kept.where(F.col("trans_num").isNotNull()).select(
        "trans_num", F.col("is_fraud").alias("old_is_fraud")
    )
    new = winning_restatements(restated, rules).select(
        "trans_num", F.col("is_fraud").alias("new_is_fraud"), RESTATED_AT
    )
    return old.join(new, "trans_num").where(
        ~F.col("old_is_fraud").eqNullSafe(F.col("new_is_fraud"))
    ).select("trans_num", "old_is_fraud", "new_is_fraud", RESTATED_AT)


def curated_restatements(restated: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Winning restatements in the curated column layout."""
    return winning_restatements(restated, rules).select(*CURATED_COLUMNS)


def restatement_lag_profile(restated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long after the transaction corrections arrive, per category, in hours.

    Over timed restatement rows (both times valid, category defaulted): rows,
    approximate median and 90th percentile of the lag (mergeable sketches, so
    a large category never gathers its values in one task) and the exact
    maximum.
    """
    rows = default_partition_value(
        type_export(restated).withColumn(RESTATED_AT, strict_timestamp(F.col(RESTATED_AT)))
    )
    lag = (F.unix_seconds(F.col(RESTATED_AT)) - F.unix_seconds(F.col("trans_date_trans_time"))) / 3600.0
    timed = rows.where(F.col(RESTATED_AT).isNotNull() & F.col("trans_date_trans_time").isNotNull())
    return timed.groupBy("category").agg(
        F.count(F.lit(1)).alias("restatements"),
        F.percentile_approx(lag, [0.5, 0.9], accuracy).alias("_q"),
        F.max(lag).alias("max_hours"),
    ).select(
        "category", "restatements",
        F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"), "max_hours",
    )
