"""The curation job: raw export text in, typed and cleaned partitioned Parquet out.

Default order (the standard job):
read -> time merge and casts -> time features -> critical-NULL drop -> fills
-> z-score filter -> category default -> internal columns dropped -> write.

With every declared rule on, deduplication by ``trans_num`` and three fraud
flags sit between the drop and the fills, so that flags see the states as
delivered, and the outlier filter can be switched off to keep high amounts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.checks import type_check_aggregates, type_report_rows
from cardlake.operators.dedup import drop_duplicate_transactions
from cardlake.operators.enrich import enrich_time_features
from cardlake.operators.nulls import (
    drop_null_critical,
    fill_null_defaults,
    log_null_drop,
    null_drop_audit,
    observe_null_drop,
)
from cardlake.operators.outliers import column_stats, taken_stats, zscore_filter
from cardlake.operators.publishing import default_partition_value, drop_internal_columns
from cardlake.operators.signals import IMPOSSIBLE_TRAVEL, add_fraud_flags
from cardlake.operators.typing import type_export
from cardlake.plans.materialize import materialize
from cardlake.plans.quarantine import quarantine_rejected_rows
from cardlake.schema import CURATED_COLUMNS, FLAG_COLUMNS
from cardlake.settings import JobSettings, QualityRules
from cardlake.sources.curated import sink_parquet_partitioned
from cardlake.sources.exports import read_export

log = logging.getLogger(__name__)


def outlier_thresholds(rules: QualityRules) -> dict[str, float]:
    return {name: rule.threshold for name, rule in rules.outliers.items()}


def typed_rows(raw: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Typed and enriched rows, before any row is removed."""
    rules = rules or QualityRules()
    return enrich_time_features(type_export(raw), rules.period_mapping, rules.period_fallback)


def apply_quality_rules(df: DataFrame, rules: QualityRules | None = None, use_z_score_filter: bool = True,
                        stats: DataFrame | None = None) -> DataFrame:
    """Null policy, then a z-score filter per configured column, statistics over the rows left (or as given)."""
    rules = rules or QualityRules()
    kept = fill_null_defaults(drop_null_critical(df, rules.critical), rules.fills)
    if use_z_score_filter:
        kept = zscore_filter(kept, outlier_thresholds(rules), stats)
    return kept


def publishable(df: DataFrame, partition_keys=("category",), extra: tuple[str, ...] = ()) -> DataFrame:
    """Category and partition keys defaulted, internal columns removed, curated column order."""
    out = drop_internal_columns(default_partition_value(df, {"category": None, **dict.fromkeys(partition_keys)}))
    return out.select(*[c for c in CURATED_COLUMNS + extra if c in out.columns])


def curate(raw: DataFrame, rules: QualityRules | None = None, use_z_score_filter: bool = True,
           partition_keys=("category",)) -> DataFrame:
    """The standard curation of one export feed, as one lazy DataFrame."""
    rules = rules or QualityRules()
    typed = typed_rows(raw, rules)
    return publishable(apply_quality_rules(typed, rules, use_z_score_filter), partition_keys)


@dataclass
class CurationRun:
    output_path: str
    audits: dict = field(default_factory=dict)


def _read_raw(spark: SparkSession, settings: JobSettings) -> DataFrame:
    return read_export(spark, settings.raw_path, settings.raw_format, settings.separator)


def run_curation(spark: SparkSession, settings: JobSettings, rules: QualityRules | None = None) -> CurationRun:
    """Run the standard job from its settings: read, curate, write, log the drop audit.

    Parquet input is read twice: once for the amount statistics (which also
    carries the NULL-drop audit as observed metrics, reading only the columns
    those need) and once for the write.  Delimited input is parsed once into a
    columnar table in the shared folder, which both passes then read.
    """
    rules = rules or QualityRules()
    raw = _read_raw(spark, settings)
    typed, audit = observe_null_drop(typed_rows(raw, rules), rules.critical)
    if settings.raw_format == "csv" and settings.use_z_score_filter and rules.outliers:
        # Delimited text is tokenized whole on every read; parse it once into a
        # columnar table so the statistics pass reads a single column.
        typed = materialize(typed, "typed-export")
    stats = None
    if settings.quarantine_path and settings.use_z_score_filter and rules.outliers:
        # Dataset and quarantine judge by the same bounds, so every row lands in exactly one of them.
        stats = taken_stats(apply_quality_rules(typed, rules, False), list(rules.outliers))
    curated = publishable(apply_quality_rules(typed, rules, settings.use_z_score_filter, stats), settings.partition_keys)
    sink_parquet_partitioned(curated, settings.output_path, settings.partition_keys, settings.compression)
    run = CurationRun(settings.output_path)
    run.audits["null_drop"] = log_null_drop(audit, rules.critical)
    _write_quarantine(raw, settings, rules, stats)
    log.info("Curated dataset written to %s partitioned by %s", settings.output_path, list(settings.partition_keys))
    return run


def _write_quarantine(raw: DataFrame, settings: JobSettings, rules: QualityRules, stats: DataFrame | None,
                      deduplicated: bool = False) -> None:
    if settings.quarantine_path:
        rejected = quarantine_rejected_rows(raw, rules, settings.use_z_score_filter, stats, deduplicated)
        rejected.write.mode("overwrite").option("compression", settings.compression).parquet(settings.quarantine_path)


def deduplicated_rows(raw: DataFrame, rules: QualityRules) -> DataFrame:
    """Typed rows after the critical drop and, if the rules ask for it, one per transaction, written to the shared folder.

    The outlier statistics then read only the amount column of that table, and
    the flags (per-card windows and joins) read it once, so neither the
    deduplication shuffle nor the flags run twice.
    """
    kept = drop_null_critical(typed_rows(raw, rules), rules.critical)
    return materialize(drop_duplicate_transactions(kept) if rules.drop_duplicates else kept, "deduplicated")


def curate_all_rules(deduplicated: DataFrame, rules: QualityRules | None = None, use_z_score_filter: bool = True,
                     partition_keys=("category",), stats: DataFrame | None = None) -> DataFrame:
    """``deduplicated_rows`` with the declared flags, fills, outlier filter and published columns.

    Flags add no rows, so the statistics over the deduplicated rows are those
    of the rows reaching the filter.
    """
    rules = rules or QualityRules()
    flagged = fill_null_defaults(add_fraud_flags(deduplicated, rules), rules.fills)
    if use_z_score_filter:
        if stats is None:
            stats = column_stats(deduplicated, list(rules.outliers))
        flagged = zscore_filter(flagged, outlier_thresholds(rules), stats)
    return publishable(flagged, partition_keys, (*FLAG_COLUMNS, IMPOSSIBLE_TRAVEL))


def run_curation_all_rules(spark: SparkSession, settings: JobSettings, rules: QualityRules | None = None) -> CurationRun:
    """The job with every declared rule on: type report, dedup, flags, optional filter, write.

    The audits count the data itself - the input, the deduplicated table and the
    written dataset - so tasks that run again cannot distort them.
    """
    rules = rules or QualityRules()
    raw = _read_raw(spark, settings)
    run = CurationRun(settings.output_path)
    deduplicated = deduplicated_rows(raw, rules)
    stats = None
    if settings.use_z_score_filter and rules.outliers:
        stats = taken_stats(deduplicated, list(rules.outliers))
    curated = curate_all_rules(deduplicated, rules, settings.use_z_score_filter, settings.partition_keys, stats)
    sink_parquet_partitioned(curated, settings.output_path, settings.partition_keys, settings.compression)
    _write_quarantine(raw, settings, rules, stats, rules.drop_duplicates)
    run.audits["type_report"] = type_report_rows(raw.agg(*type_check_aggregates(raw)).first().asDict())
    for column, expected, _, failed in run.audits["type_report"]:
        if failed:
            log.warning("Column %s: %d values are not of type %s", column, failed, expected)
    counted = null_drop_audit(typed_rows(raw, rules), rules.critical).first()
    after = {
        "read": counted.rows_before,
        "critical_null": counted.rows_after,
        "deduplicate": deduplicated.count(),
        "outlier": spark.read.parquet(settings.output_path).count(),
    }
    before = [counted.rows_before, *after.values()]
    run.audits["stages"] = [(stage, rows_in, rows_out) for (stage, rows_out), rows_in in zip(after.items(), before)]
    for stage, rows_in, rows_out in run.audits["stages"]:
        if rows_in > rows_out:
            log.warning("Stage %s removed %d rows", stage, rows_in - rows_out)
    return run
