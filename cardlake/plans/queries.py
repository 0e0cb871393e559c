"""Named queries over a landing folder of export tables.

Every function takes ``(spark, tables_dir)``: ``tables_dir`` holds the text
Parquet tables ``txn_export``, ``txn_export_merged`` and ``txn_restated``.  Each
returns a lazy DataFrame over the whole tables (jobs that publish a dataset
write it first and return it read back).
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import checks, enrich, nulls, outliers, publishing, signals, typing
from cardlake.operators.dedup import drop_duplicate_transactions as _dedup
from cardlake.plans import arrivals, cards, curation, directories, feeds, history, hotspots, metrics, misspellings, rings, sharing, shifts
from cardlake.plans.curation import apply_quality_rules as _apply_rules
from cardlake.plans.curation import run_curation
from cardlake.plans.materialize import materialize
from cardlake.plans.tables import EXPORT, MERGED, RESTATED, curated, export_settings, publish, read_table
from cardlake.schema import TS, curated_schema
from cardlake.settings import QualityRules
from cardlake.sources import curated as sink
from cardlake.workspace import fresh_folder

RULES = QualityRules()
log = logging.getLogger(__name__)


def export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily export as landed text."""
    return read_table(spark, tables_dir, EXPORT)


def typed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn_export after the time merge and numeric casts."""
    return typing.type_export(export_rows(spark, tables_dir))


def critical_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export rows without a missing critical value."""
    return nulls.drop_null_critical(typed_export(spark, tables_dir), RULES.critical)


def deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export rows after the critical drop, one per transaction number."""
    return _dedup(critical_kept(spark, tables_dir))


def deduplicated_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated rows written once to the shared folder and read back.

    Per-card reports read the deduplicated rows from several branches (ordered
    windows, per-bucket carries, joins); reading a written table keeps the
    deduplication shuffle from running once per branch.
    """
    return materialize(deduplicated(spark, tables_dir), "deduplicated")


# --- typing and enrichment -------------------------------------------------

def merge_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn_export with trans_date and trans_time replaced by the UTC timestamp trans_date_trans_time."""
    return typing.merge_date_time(export_rows(spark, tables_dir))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn_export with the nine numeric columns typed; junk text becomes NULL."""
    return typing.cast_columns(export_rows(spark, tables_dir))


def _time_feature(spark: SparkSession, tables_dir: str, feature: str) -> DataFrame:
    """One time feature with trans_num and the timestamp."""
    rows = enrich.enrich_time_features(typing.merge_date_time(export_rows(spark, tables_dir)))
    return rows.select("trans_num", TS, feature)


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trans_num, timestamp and its UTC hour for every export row."""
    return _time_feature(spark, tables_dir, "hour_of_day")


def day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trans_num, timestamp and its UTC weekday ('Unknown' without a time)."""
    return _time_feature(spark, tables_dir, "day_of_week")


def transaction_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trans_num, timestamp and its period of day (Madrugada, Manhã, Tarde, Noite)."""
    return _time_feature(spark, tables_dir, "transaction_period")


def enrich_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export rows with hour_of_day, day_of_week and transaction_period appended."""
    return enrich.enrich_time_features(typed_export(spark, tables_dir))


def period_from_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period of day recomputed from hour_of_day through the configured label-to-hours mapping."""
    rows = enrich.enrich_time_features(typed_export(spark, tables_dir))
    return enrich.period_from_mapping(rows, RULES.period_mapping, RULES.period_fallback).select(
        "trans_num", TS, "hour_of_day", "transaction_period"
    )


# --- null and outlier rules ------------------------------------------------

def fill_null_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export rows with missing merchant, city, state and coordinates filled by defaults."""
    return nulls.fill_null_defaults(typed_export(spark, tables_dir), RULES.fills)


def drop_null_critical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export rows without a missing card number, amount or fraud label."""
    return critical_kept(spark, tables_dir)


def _log_null_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the critical-NULL drop audit (one aggregate), log a positive count, return it."""
    audit = nulls.null_drop_audit(typed_export(spark, tables_dir), RULES.critical).first()
    if audit.rows_dropped > 0:
        log.warning("Dropped %d rows with NULL in critical columns %s", audit.rows_dropped, list(RULES.critical))
    return spark.createDataFrame([audit], "rows_before bigint, rows_after bigint, rows_dropped bigint")


def null_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after the critical-NULL drop, and the difference (logged when positive)."""
    return _log_null_drop(spark, tables_dir)


def apply_null_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical-NULL drop (its audit logged), then default fills, on the typed export."""
    _log_null_drop(spark, tables_dir)
    return nulls.apply_null_policy(typed_export(spark, tables_dir), RULES.critical, RULES.fills)


def column_mean_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of amt over the rows left after the critical drop."""
    return outliers.column_mean_stddev(critical_kept(spark, tables_dir), "amt")


def zscore_outlier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after the critical drop whose amount is within three sample deviations of the mean."""
    return outliers.zscore_filter(critical_kept(spark, tables_dir), {"amt": 3.0})


def zscore_outlier_multi_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows within three sample deviations on both amt and city_pop, statistics from one pass."""
    return outliers.zscore_filter(critical_kept(spark, tables_dir), {"amt": 3.0, "city_pop": 3.0})


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched export rows after the null policy and the z-score rule on amt."""
    return _apply_rules(enrich.enrich_time_features(typed_export(spark, tables_dir)), RULES)


# --- publishing steps ------------------------------------------------------

def drop_internal_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn_export without the internal profile, acct_num and time_diff columns."""
    return publishing.drop_internal_columns(export_rows(spark, tables_dir))


def default_partition_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn_export with NULL or empty category replaced by 'desconhecido'."""
    return publishing.default_partition_value(export_rows(spark, tables_dir))


# --- whole jobs --------------------------------------------------------------

def curate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the standard job on txn_export, publish it for the metrics and return it."""
    settings = export_settings(spark, tables_dir, EXPORT)
    run_curation(spark, settings, RULES)
    publish(spark, tables_dir, settings.output_path, EXPORT)
    return sink.scan_parquet_partitioned(spark, settings.output_path, curated_schema())


def curate_merged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard job on the feed whose time arrives as one text column."""
    settings = export_settings(spark, tables_dir, MERGED)
    run_curation(spark, settings, RULES)
    return sink.scan_parquet_partitioned(spark, settings.output_path, curated_schema())


def outlier_filter_toggle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard job with the z-score filter switched off."""
    settings = export_settings(spark, tables_dir, EXPORT, use_z_score_filter=False)
    run_curation(spark, settings, RULES)
    return sink.scan_parquet_partitioned(spark, settings.output_path, curated_schema())


# --- metrics over the published dataset -------------------------------------

def fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, fraud count, fraud rate and mean amounts over the published dataset."""
    return metrics.fraud_summary(curated(spark, tables_dir))


def fraud_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud count and rate per category, most fraud first."""
    return metrics.fraud_by_category(curated(spark, tables_dir))


def fraud_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud count and rate per period of day, most fraud first."""
    return metrics.fraud_by_period(curated(spark, tables_dir))


def order_by_fraud_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category breakdown with an explicit 1-based position."""
    return metrics.order_by_fraud_count(metrics.fraud_by_category(curated(spark, tables_dir)), "category")


def fraud_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate per weekday."""
    return metrics.fraud_by_day_of_week(curated(spark, tables_dir))


def fraud_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate per UTC hour (rows without a time left out)."""
    return metrics.fraud_by_hour_of_day(curated(spark, tables_dir))


def fraud_by_category_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate per category and period of day."""
    return metrics.fraud_by_category_period(curated(spark, tables_dir))


def fraud_rate_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-by-period counts with both subtotals and the grand total."""
    return metrics.fraud_rate_cube(curated(spark, tables_dir))


def fraud_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate per cardholder state after fills."""
    return metrics.fraud_by_state(curated(spark, tables_dir))


def top_fraud_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 merchants with most fraud, with their rates."""
    return metrics.top_fraud_merchants(curated(spark, tables_dir), 20)


def top_active_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most active cards and their share of all curated rows."""
    return metrics.top_active_cards(curated(spark, tables_dir), 10)


def daily_fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: transactions, frauds, rate, total and fraud amounts."""
    return metrics.daily_fraud_trend(curated(spark, tables_dir))


def rolling_7day_category_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling transactions, frauds and rate per category and active day."""
    return metrics.rolling_7day_category_fraud(curated(spark, tables_dir))


def category_fraud_drilldown(spark: SparkSession, tables_dir: str, category: str = "online_retail") -> DataFrame:
    """The headline figures for one category, reading only its partition."""
    return metrics.category_fraud_drilldown(curated(spark, tables_dir), category)


def card_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: transactions, frauds, total amount, first and last time, distinct merchants."""
    return metrics.card_fraud_profile(curated(spark, tables_dir))


def amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per category."""
    return metrics.amount_quantiles_by_category(curated(spark, tables_dir))


def approx_distinct_cards_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cards per category from one sketch each, exact up to tens of thousands of cards."""
    return metrics.approx_distinct_cards_by_category(curated(spark, tables_dir))


# --- raw-feed reports ---------------------------------------------------------

def validate_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared column of the merged feed: non-NULL values and values failing their type."""
    return checks.validate_column_types(read_table(spark, tables_dir, MERGED))


def validate_schema_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field of the schema contract: presence, NULL and format violations on the merged feed."""
    return checks.validate_schema_contract(read_table(spark, tables_dir, MERGED))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export column: rows, NULLs, blank values and exact distinct values."""
    return checks.column_null_profile(export_rows(spark, tables_dir))


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction numbers delivered more than once, with copies and distinct versions."""
    return checks.duplicate_audit(export_rows(spark, tables_dir))


def cross_feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction numbers in both export feeds, their row counts and whether all rows agree."""
    return checks.cross_feed_conflicts(export_rows(spark, tables_dir), read_table(spark, tables_dir, MERGED))


# --- deduplication and signals -------------------------------------------------

def drop_duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction number after the critical drop; rows without a number all stay.

    The number of rows removed is logged, from the counts of input and result.
    """
    kept = critical_kept(spark, tables_dir)
    rows = materialize(_dedup(kept), "deduplicated")
    before = kept.count()
    log.warning("Deduplication by trans_num removed %d of %d rows", before - rows.count(), before)
    return rows


def flag_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows flagged when the amount exceeds the high-value threshold."""
    return signals.flag_high_value(deduplicated(spark, tables_dir), RULES.high_value_threshold)


def flag_fast_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows with the gap to the card's previous transaction and the fast flag."""
    return signals.flag_fast_transactions(deduplicated_table(spark, tables_dir), RULES.fast_transaction_seconds)


def flag_multi_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows flagged when their card shows two or more states."""
    return signals.flag_multi_state(deduplicated_table(spark, tables_dir))


# --- card-level reports ---------------------------------------------------------

def multi_state_card_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with two or more states, the states, their transactions and frauds."""
    return cards.multi_state_card_list(deduplicated(spark, tables_dir))


def fast_burst_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast-burst review cases: runs of a card's transactions within the fast limit of each other."""
    return cards.fast_burst_sessions(deduplicated_table(spark, tables_dir), RULES.fast_transaction_seconds)


def flag_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared flag: flagged rows, flagged frauds, precision and recall (filter off)."""
    rows = curation.deduplicated_rows(export_rows(spark, tables_dir), RULES)
    return cards.flag_precision_recall(curation.curate_all_rules(rows, RULES, use_z_score_filter=False))


# --- the job with every declared rule ---------------------------------------------

def curate_transactions_all_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job with every declared rule on and return the written dataset."""
    settings = export_settings(spark, tables_dir, EXPORT)
    curation.run_curation_all_rules(spark, settings, RULES)
    return sink.scan_parquet_partitioned(spark, settings.output_path, curated_schema(extra_flags=True))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts entering and leaving each stage of the full-rules job, from its own run."""
    settings = export_settings(spark, tables_dir, EXPORT)
    run = curation.run_curation_all_rules(spark, settings, RULES)
    return spark.createDataFrame(run.audits["stages"], "stage string, rows_in bigint, rows_out bigint")


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the standard job with a quarantine table beside the dataset and return that table."""
    settings = export_settings(spark, tables_dir, EXPORT)
    settings = replace(settings, quarantine_path=settings.output_path + "-quarantine")
    curation.run_curation(spark, settings, RULES)
    return spark.read.parquet(settings.quarantine_path)


# --- sinks and scans ---------------------------------------------------------------

def sink_parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows written partitioned by category, read back with the written schema."""
    path = fresh_folder(spark, "sink")
    sink.sink_parquet_partitioned(curation.curate(export_rows(spark, tables_dir), RULES), path, ["category"])
    return sink.scan_parquet_partitioned(spark, path, curated_schema())


def sink_compression(spark: SparkSession, tables_dir: str, codec: str = "snappy") -> DataFrame:
    """Curated rows written with the given Parquet codec, read back."""
    path = fresh_folder(spark, f"sink-{codec}")
    sink.sink_parquet_partitioned(curation.curate(export_rows(spark, tables_dir), RULES), path,
                                  ["category"], compression=codec)
    return sink.scan_parquet_partitioned(spark, path, curated_schema())


def scan_parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published curated dataset read back with its schema."""
    return curated(spark, tables_dir)


# --- both feeds and corrections ------------------------------------------------------

def dedup_across_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per transaction number over both export feeds."""
    return feeds.dedup_across_feeds(export_rows(spark, tables_dir), read_table(spark, tables_dir, MERGED))


def curate_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both export feeds curated together, one row per transaction number, written and read back."""
    path = fresh_folder(spark, "curated-all-feeds")
    rows = feeds.curate_all_feeds(export_rows(spark, tables_dir), read_table(spark, tables_dir, MERGED), RULES)
    sink.sink_parquet_partitioned(rows, path, ["category"])
    return sink.scan_parquet_partitioned(spark, path, curated_schema())


def restated_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose winning restatement changes the fraud label."""
    return feeds.restated_label_changes(export_rows(spark, tables_dir), read_table(spark, tables_dir, RESTATED), RULES)


# --- fraud score ------------------------------------------------------------------------


# --- arrival and burst reports --------------------------------------------------------

def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of txn_export rows against the rows delivered before them, per band."""
    landed = spark.read.parquet(f"{tables_dir.rstrip('/')}/{EXPORT}.parquet")
    return arrivals.late_arrival_profile(landed)


def merchant_burst_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: timed transactions, those inside fast-burst runs, share and frauds."""
    return cards.merchant_burst_exposure(deduplicated_table(spark, tables_dir), RULES.fast_transaction_seconds)


def card_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a card's state over the deduplicated rows, in event-time order."""
    return cards.card_state_changes(deduplicated_table(spark, tables_dir))


def card_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deduplicated timed row: the card's transactions and amount in the previous hour and day."""
    return cards.card_velocity_features(deduplicated_table(spark, tables_dir))


def merchant_category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants whose curated transactions carry two or more category texts."""
    return metrics.merchant_category_drift(curated(spark, tables_dir))


def daily_card_spend_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-days spending at least three times the card's median day (cards with five or more days)."""
    return metrics.daily_card_spend_outliers(curated(spark, tables_dir))


def restatement_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: corrections, and the median, 90th percentile and maximum of their lag in hours."""
    return feeds.restatement_lag_profile(read_table(spark, tables_dir, RESTATED))


def merchant_distance_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated transactions over 500 km from home and from the card's merchant of under an hour before."""
    return cards.merchant_distance_anomalies(deduplicated_table(spark, tables_dir))


def flag_impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows flagged when the card could not have travelled from its previous merchant in time."""
    return signals.flag_impossible_travel(deduplicated_table(spark, tables_dir))


def common_purchase_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where cards were used in the 30 days before their first fraud, with share and lift."""
    return cards.common_purchase_points(deduplicated_table(spark, tables_dir))


def quarantine_all_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full-rules job with a quarantine table beside the dataset and return that table."""
    settings = export_settings(spark, tables_dir, EXPORT)
    settings = replace(settings, quarantine_path=settings.output_path + "-quarantine")
    curation.run_curation_all_rules(spark, settings, RULES)
    return spark.read.parquet(settings.quarantine_path)


# --- directories and history -------------------------------------------------------------

def merchant_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One directory entry per merchant over both feeds, joining the variants of its name."""
    return materialize(directories.merchant_master(dedup_across_feeds(spark, tables_dir)), "merchants")


def merchant_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of merchant names a few letters apart, to review and merge entries of the directory."""
    return misspellings.similar_names(merchant_master(spark, tables_dir))


def category_fraud_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which a category's fraud rate moves to a lasting new level."""
    return shifts.category_fraud_shifts(curated(spark, tables_dir))


def merchant_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places around which fraud hits several cards at twice the usual rate or more."""
    return hotspots.merchant_hotspots(deduplicated_table(spark, tables_dir))


def card_merchant_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of cards and merchants tied together by fraud."""
    return rings.card_merchant_rings(deduplicated(spark, tables_dir))


def cardholder_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per card over both feeds with its best-supported cardholder details."""
    rows = materialize(dedup_across_feeds(spark, tables_dir), "deduplicated-feeds")
    return materialize(directories.cardholder_master(rows), "cardholders")


def transaction_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known version of each transaction with the time for which it was valid."""
    export, restated = export_rows(spark, tables_dir), read_table(spark, tables_dir, RESTATED)
    return materialize(history.transaction_version_history(export, restated, RULES), "versions")


def fraud_figures_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud figures of each month as known at every month's end, to see how far corrections move them."""
    unnumbered = deduplicated(spark, tables_dir).where(F.col("trans_num").isNull())
    return history.fraud_figures_as_known(transaction_version_history(spark, tables_dir), unnumbered)


# --- sharing ---------------------------------------------------------------------------------

def publish_pseudonymised_transactions(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Write the curated transactions without identifiers as a dataset of its own, and return it read back."""
    shared = sharing.pseudonymised_transactions(curated(spark, tables_dir), key)
    return materialize(shared, "shared-transactions")
