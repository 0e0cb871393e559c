"""Reports checked against results worked out by hand.  All card data is made up for the tests."""

import datetime

from pyspark.sql import functions as F

from cardlake.operators.checks import (
    column_null_profile,
    cross_feed_conflicts,
    duplicate_audit,
    validate_column_types,
    validate_schema_contract,
)
from cardlake.operators.signals import flag_high_value, flag_impossible_travel, flag_multi_state
from cardlake.plans import cards, metrics
from cardlake.plans.curation import curate, run_curation, run_curation_all_rules
from cardlake.plans.directories import cardholder_master, merchant_master
from cardlake.plans.feeds import restated_label_changes
from cardlake.plans.history import transaction_version_history
from cardlake.schema import EXPORT_COLUMNS, RESTATED_COLUMNS
from cardlake.settings import JobSettings
from tests.helpers import export_rows

MERGED_COLUMNS = [c for c in EXPORT_COLUMNS if c not in ("trans_date", "trans_time")] + ["trans_date_trans_time"]
CARD = "trans_num string, cc_num string, trans_date_trans_time timestamp, amt double, is_fraud int, state string, merchant string"


def at(seconds: int, day: int = 1) -> datetime.datetime:
    return datetime.datetime(2026, 1, day) + datetime.timedelta(seconds=seconds)


def sale(i, **values):
    return dict(cc_num="4", trans_num=f"t{i}", trans_date="2026-01-02", trans_time="10:00:00", amt="10", is_fraud="0",
                category="food", state="SP") | values


def test_high_value_is_strictly_above(spark):
    df = spark.createDataFrame([(9999.99,), (10000.0,), (10000.01,), (None,), (-20000.0,)], "amt double")
    assert [r.possible_fraud_high_value for r in flag_high_value(df).collect()] == [0, 0, 1, 0, 0]


def test_column_types_count_failures(spark):
    rows = [sale(1, amt="1,5"), sale(2, amt=None), sale(3, is_fraud="yes"), sale(4, amt="7\n")]
    found = {r.column: (r.non_null, r.failed) for r in validate_column_types(export_rows(spark, rows)).collect()}
    assert found["amt"] == (3, 2) and found["is_fraud"] == (4, 1)


def test_schema_contract_counts_violations(spark):
    fields = [("cc_num", "string", False, None), ("dob", "string", True, "yyyy-MM-dd"), ("amt", "double", False, None), ("gone", "int", False, None)]
    rows = [sale(1, dob="1980-02-29"), sale(2, dob="31/12/1980", cc_num=None), sale(3, dob=None, amt="x")]
    found = {r.field: (r.present, r.null_violations, r.format_violations) for r in validate_schema_contract(export_rows(spark, rows), fields).collect()}
    assert found == {"cc_num": (True, 1, 0), "dob": (True, 0, 1), "amt": (True, 0, 1), "gone": (False, 0, 0)}


def test_outlier_filter_can_be_switched_off(spark):
    raw = export_rows(spark, [sale(i) for i in range(15)] + [sale(99, amt="50000")])
    assert curate(raw).count() == 15
    assert curate(raw, use_z_score_filter=False).where("amt = 50000").count() == 1


def test_null_profile(spark):
    df = spark.createDataFrame([("a", None), ("a", " "), ("b", ""), (None, "x")], "p string, q string")
    assert sorted(map(tuple, column_null_profile(df).collect())) == [("p", 4, 1, 0, 2), ("q", 4, 1, 2, 3)]


def test_duplicate_audit(spark):
    rows = [sale(1), sale(1), sale(1, amt="11"), sale(2), sale(3, trans_num=None), sale(3, trans_num=None), sale(5), sale(5)]
    assert sorted(map(tuple, duplicate_audit(export_rows(spark, rows)).collect())) == [("t1", 3, 2), ("t5", 2, 1)]


def test_cross_feed_conflicts(spark):
    merged = [sale(i, trans_date_trans_time="2026-01-02 10:00:00") for i in (1, 2, 2, 9)]
    merged[1]["amt"] = "12"
    found = cross_feed_conflicts(export_rows(spark, [sale(1), sale(2), sale(3)]), export_rows(spark, merged, MERGED_COLUMNS))
    assert sorted(map(tuple, found.collect())) == [("t1", 1, 1, True), ("t2", 1, 2, False)]


def test_restated_label_changes(spark):
    restated = [sale(1, is_fraud="1", restated_at="2026-02-01 00:00:00"), sale(2, restated_at="2026-02-01 00:00:00"),
                sale(7, is_fraud="1", restated_at=None)]
    found = restated_label_changes(export_rows(spark, [sale(1), sale(2), sale(3)]), export_rows(spark, restated, RESTATED_COLUMNS))
    assert [(r.trans_num, r.old_is_fraud, r.new_is_fraud) for r in found.collect()] == [("t1", 0, 1)]


def test_flag_precision_and_recall(spark):
    flags = "possible_fraud_high_value int, possible_fraud_fast_transactions int, possible_fraud_multi_state int, is_fraud int"
    df = spark.createDataFrame([(1, 0, 0, 1), (1, 0, 1, 0), (0, 0, 1, 0), (0, 0, 1, 1), (1, 0, 1, 1)], flags)
    found = {r.flag: tuple(r)[1:] for r in cards.flag_precision_recall(df).collect()}
    assert found == {"high_value": (3, 2, 2 / 3, 2 / 3), "fast_transactions": (0, 0, None, 0.0), "multi_state": (4, 2, 0.5, 2 / 3)}


def test_rolling_week_counts_seven_days(spark):
    rows = [("a", at(0, d), int(d == 1)) for d in (1, 1, 7, 8, 20)]
    found = metrics.rolling_7day_category_fraud(spark.createDataFrame(rows, "category string, trans_date_trans_time timestamp, is_fraud int"))
    assert sorted((r.day.day, r.total_transactions, r.total_fraud) for r in found.collect()) == [(1, 2, 2), (7, 3, 2), (8, 2, 0), (20, 1, 0)]


def test_distinct_cards_are_exact_for_small_categories(spark):
    df = spark.range(9000).select(F.when(F.col("id") < 8999, "big").otherwise("one").alias("category"), (F.col("id") % 3000).cast("string").alias("cc_num"))
    assert {r.category: (r.rows, r.cards) for r in metrics.approx_distinct_cards_by_category(df).collect()} == {"big": (8999, 3000), "one": (1, 1)}


def test_bursts_and_their_merchants(spark):
    # One card whose whole history is a single run over several minutes, and one with a pair and a lone row.
    rows = [(f"h{i}", "hot", at(9 * i), 1.0, int(i == 0), "SP", "m1") for i in range(60)]
    rows += [("a", "c", at(0), 2.0, 0, "SP", "m2"), ("b", "c", at(9), 3.0, 1, "RJ", None), ("d", "c", at(19), 4.0, 0, "SP", "m2"),
             ("u", "c", None, 5.0, 0, "SP", "m2"), ("n", None, at(5), 5.0, 0, "SP", "m2")]
    df = spark.createDataFrame(rows, CARD)
    found = {r.cc_num: tuple(r)[1:] for r in cards.fast_burst_sessions(df).collect()}
    assert found == {"hot": (at(0), at(531), 60, 60.0, 1), "c": (at(0), at(9), 2, 5.0, 1)}
    found = {r.merchant: tuple(r)[1:] for r in cards.merchant_burst_exposure(df, default_merchant="?").collect()}
    assert found == {"m1": (60, 60, 1.0, 1), "m2": (2, 1, 0.5, 0), "?": (1, 1, 1.0, 1)}
    assert {r.trans_num for r in flag_multi_state(df).where("possible_fraud_multi_state = 1").collect()} == {"a", "b", "d", "u"}


def test_velocity_counts_strictly_earlier_seconds(spark):
    rows = [("a", "c", at(0), 1.0), ("b", "c", at(3600), 2.0), ("c", "c", at(3600), 4.0), ("d", "c", at(3601), 8.0), ("e", "c", at(86401), 16.0)]
    df = spark.createDataFrame([(*r, 0, "SP", "m") for r in rows], CARD)
    found = {r.trans_num: tuple(r)[3:] for r in cards.card_velocity_features(df).collect()}
    assert found == {"a": (0, 0.0, 0, 0.0), "b": (1, 1.0, 1, 1.0), "c": (1, 1.0, 1, 1.0), "d": (2, 6.0, 3, 7.0), "e": (0, 0.0, 3, 14.0)}


def test_state_changes_skip_unknown_states(spark):
    rows = [("a", "SP"), ("b", None), ("c", "SP"), ("d", "RJ"), ("e", "SP")]
    df = spark.createDataFrame([(t, "c", at(100 * i), 1.0, 0, s, "m") for i, (t, s) in enumerate(rows)], CARD)
    assert sorted((r.trans_num, r.from_state, r.to_state) for r in cards.card_state_changes(df).collect()) == [("d", "SP", "RJ"), ("e", "RJ", "SP")]


def test_all_rules_quarantine_and_stage_counts(spark, scratch):
    rows = [sale(i) for i in range(15)] + [sale(0), sale(20, amt="50000"), sale(21, cc_num=None), sale(22, amt="n/a")]
    export_rows(spark, rows).write.parquet(f"{scratch}/raw")
    settings = JobSettings(f"{scratch}/raw", f"{scratch}/out", "parquet", quarantine_path=f"{scratch}/rejected")
    run = run_curation_all_rules(spark, settings)
    assert run.audits["stages"] == [("read", 19, 19), ("critical_null", 19, 17), ("deduplicate", 17, 16), ("outlier", 16, 15)]
    found = spark.read.parquet(f"{scratch}/rejected").collect()
    assert sorted((r.trans_num, r.reason) for r in found) == [("t0", "duplicate"), ("t20", "outlier"), ("t21", "critical_null"), ("t22", "critical_null")]


def test_category_is_filled_under_other_partition_keys(spark, scratch):
    export_rows(spark, [sale(1, category=None), sale(2)]).write.parquet(f"{scratch}/raw")
    run_curation(spark, JobSettings(f"{scratch}/raw", f"{scratch}/out", "parquet", partition_keys=("state",)))
    out = spark.read.parquet(f"{scratch}/out")
    assert sorted((r.category, r.state) for r in out.collect()) == [("desconhecido", "SP"), ("food", "SP")]


def test_impossible_travel(spark):
    sp, rio, recife = (-23.5, -46.6), (-22.9, -43.2), (-8.0, -34.9)
    # Home is in Sao Paulo: a jump to Recife within the hour is flagged, a slow one, a near one and the way home are not.
    visits = [("a", 0, sp), ("b", 3599, recife), ("c", 3700, sp), ("d", 8000, recife), ("e", 8001, (float("nan"), 0.0)), ("f", None, rio), ("g", 8002, (95.0, 0.0))]
    rows = [(t, "c", None if s is None else at(s), *sp, *place) for t, s, place in visits]
    df = spark.createDataFrame(rows, "trans_num string, cc_num string, trans_date_trans_time timestamp, lat double, long double, merch_lat double, merch_long double")
    found = {r.trans_num: r.possible_fraud_impossible_travel for r in flag_impossible_travel(df).collect()}
    assert found == {"a": 0, "b": 1, "c": 0, "d": 0, "e": 0, "f": 0, "g": 0}


def test_common_purchase_points(spark):
    month = 30 * 86400
    rows = [("1", "x", 0, " shop "), ("2", "x", month, "mall"), ("3", "y", 0, "shop"), ("4", "y", 5, "shop"), ("5", "y", month + 6, "mall"), ("6", "z", 9, "shop"), ("7", "z", 9, None)]
    frauds = {"2", "5"}
    df = spark.createDataFrame([(t, c, at(s), 1.0, int(t in frauds), "SP", m) for t, c, s, m in rows], CARD)
    found = {r.merchant: tuple(r)[1:] for r in cards.common_purchase_points(df).collect()}
    assert found == {"shop": (3, 1, 1 / 3, 0.5), "mall": (2, 0, 0.0, 0.0)}


def test_merchant_spellings_share_one_entry(spark):
    rows = [("Café  Sol", "food", "1"), ("Cafe\u0301 Sol ", " Food", "2"), ("Café  Sol", "fuel", "1"), ("Cafe Sol", None, None), ("  ", "food", "1"), (None, "food", "1")]
    found = {r.merchant_name: r for r in merchant_master(spark.createDataFrame(rows, "merchant string, category string, cc_num string")).collect()}
    assert {n: tuple(r)[2:] for n, r in found.items()} == {"café sol": ("Café  Sol", 2, "food", 3, 2), "cafe sol": ("Cafe Sol", 1, None, 1, 0)}
    assert len({r.merchant_id for r in found.values()}) == 2


def test_cardholder_details_follow_most_rows(spark):
    row = dict(cc_num="1", gender="f", first="Ana", zip="01000", dob="1980-02-30")
    rows = [row, row | {"gender": "F ", "first": "Eva", "zip": "900"}, row | {"first": "Eva", "dob": "1981-01-01"}, dict(cc_num="2"), dict(cc_num=None, first="x")]
    typed = export_rows(spark, rows).withColumn("zip", F.col("zip").cast("int"))
    found = {r.cc_num: r for r in cardholder_master(typed).collect()}
    one, two = found["1"], found["2"]
    assert (one.gender, one["first"], one.zip, one.dob, one.transactions, one.contested) == ("F", "Eva", 1000, "1981-01-01", 3, ["first", "zip"])
    assert (two["first"], two.zip, two.transactions, two.contested) == (None, None, 1, []) and len(found) == 2


def test_versions_follow_each_other(spark):
    times = [None, "2026-03-01 00:00:00", "2026-02-01 00:00:00", "2026-02-01 00:00:00"]
    restated = [sale(1, amt=str(20 + i), is_fraud=str(int(i == 3)), restated_at=t) for i, t in enumerate(times)] + [sale(9, restated_at=times[1])]
    history = transaction_version_history(export_rows(spark, [sale(1), sale(1), sale(2)]), export_rows(spark, restated, RESTATED_COLUMNS))
    day = {None: None, 2: datetime.datetime(2026, 2, 1), 3: datetime.datetime(2026, 3, 1)}
    found = sorted((r.trans_num, r.version, r.source, r.amt, r.is_current) for r in history.collect())
    assert found == [("t1", 1, "export", 10.0, False), ("t1", 2, "restatement", 20.0, False), ("t1", 3, "restatement", 23.0, False),
                     ("t1", 4, "restatement", 21.0, True), ("t2", 1, "export", 10.0, True), ("t9", 1, "restatement", 10.0, True)]
    spans = {r.version: (r.valid_from, r.valid_to) for r in history.where("trans_num = 't1'").collect()}
    assert spans == {1: (None, None), 2: (None, day[2]), 3: (day[2], day[3]), 4: (day[3], None)}
