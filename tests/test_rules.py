import datetime
import random

import pytest
from pyspark.sql import functions as F

from cardlake.operators.dedup import drop_duplicate_transactions, latest_restatement, split_repeated
from cardlake.operators.enrich import enrich_time_features, period_from_mapping
from cardlake.operators.nulls import apply_null_policy, drop_null_critical, fill_null_defaults, null_drop_audit
from cardlake.operators.outliers import column_mean_stddev, zscore_filter
from cardlake.operators.publishing import default_partition_value, drop_internal_columns
from cardlake.operators.typing import cast_columns, merge_date_time
from cardlake.plans import metrics
from cardlake.plans.curation import apply_quality_rules
from cardlake.settings import OutlierRule, QualityRules


def test_period_changes_on_the_hour(spark):
    edges = {0: "Madrugada", 5: "Madrugada", 6: "Manhã", 11: "Manhã", 12: "Tarde", 17: "Tarde", 18: "Noite", 23: "Noite"}
    times = [(datetime.datetime(2026, 2, 28, h, m, s),) for h in edges for m, s in ((0, 0), (59, 59))]
    rows = enrich_time_features(spark.createDataFrame(times, "trans_date_trans_time timestamp")).collect()
    assert len(rows) == 16
    assert all((r.transaction_period, r.day_of_week) == (edges[r.hour_of_day], "Sat") for r in rows)


def test_rows_without_a_time_have_no_hour(spark):
    rows = enrich_time_features(spark.createDataFrame([(None,)] * 2, "trans_date_trans_time timestamp")).collect()
    assert {(r.hour_of_day, r.day_of_week, r.transaction_period) for r in rows} == {(None, "Unknown", "Noite")}


def test_null_policy_drops_before_it_fills(spark):
    # A filled column that is also critical cannot save a row.
    df = spark.createDataFrame([(1, None, None), (2, "x", None), (3, "y", "Recife")], "id int, card string, city string")
    got = apply_null_policy(df, ["card"], {"card": "none", "city": "?"}).collect()
    assert sorted((r.id, r.card, r.city) for r in got) == [(2, "x", "?"), (3, "y", "Recife")]


def test_outlier_bounds_follow_the_factor(spark):
    # The factor that puts the bounds at the outermost values, a little more and a little less.
    values = [-3.0, -1.0, -1.0, 0.0, 1.0, 1.0, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "amt double")
    stats = column_mean_stddev(df).first()
    assert (stats.mean, round(stats.stddev, 9)) == (0.0, round((22 / 6) ** 0.5, 9))
    factor = 3.0 / stats.stddev
    assert zscore_filter(df, {"amt": factor * 1.000001}).count() == 7
    assert zscore_filter(df, {"amt": factor * 0.999999}).count() == 5


def test_nan_amount_is_missing_and_nan_coordinate_is_filled(spark):
    df = spark.createDataFrame([("a", float("nan"), 1.0), ("b", 2.0, float("nan"))],
                               "cc_num string, amt double, lat double")
    assert [r.cc_num for r in drop_null_critical(df, ["amt"]).collect()] == ["b"]
    assert [r.lat for r in fill_null_defaults(df, {"lat": 0.0}).orderBy("cc_num").collect()] == [1.0, 0.0]
    audit = null_drop_audit(df, ["amt"]).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_dropped) == (2, 1, 1)


def test_empty_strings_are_values(spark):
    df = spark.createDataFrame([("", None), ("  ", "x")], "cc_num string, merchant string")
    assert drop_null_critical(df, ["cc_num"]).count() == 2
    got = sorted(r.merchant for r in fill_null_defaults(df, {"merchant": "Desconhecido"}).collect())
    assert got == ["Desconhecido", "x"]


@pytest.mark.parametrize("copies,removed", [(9, False), (10, True)])
def test_zscore_needs_enough_rows(spark, copies, removed):
    df = spark.createDataFrame([(1.0,)] * copies + [(1e6,)], "amt double")
    assert (zscore_filter(df, {"amt": 3}).where("amt > 10").count() == 0) == removed


def test_zscore_degenerate_inputs(spark):
    empty = spark.createDataFrame([], "amt double")
    assert zscore_filter(empty, {"amt": 3}).count() == 0
    one = spark.createDataFrame([(5.0,)], "amt double")
    assert zscore_filter(one, {"amt": 3}).count() == 1
    same = spark.createDataFrame([(0.1,)] * 7, "amt double").repartition(4)
    assert zscore_filter(same, {"amt": 3}).count() == 7
    stats = column_mean_stddev(one).first()
    assert stats.mean == 5.0 and stats.stddev is None


def test_zscore_drops_nan_and_infinite(spark):
    rows = [(float(i),) for i in range(30)] + [(float("nan"),), (float("inf"),), (None,)]
    df = spark.createDataFrame(rows, "amt double")
    assert zscore_filter(df, {"amt": 3}).count() == 30


def test_unknown_outlier_method_is_rejected():
    with pytest.raises(ValueError):
        OutlierRule("iqr", 1.5)
    with pytest.raises(ValueError):
        QualityRules.from_mapping({"validation": {"outlier_detection": {"amt": {"method": "mad"}}}})


def test_quality_rules_statistics_after_drop(spark):
    rows = [("c", 10.0, 0)] * 20 + [(None, 1e9, 0), ("c", 500.0, 1)]
    df = spark.createDataFrame(rows, "cc_num string, amt double, is_fraud int")
    rules = QualityRules(fills={})
    assert apply_quality_rules(df, rules).count() == 20


def test_overlapping_period_mapping_is_rejected(spark):
    df = spark.createDataFrame([(3,)], "hour_of_day int")
    with pytest.raises(ValueError):
        period_from_mapping(df, {"A": [1, 2, 3], "B": [3, 4]})
    custom = period_from_mapping(df, {"Early": [0, 1, 2, 3]}, fallback="Other").first()
    assert custom.transaction_period == "Early"


def test_merge_keeps_order_and_casts(spark, ):
    df = spark.createDataFrame(
        [("tn", "2026-01-01", "10:00:00", "01234", "1,234.56", "2")],
        "trans_num string, trans_date string, trans_time string, zip string, amt string, is_fraud string",
    )
    merged = cast_columns(merge_date_time(df))
    assert merged.columns == ["trans_num", "trans_date_trans_time", "zip", "amt", "is_fraud"]
    row = merged.first()
    assert (row.zip, row.amt, row.is_fraud) == (1234, None, 2)
    only_date = spark.createDataFrame([("2026-01-01",)], "trans_date string")
    assert merge_date_time(only_date).columns == ["trans_date"]


def test_partition_default_and_internal_columns(spark):
    df = spark.createDataFrame([(None, "a", "p"), ("", "b", "p"), (" Pharmacy ", "c", "p")],
                               "category string, acct_num string, profile string")
    got = [r.category for r in default_partition_value(df).collect()]
    assert got == ["desconhecido", "desconhecido", " Pharmacy "]
    assert drop_internal_columns(df).columns == ["category"]


def test_metrics_edge_cases(spark):
    empty = spark.createDataFrame([], "category string, is_fraud int, amt double")
    row = metrics.fraud_summary(empty).first()
    assert (row.total_transactions, row.total_fraud, row.fraud_rate_pct, row.avg_fraud_value) == (0, 0, None, None)
    no_fraud = spark.createDataFrame([("a", 0, 1.0), ("a", 2, 3.0)], "category string, is_fraud int, amt double")
    row = metrics.fraud_summary(no_fraud).first()
    assert (row.total_fraud, row.fraud_rate_pct, row.avg_transaction_value, row.avg_fraud_value) == (0, 0.0, 2.0, None)


def test_breakdown_ties_by_key(spark):
    rows = [("b", 1, 1.0), ("a", 1, 1.0), ("c", 0, 1.0)]
    df = spark.createDataFrame(rows, "category string, is_fraud int, amt double")
    ranked = metrics.order_by_fraud_count(metrics.fraud_by_category(df)).orderBy("position").collect()
    assert [(r.position, r.category) for r in ranked] == [(1, "a"), (2, "b"), (3, "c")]
    one_in_32 = spark.createDataFrame([("x", 1, 1.0)] + [("x", 0, 1.0)] * 31, "category string, is_fraud int, amt double")
    assert metrics.fraud_by_category(one_in_32).first().fraud_rate_pct == 3.12


def test_duplicates_keep_earliest_and_all_null_keys(spark):
    t1, t2 = datetime.datetime(2026, 1, 2), datetime.datetime(2026, 1, 1)
    rows = [("k", t1, 1.0), ("k", t2, 2.0), ("k", None, 3.0), (None, t1, 4.0), (None, t1, 4.0)]
    df = spark.createDataFrame(rows, "trans_num string, trans_date_trans_time timestamp, amt double")
    got = sorted((r.trans_num or "", r.amt) for r in drop_duplicate_transactions(df).collect())
    assert got == [("", 4.0), ("", 4.0), ("k", 2.0)]


def test_rows_with_a_number_of_their_own_are_set_apart(spark):
    rows = [("a", 1.0), ("b", 2.0), ("b", 3.0), (None, 4.0), (None, 4.0), ("c", 5.0)]
    df = spark.createDataFrame(rows, "trans_num string, amt double")
    parts = [sorted(r.amt for r in part.collect()) for part in split_repeated(df, "trans_num")]
    assert parts == [[1.0, 4.0, 4.0, 5.0], [2.0, 3.0]]
    # With more repeated numbers than are sent to every task, all rows with a number are compared.
    parts = [sorted(r.amt for r in part.collect()) for part in split_repeated(df, "trans_num", most_sent=0)]
    assert parts == [[4.0, 4.0], [1.0, 2.0, 3.0, 5.0]]


def test_duplicate_ties_use_remaining_columns(spark):
    t = datetime.datetime(2026, 1, 1)
    rows = [("k", t, 9.0, None), ("k", t, 1.0, "z"), ("k", t, 1.0, "a"), ("k", t, 1.0, None)]
    df = spark.createDataFrame(rows, "trans_num string, trans_date_trans_time timestamp, amt double, merchant string")
    row = drop_duplicate_transactions(df).first()
    assert (row.amt, row.merchant) == (1.0, "a")


def test_restatement_winner_rules(spark):
    late, early = datetime.datetime(2026, 3, 2), datetime.datetime(2026, 3, 1)
    rows = [("k", early, 1, 1.0), ("k", late, 0, 2.0), ("k", late, 1, 3.0), ("k", None, 1, 4.0),
            ("j", None, 0, 5.0), ("j", None, 1, 6.0)]
    df = spark.createDataFrame(rows, "trans_num string, restated_at timestamp, is_fraud int, amt double")
    got = {r.trans_num: r.amt for r in latest_restatement(df).collect()}
    assert got == {"k": 3.0, "j": 6.0}


def test_rank_all_matches_a_full_sort(spark):
    rng = random.Random(5)
    # A column besides the sort keys keeps Spark from sharing one shuffle between the branches.
    rows = [(rng.randint(0, 40), f"k{i:05d}", rng.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "total_fraud int, category string, extra double").repartition(5)
    ranked = metrics.rank_all(df, [F.col("total_fraud").desc(), F.col("category").asc()], partitions=6)
    got = sorted((r.position, r.total_fraud, r.category, r.extra) for r in ranked.collect())
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert got == [(i + 1, *row) for i, row in enumerate(want)]
