"""Fraud per period of day against a direct count of the curated rows."""

from collections import Counter

from cardlake.plans import queries


def test_fraud_by_period_equals_a_direct_count(spark, small_tables):
    # The first hour after each period.
    periods = {6: "Madrugada", 12: "Manhã", 18: "Tarde", 24: "Noite"}
    rows = queries.scan_parquet_partitioned(spark, small_tables).select("trans_date_trans_time", "is_fraud").selectExpr(
        "hour(trans_date_trans_time) AS hour", "is_fraud"
    ).collect()
    total, frauds = Counter(), Counter()
    for row in rows:
        # Rows without a time count as night.
        period = "Noite" if row.hour is None else next(name for end, name in periods.items() if row.hour < end)
        total[period] += 1
        frauds[period] += row.is_fraud == 1
    found = {r["period"]: r for r in queries.fraud_by_period(spark, small_tables).collect()}
    assert set(found) == set(total)
    for period in total:
        assert found[period]["total_fraud"] == frauds[period]
        assert found[period]["fraud_rate_pct"] == round(frauds[period] / total[period] * 100, 2)
