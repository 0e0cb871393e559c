"""Arrival lateness against a direct running maximum over the delivered row order."""

import os

import pandas as pd

from cardlake.plans.arrivals import arrival_lateness, late_arrival_profile
from tests.helpers import export_rows


def _expected(pdf: pd.DataFrame) -> pd.Series:
    text = pdf.trans_date + " " + pdf.trans_time
    ts = pd.to_datetime(text, format="%Y-%m-%d %H:%M:%S", errors="coerce")
    secs = ts.astype("int64") // 10**9
    secs = secs.where(ts.notna())
    prior = secs.ffill().cummax().shift(1)
    late = (prior - secs).clip(lower=0).fillna(0)
    return late[ts.notna()].astype("int64")


def test_small_blocks_match_running_maximum(spark, scratch):
    # Times are made up for the test; some rows arrive after later ones.
    times = ["10:00:00", "10:05:00", "09:00:00", "11:00:00", "junk", "10:59:00", "12:00:00", "08:00:00"]
    rows = [dict(trans_num=f"t{i}", trans_date="2026-01-02", trans_time=t) for i, t in enumerate(times)]
    path = os.path.join(scratch, "landed")
    export_rows(spark, rows).coalesce(1).write.parquet(path)
    got = arrival_lateness(spark.read.parquet(path), block_rows=3).toPandas().sort_values("_arrival_row")
    pdf = pd.DataFrame(rows).reindex(columns=["trans_num", "trans_date", "trans_time"])
    assert list(got.lateness_seconds) == list(_expected(pdf))
    assert list(got.trans_num) == ["t0", "t1", "t2", "t3", "t5", "t6", "t7"]


def test_profile_over_the_export(spark, small_tables):
    path = os.path.join(small_tables, "txn_export.parquet")
    profile = late_arrival_profile(spark.read.parquet(path), block_rows=200).toPandas()
    late = _expected(pd.read_parquet(path))
    assert profile.rows.sum() == len(late)
    assert profile.max_lateness_seconds.max() == late.max()
    on_time = profile.loc[profile.band == "on_time", "rows"]
    assert int(on_time.iloc[0]) == int((late == 0).sum())


def test_restatement_lag_quantiles_within_rank_tolerance(spark, small_tables):
    import math

    from cardlake.plans.queries import restatement_lag_profile

    got = restatement_lag_profile(spark, small_tables).toPandas()
    raw = pd.read_parquet(os.path.join(small_tables, "txn_restated.parquet"))
    fmt = "%Y-%m-%d %H:%M:%S"
    when = pd.to_datetime(raw.trans_date + " " + raw.trans_time, format=fmt, errors="coerce")
    restated = pd.to_datetime(raw.restated_at, format=fmt, errors="coerce")
    raw["category"] = raw.category.where(raw.category.notna() & (raw.category != ""), "desconhecido")
    raw["lag"] = (restated - when).dt.total_seconds() / 3600
    timed = raw[when.notna() & restated.notna()]
    assert got.restatements.sum() == len(timed)
    for row in got.itertuples():
        lags = timed.loc[timed.category == row.category, "lag"].sort_values().to_numpy()
        assert row.max_hours == lags.max()
        for q, v in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            exact = math.ceil(q * len(lags))
            ranks = [i + 1 for i, x in enumerate(lags) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * len(lags))


def test_lateness_carries_across_files(spark, scratch):
    import time

    # Two made-up deliveries: the second file arrives later but holds earlier times.
    first = [dict(trans_num=f"a{i}", trans_date="2026-01-05", trans_time=f"1{i}:00:00") for i in range(3)]
    second = [dict(trans_num="b0", trans_date="2026-01-05", trans_time="11:30:00"),
              dict(trans_num="b1", trans_date="2026-01-05", trans_time="13:00:00")]
    folder = os.path.join(scratch, "landed")
    export_rows(spark, first).coalesce(1).write.parquet(os.path.join(folder, "d=1"))
    time.sleep(1.1)
    export_rows(spark, second).coalesce(1).write.parquet(os.path.join(folder, "d=2"))
    got = {r.trans_num: r.lateness_seconds
           for r in arrival_lateness(spark.read.parquet(folder), block_rows=2).collect()}
    assert got == {"a0": 0, "a1": 0, "a2": 0, "b0": 1800, "b1": 0}
