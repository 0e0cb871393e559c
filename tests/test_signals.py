"""Per-card signals agree with a direct per-card computation, also for a card spread over many buckets."""

import datetime
import random

from pyspark.sql import functions as F

from cardlake.operators.signals import flag_fast_transactions, flag_multi_state, previous_value
from cardlake.plans.cards import fast_burst_sessions, multi_state_card_list


def _rows(seed=3):
    # Cards, states and amounts are made up for the test.
    rng = random.Random(seed)
    start = datetime.datetime(2026, 1, 1)
    rows = []
    # A hot card with bursts seconds apart over many buckets, plus quiet cards.
    t = start
    for i in range(600):
        t += datetime.timedelta(seconds=rng.choice([1, 3, 9, 10, 11, 400, 3000]))
        rows.append((f"{i:06d}", "HOT", t, float(rng.randint(1, 500)), rng.choice([0, 0, 1]), rng.choice(["SP", "RJ"])))
    for c in range(20):
        t = start
        for j in range(rng.randint(1, 12)):
            t += datetime.timedelta(seconds=rng.choice([5, 10, 86400]))
            rows.append((f"c{c}-{j}", f"card{c}", t, 10.0, 0, "MG" if c % 3 else rng.choice(["MG", None])))
    # Odd rows: no time, same second twice, and a NULL transaction number.
    rows.append(("untimed", "card1", None, 1.0, 0, "MG"))
    rows.append(("same-a", "card2", start, 1.0, 0, "MG"))
    rows.append(("same-b", "card2", start, 1.0, 1, "MG"))
    rows.append((None, "card3", start + datetime.timedelta(seconds=2), 1.0, 0, None))
    return rows


SCHEMA = "trans_num string, cc_num string, trans_date_trans_time timestamp, amt double, is_fraud int, state string"


def _expected_gaps(pdf):
    timed = pdf[pdf.trans_date_trans_time.notna()].copy()
    timed["_tn"] = timed.trans_num.fillna("￿")
    timed = timed.sort_values(["cc_num", "trans_date_trans_time", "_tn"])
    secs = timed.trans_date_trans_time.astype("int64") // 10**9
    timed["time_diff"] = secs.groupby(timed.cc_num).diff()
    return timed


def test_fast_flags_match_direct_computation(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    got = flag_fast_transactions(df, 10, bucket_seconds=60).toPandas()
    want = _expected_gaps(df.toPandas())
    merged = got.merge(want[["trans_num", "time_diff"]], on="trans_num", how="left", suffixes=("", "_want"))
    named = merged[merged.trans_num.notna()]
    assert (named.time_diff.fillna(-1) == named.time_diff_want.fillna(-1)).all()
    assert ((named.time_diff < 10).astype(int) == named.possible_fraud_fast_transactions).all()
    assert got.loc[got.trans_num == "untimed", "time_diff"].isna().all()
    assert len(got) == df.count()


def test_bursts_match_direct_computation(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = fast_burst_sessions(df, 10, bucket_seconds=60).toPandas()
    timed = _expected_gaps(df.toPandas())
    timed["start"] = ~(timed.time_diff < 10)
    timed["run"] = timed.groupby("cc_num").start.cumsum()
    runs = timed.groupby(["cc_num", "run"]).agg(
        n=("amt", "size"), first=("trans_date_trans_time", "min"), frauds=("is_fraud", "sum"))
    runs = runs[runs.n >= 2].reset_index()
    assert sorted(zip(got.cc_num, got.transactions, got.frauds)) == sorted(zip(runs.cc_num, runs.n, runs.frauds))


def test_multi_state(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    flagged = flag_multi_state(df).toPandas()
    pdf = df.toPandas()
    states = pdf.dropna(subset=["state"]).groupby("cc_num").state.nunique()
    multi = set(states[states >= 2].index)
    assert set(flagged[flagged.possible_fraud_multi_state == 1].cc_num) == multi
    listed = multi_state_card_list(df).collect()
    assert {r.cc_num for r in listed} == multi
    assert all(r.states == sorted(r.states) for r in listed)


def test_previous_state_matches_direct_computation(spark):
    from cardlake.plans.cards import card_state_changes

    df = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    got = sorted((r.cc_num, r.trans_num, r.from_state, r.to_state) for r in card_state_changes(df).collect())
    pdf = df.toPandas()
    timed = pdf[pdf.trans_date_trans_time.notna()].copy()
    timed["_tn"] = timed.trans_num.fillna("￿")
    timed["_st"] = timed.state.fillna("￿")
    timed = timed.sort_values(["cc_num", "trans_date_trans_time", "_tn", "amt", "is_fraud", "_st"])
    want = []
    for card, group in timed.groupby("cc_num"):
        last = None
        for row in group.itertuples():
            if row.state is not None and last is not None and row.state != last:
                want.append((card, row.trans_num, last, row.state))
            if row.state is not None:
                last = row.state
    assert got == sorted(want)
    assert len(want) > 10


def test_previous_value_reaches_rows_without_one(spark):
    # States and times are made up for the test; the later rows carry no state.
    start = datetime.datetime(2026, 1, 1)
    rows = [(f"t{i}", "c1", start + datetime.timedelta(minutes=5 * i), 1.0, 0, s) for i, s in enumerate([None, "SP", None, None, "RJ"])]
    got = previous_value(spark.createDataFrame(rows, SCHEMA), "state").collect()
    assert {r.trans_num: r.previous_state for r in got} == {"t0": None, "t1": None, "t2": "SP", "t3": "SP", "t4": "SP"}


def test_a_dominant_card_is_split_over_tasks(spark):
    # Cards are made up for the test; half of the rows belong to one of them.
    rows = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 'HOT', concat('c', id)) AS cc_num", "IF(id % 4 = 0, 'SP', 'RJ') AS state", "sha2(string(id), 256) AS trans_num"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # A single card is too few for a side that is shuffled, so others have two states as well.
        several = rows.unionByName(rows.where("cc_num != 'HOT'").withColumn("state", F.lit("MG")))
        flagged = flag_multi_state(several)
        assert flagged.where("possible_fraud_multi_state = 0").count() == 0
        flagged.collect()
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
