"""Card-level reports: multi-state cards, state changes, velocity, bursts, travel anomalies, flag quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.rates import is_fraud, round2
from cardlake.operators.signals import (
    DEFAULT_BUCKET_SECONDS,
    IMPOSSIBLE_TRAVEL,
    distance_km,
    located,
    previous_value,
    split_timed,
    time_neighbours,
)
from cardlake.plans.materialize import materialize
from cardlake.schema import TS


def _fraud() -> Column:
    return is_fraud(F.col("is_fraud"))


def multi_state_card_list(rows: DataFrame, card: str = "cc_num", state: str = "state") -> DataFrame:
    """Cards whose rows carry two or more distinct non-NULL states, with activity and fraud counts.

    One partial aggregate per card: the state set of a card is small, so
    merging it across tasks stays cheap even for a card with many rows.
    """
    per_card = rows.where(F.col(card).isNotNull()).groupBy(card).agg(
        F.array_sort(F.collect_set(state)).alias("states"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(_fraud()).alias("frauds"),
    )
    return per_card.where(F.size("states") >= 2).select(card, "states", "transactions", "frauds")


def label_bursts(
    rows: DataFrame,
    limit_seconds: int = 10,
    card: str = "cc_num",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Timed rows of each card labelled with ``_burst``, the start time of their run.

    A run is a maximal sequence of a card's rows, each within the fast limit of
    the previous one.  Within a (card, bucket) window a row takes the latest
    run start seen so far.  A per-bucket table with the first and last time and
    the last start of every bucket decides whether the first row of a bucket
    starts a run, and carries the start of a run that began earlier.
    """
    timed, _ = split_timed(rows, card, TS, bucket_seconds)
    in_bucket = Window.partitionBy(card, "_bucket").orderBy("_secs")
    gap = F.col("_secs") - F.lag("_secs").over(in_bucket)
    timed = timed.withColumn("_start", F.when(gap >= limit_seconds, F.col("_secs")))
    buckets = timed.groupBy(card, "_bucket").agg(
        F.min("_secs").alias("_first"), F.max("_secs").alias("_last"), F.max("_start").alias("_last_start")
    )
    by_bucket = Window.partitionBy(card).orderBy("_bucket")
    since_last = F.col("_first") - F.lag("_last").over(by_bucket)
    buckets = buckets.withColumn(
        "_first_start", F.when(since_last.isNull() | (since_last >= limit_seconds), F.col("_first"))
    )
    earlier = F.last(F.coalesce("_last_start", "_first_start"), ignorenulls=True).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = buckets.select(card, "_bucket", F.coalesce(F.col("_first_start"), earlier).alias("_carry"))
    so_far = F.max("_start").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return timed.withColumn("_run_start", so_far).join(carried, [card, "_bucket"]).withColumn(
        "_burst", F.coalesce("_run_start", "_carry")
    )


def fast_burst_sessions(
    rows: DataFrame,
    limit_seconds: int = 10,
    card: str = "cc_num",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Maximal runs of at least two of a card's timed rows, each within the fast limit of the previous one.

    Runs are partial aggregates keyed by (card, run start), so a card with many
    bursts is spread over many tasks.
    """
    labelled = label_bursts(rows, limit_seconds, card, bucket_seconds)
    bursts = labelled.groupBy(card, "_burst").agg(
        F.min(TS).alias("burst_start"),
        F.max(TS).alias("burst_end"),
        F.count(F.lit(1)).alias("transactions"),
        round2(F.sum("amt")).alias("total_amount"),
        F.count_if(_fraud()).alias("frauds"),
    )
    return bursts.where(F.col("transactions") >= 2).select(
        card, "burst_start", "burst_end", "transactions", "total_amount", "frauds"
    )


def merchant_burst_exposure(
    rows: DataFrame,
    limit_seconds: int = 10,
    card: str = "cc_num",
    default_merchant: str = "Desconhecido",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per merchant: timed transactions, those inside fast-burst runs, their share and frauds.

    A row is in a run of two or more exactly if it follows the card's previous
    row, or is followed by the next one, within the limit.
    """
    members = time_neighbours(rows, card, bucket_seconds=bucket_seconds).withColumn(
        "_in_burst", F.coalesce(F.least("time_diff", "next_diff") < limit_seconds, F.lit(False))
    )
    merchant = F.coalesce(F.col("merchant"), F.lit(default_merchant))
    per_merchant = members.groupBy(merchant.alias("merchant")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("_in_burst")).alias("burst_transactions"),
        F.count_if(F.col("_in_burst") & _fraud()).alias("burst_frauds"),
    )
    return per_merchant.withColumn(
        "burst_share", F.col("burst_transactions") / F.col("transactions")
    ).select("merchant", "transactions", "burst_transactions", "burst_share", "burst_frauds")


def card_state_changes(rows: DataFrame, card: str = "cc_num", state: str = "state") -> DataFrame:
    """Each change of a card's state in event-time order: when, from which state, to which.

    A change is a timed row whose non-NULL state differs from the last non-NULL
    state among the card's earlier timed rows; rows without a state are passed
    over.  Travel shows as a few changes and returns; a cloned card as
    alternations between two states.
    """
    with_previous = previous_value(rows, state, card)
    changes = with_previous.where(
        F.col(state).isNotNull() & F.col(f"previous_{state}").isNotNull()
        & (F.col(state) != F.col(f"previous_{state}"))
    )
    return changes.select(
        card, F.col(TS).alias("changed_at"), "trans_num",
        F.col(f"previous_{state}").alias("from_state"), F.col(state).alias("to_state"),
    )


VELOCITY_WINDOWS = (("1h", 3600), ("24h", 86400))


def card_velocity_features(
    rows: DataFrame,
    windows=VELOCITY_WINDOWS,
    card: str = "cc_num",
    amount: str = "amt",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per timed row: count and amount of the card's transactions in [t - w, t) for each window w.

    Counts come from prefix sums over each card's time line instead of a
    per-card range window.  The time line holds one entry per (card, second)
    with rows, plus zero-weight probes at t and t - w; a window per
    (card, minute) sums the entries before each probe, and a per-card table
    with one row per active minute carries the totals of earlier minutes.  Both
    are bounded by time, not by how many rows one card has.  The differences of
    the probes of one second are its features, joined back once.
    """
    timed = rows.where(F.col(card).isNotNull() & F.col(TS).isNotNull()).withColumn("_t", F.unix_seconds(F.col(TS)))
    seconds = timed.groupBy(card, "_t").agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(amount)).alias("_a"))
    offsets = F.array(F.lit(0), *[F.lit(w) for _, w in windows])
    probe = F.struct(F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("a"))
    entry = F.struct(F.lit(1).alias("kind"), F.col("_n").alias("n"), F.coalesce("_a", F.lit(0.0)).alias("a"))
    # Each second gives its own entry, with offset -1, and a probe for every offset.
    points = F.concat(F.array(F.struct(F.lit(-1).alias("w"), entry.alias("e"))),
                      F.transform(offsets, lambda w: F.struct(w.alias("w"), probe.alias("e"))))
    entries = seconds.select(card, "_t", F.inline(points)).select(
        card, "_t", "w", (F.col("_t") - F.greatest("w", F.lit(0))).alias("_s"), "e.kind", "e.n", "e.a"
    ).withColumn("_m", F.floor(F.col("_s") / bucket_seconds))
    before = Window.partitionBy(card, "_m").orderBy("_s", "kind").rowsBetween(Window.unboundedPreceding, -1)
    entries = entries.withColumns({
        "_in_n": F.coalesce(F.sum("n").over(before), F.lit(0)),
        "_in_a": F.coalesce(F.sum("a").over(before), F.lit(0.0)),
    })
    earlier = Window.partitionBy(card).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    minutes = entries.groupBy(card, "_m").agg(F.sum("n").alias("_mn"), F.sum("a").alias("_ma")).select(
        card, "_m",
        F.coalesce(F.sum("_mn").over(earlier), F.lit(0)).alias("_cn"),
        F.coalesce(F.sum("_ma").over(earlier), F.lit(0.0)).alias("_ca"),
    )

    def at(offset: int, value: Column) -> Column:
        return F.max(F.when(F.col("w") == offset, value))

    count_before, amount_before = F.col("_cn") + F.col("_in_n"), F.col("_ca") + F.col("_in_a")
    features = entries.where("kind = 0").join(minutes, [card, "_m"]).groupBy(card, "_t").agg(*[
        feature for label, w in windows for feature in (
            (at(0, count_before) - at(w, count_before)).cast("bigint").alias(f"txn_count_{label}"),
            round2(at(0, amount_before) - at(w, amount_before)).alias(f"amount_{label}"),
        )
    ])
    names = [c for label, _ in windows for c in (f"txn_count_{label}", f"amount_{label}")]
    return timed.join(features, [card, "_t"]).select("trans_num", card, TS, *names)


def merchant_distance_anomalies(
    rows: DataFrame,
    min_km: float = 500.0,
    within_seconds: int = 3600,
    card: str = "cc_num",
) -> DataFrame:
    """Transactions far from the cardholder's home and from the card's previous merchant within the hour.

    The previous merchant point (location and time of the card's last located
    transaction) comes from the per-card previous-value operator, so a card
    with many rows is spread over card-minutes.  Rows without coordinates are
    neither judged nor used as a previous point.
    """
    secs = F.unix_seconds(F.col(TS))
    point = F.when(
        located("merch_lat", "merch_long") & F.col(TS).isNotNull(),
        F.struct(F.col("merch_lat").alias("lat"), F.col("merch_long").alias("long"), secs.alias("secs")),
    )
    with_previous = previous_value(rows.withColumn("_point", point), "_point", card)
    prev = F.col("previous__point")
    home_km = distance_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"))
    hop_km = distance_km(prev["lat"], prev["long"], F.col("merch_lat"), F.col("merch_long"))
    hop_seconds = secs - prev["secs"]
    judged = with_previous.where(
        F.col("_point").isNotNull() & prev.isNotNull() & located("lat", "long")
    ).select(
        "trans_num", card, TS, "is_fraud",
        home_km.alias("home_km"), hop_km.alias("hop_km"), hop_seconds.cast("bigint").alias("hop_seconds"),
    )
    return judged.where(
        (F.col("home_km") > min_km) & (F.col("hop_km") > min_km) & (F.col("hop_seconds") < within_seconds)
    ).select(
        "trans_num", card, TS, round2(F.col("home_km")).alias("home_km"),
        round2(F.col("hop_km")).alias("hop_km"), "hop_seconds", "is_fraud",
    )


def common_purchase_points(rows: DataFrame, days: int = 30, card: str = "cc_num") -> DataFrame:
    """Merchants by the share of their cards whose first fraud followed a visit within ``days`` days.

    A merchant where many cards were used shortly before they were abused is the
    usual trace of stolen card data; ``lift`` compares its share with that of all
    cards.  Visits are reduced to one row per merchant and card before they are counted.
    """
    timed = rows.where(F.col(TS).isNotNull() & F.col(card).isNotNull())
    per_card = timed.groupBy(card).agg(F.min(F.when(_fraud(), F.unix_seconds(TS))).alias("_first_fraud"))
    shares = per_card.agg((F.count("_first_fraud") / F.count(F.lit(1))).alias("_share"))
    visits = timed.select(card, F.unix_seconds(TS).alias("_secs"), F.trim("merchant").alias("merchant")).where("merchant != ''")
    before = F.col("_first_fraud") - F.col("_secs")
    exposed = F.coalesce((before > 0) & (before <= days * 86400), F.lit(False))
    # Written first: Spark cannot split a hot card of a join with an aggregate on cards.
    frauds = materialize(per_card.where(F.col("_first_fraud").isNotNull()).withColumnRenamed(card, "_card"), "first-frauds")
    pairs = visits.join(frauds, F.col(card) == F.col("_card"), "left").groupBy("merchant", card).agg(F.max(exposed).alias("_exposed"))
    counted = pairs.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(F.col("_exposed")).alias("exposed_cards")
    ).withColumn("exposed_share", F.col("exposed_cards") / F.col("cards"))
    return counted.crossJoin(F.broadcast(shares)).select(
        "merchant", "cards", "exposed_cards", "exposed_share", F.try_divide("exposed_share", "_share").alias("lift")
    )


FLAG_NAMES = {
    "high_value": "possible_fraud_high_value",
    "fast_transactions": "possible_fraud_fast_transactions",
    "multi_state": "possible_fraud_multi_state",
    "impossible_travel": IMPOSSIBLE_TRAVEL,
}


def flag_precision_recall(flagged: DataFrame) -> DataFrame:
    """Per declared flag that the rows carry: flagged rows, flagged frauds, precision and recall (fractions)."""
    flags = {name: column for name, column in FLAG_NAMES.items() if column in flagged.columns}
    aggs = [F.count_if(_fraud()).alias("_frauds")]
    for name, col in flags.items():
        hit = F.col(col) == 1
        aggs.append(F.count_if(hit).alias(f"_f_{name}"))
        aggs.append(F.count_if(hit & _fraud()).alias(f"_h_{name}"))
    totals = flagged.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("flag"),
            F.col(f"_f_{name}").alias("flagged"),
            F.col(f"_h_{name}").alias("flagged_fraud"),
            F.try_divide(F.col(f"_h_{name}").cast("double"), F.col(f"_f_{name}")).alias("precision"),
            F.try_divide(F.col(f"_h_{name}").cast("double"), F.col("_frauds")).alias("recall"),
        )
        for name in flags
    ]
    return totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
