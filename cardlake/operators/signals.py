"""Declared fraud signals: high value, fast successive transactions, several states per card.

A single fleet card may carry a large share of all rows, so no signal puts all
of a card's rows into one task.  Per-card ordering is done per (card, minute)
and stitched across minute edges through a per-bucket table with one row per
active card-minute; per-card facts come from aggregated tables that are written
before they are joined back, so that adaptive execution can split a dominant card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.plans.materialize import materialize
from cardlake.schema import TS

EARTH_RADIUS_KM = 6371.0

# Width of the time buckets that split a card's rows.  No window group then holds
# more than one card-minute of rows, and the per-card carry table has at most one
# row per active minute of the card: both bounds depend on time, not data volume.
DEFAULT_BUCKET_SECONDS = 60
IMPOSSIBLE_TRAVEL = "possible_fraud_impossible_travel"


def flag_high_value(df: DataFrame, threshold: float = 10000.0, amount: str = "amt") -> DataFrame:
    """possible_fraud_high_value: 1 when the amount is strictly above the threshold, else 0."""
    return df.withColumn(
        "possible_fraud_high_value",
        F.when(F.col(amount) > F.lit(float(threshold)), 1).otherwise(0),
    )


def card_order(df: DataFrame, card: str, tie: str, secs: str = "_secs") -> list:
    """Event-time order within a card: time, then ``tie`` and the other columns, NULL last.

    Rows that share a time and a NULL ``tie`` are ordered by their remaining
    columns in table order, so the result never depends on row arrival.
    """
    rest = [c for c in df.columns if c not in (card, tie) and not c.startswith("_")]
    return [F.col(secs).asc(), F.col(tie).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def card_order_key(df: DataFrame, card: str, tie: str, secs: str = "_secs"):
    """A struct that sorts like :func:`card_order`, for ``max_by``/``min_by`` over a card's rows."""
    rest = [c for c in df.columns if c not in (card, tie) and not c.startswith("_")]
    fields = [F.col(secs).alias("_s"), F.col(tie).isNull().alias("_tn"), F.col(tie).alias("_t")]
    for i, c in enumerate(rest):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return F.struct(*fields)


def split_timed(df: DataFrame, card: str, ts: str, bucket_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Rows with a card and a time, with ``_secs`` and ``_bucket``, and the other rows.

    Only the first take part in per-card windows; the others have no place in a card's order.
    """
    timed = F.col(card).isNotNull() & F.col(ts).isNotNull()
    secs = F.unix_seconds(F.col(ts))
    rows = df.where(timed).withColumns({"_secs": secs, "_bucket": F.floor(secs / bucket_seconds)})
    return rows, df.where(~timed)


def previous_value(
    df: DataFrame,
    column: str,
    card: str = "cc_num",
    ts: str = TS,
    tie: str = "trans_num",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``previous_<column>``: the last non-NULL value of ``column`` among the card's earlier timed rows.

    Same layout as :func:`previous_time_gap`: a window per (card, minute), and
    for rows before the bucket's first value, the last value of the card's
    earlier buckets from a per-bucket table (one row per active card-minute).
    """
    rows, untimed = split_timed(df, card, ts, bucket_seconds)
    before = (
        Window.partitionBy(card, "_bucket").orderBy(*card_order(df, card, tie))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_prev", F.last(column, ignorenulls=True).over(before))
    # Minutes without a value have rows too, which take theirs from the minutes before.
    valued = F.when(F.col(column).isNotNull(), card_order_key(df, card, tie))
    per_bucket = (
        rows.groupBy(card, "_bucket")
        .agg(F.max_by(F.col(column), valued).alias("_bucket_last"))
        .withColumn("_carry", F.last("_bucket_last", ignorenulls=True).over(
            Window.partitionBy(card).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ))
        .select(card, "_bucket", "_carry")
    )
    joined = rows.join(per_bucket, [card, "_bucket"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_carry")).alias(f"previous_{column}")
    nothing = F.lit(None).cast(df.schema[column].dataType).alias(f"previous_{column}")
    return joined.select(*df.columns, previous).unionByName(untimed.select("*", nothing))


def time_neighbours(
    df: DataFrame,
    card: str = "cc_num",
    ts: str = TS,
    tie: str = "trans_num",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Timed rows with ``time_diff`` and ``next_diff``: whole seconds since the card's previous row and until its next.

    Rows of a card are ordered by :func:`card_order` and windowed per (card,
    bucket of ``bucket_seconds``), so a hot card is spread over many tasks.  The
    first and last row of a bucket take their neighbours from a per-bucket
    table, which has one row per (card, bucket) and is ordered per card.
    """
    rows, _ = split_timed(df, card, ts, bucket_seconds)
    in_bucket = Window.partitionBy(card, "_bucket").orderBy(*card_order(df, card, tie))
    by_bucket = Window.partitionBy(card).orderBy("_bucket")
    edges = rows.groupBy(card, "_bucket").agg(F.min("_secs").alias("_first"), F.max("_secs").alias("_last")).select(
        card, "_bucket", F.lag("_last").over(by_bucket).alias("_last_before"), F.lead("_first").over(by_bucket).alias("_first_after")
    )
    rows = rows.withColumns({"_prev": F.lag("_secs").over(in_bucket), "_next": F.lead("_secs").over(in_bucket)})
    return rows.join(edges, [card, "_bucket"]).select(
        *df.columns,
        (F.col("_secs") - F.coalesce("_prev", "_last_before")).cast("bigint").alias("time_diff"),
        (F.coalesce("_next", "_first_after") - F.col("_secs")).cast("bigint").alias("next_diff"),
    )


def previous_time_gap(
    df: DataFrame,
    card: str = "cc_num",
    ts: str = TS,
    tie: str = "trans_num",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``time_diff``: whole seconds since the card's previous timed row.

    Rows without a time (or card) get NULL and are nobody's predecessor.
    """
    _, untimed = split_timed(df, card, ts, bucket_seconds)
    gaps = time_neighbours(df, card, ts, tie, bucket_seconds).drop("next_diff")
    return gaps.unionByName(untimed.withColumn("time_diff", F.lit(None).cast("bigint")))


def flag_fast_transactions(
    df: DataFrame,
    limit_seconds: int = 10,
    card: str = "cc_num",
    ts: str = TS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """time_diff and possible_fraud_fast_transactions: 1 when the gap is strictly under the limit."""
    gaps = previous_time_gap(df, card, ts, bucket_seconds=bucket_seconds)
    return gaps.withColumn(
        "possible_fraud_fast_transactions",
        F.when(F.col("time_diff") < F.lit(int(limit_seconds)), 1).otherwise(0),
    )


def multi_state_cards(df: DataFrame, card: str = "cc_num", state: str = "state") -> DataFrame:
    """The cards whose rows carry two or more distinct non-NULL states (partial aggregate)."""
    return (
        df.where(F.col(card).isNotNull() & F.col(state).isNotNull())
        .groupBy(card)
        .agg((F.min(state) != F.max(state)).alias("_multi"))
        .where("_multi")
    )


def flag_multi_state(df: DataFrame, card: str = "cc_num", state: str = "state") -> DataFrame:
    """possible_fraud_multi_state: 1 on every row of a card seen with two or more states.

    Spark cannot split a hot key of a join whose other side is an aggregate on that
    key, so the cards are written first.
    """
    cards = materialize(multi_state_cards(df, card, state), "multi-state-cards")
    joined = df.join(cards, on=card, how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("_multi"), F.lit(False)).cast("int").alias("possible_fraud_multi_state"),
    )


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle (haversine) distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def located(lat: str, lon: str) -> Column:
    """Both coordinates are given and are numbers."""
    both = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    return both & ~F.isnan(F.col(lat)) & ~F.isnan(F.col(lon))


def valid_position(lat: str, lon: str) -> Column:
    """Both coordinates are given and lie on the globe."""
    return located(lat, lon) & F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def flag_impossible_travel(df: DataFrame, min_km: float = 500.0, within_seconds: int = 3600, card: str = "cc_num") -> DataFrame:
    """possible_fraud_impossible_travel: 1 when a card turns up too far away too soon, else 0.

    That is when the merchant lies more than ``min_km`` from the cardholder's
    home and from the merchant of the card's previous located transaction, less
    than ``within_seconds`` before.  Rows without a time or a valid position are
    neither judged nor a predecessor.
    """

    point = F.struct(F.col("merch_lat").alias("lat"), F.col("merch_long").alias("long"), F.unix_seconds(TS).alias("secs"))
    is_placed = valid_position("merch_lat", "merch_long") & F.col(TS).isNotNull()
    rows = previous_value(df.withColumn("_point", F.when(is_placed, point)), "_point", card)
    here, before = F.col("_point"), F.col("previous__point")
    far = (
        valid_position("lat", "long") & (distance_km(F.col("lat"), F.col("long"), here["lat"], here["long"]) > min_km)
        & (distance_km(before["lat"], before["long"], here["lat"], here["long"]) > min_km)
        & (here["secs"] - before["secs"] < within_seconds)
    )
    return rows.select(*df.columns, F.coalesce(far, F.lit(False)).cast("int").alias(IMPOSSIBLE_TRAVEL))


def add_fraud_flags(df: DataFrame, rules) -> DataFrame:
    """The declared flags (and ``time_diff``) on the given rows; the travel flag only if the rules ask for it."""
    out = flag_high_value(df, rules.high_value_threshold)
    out = flag_fast_transactions(out, rules.fast_transaction_seconds)
    if rules.multi_state_check:
        out = flag_multi_state(out)
    else:
        out = out.withColumn("possible_fraud_multi_state", F.lit(0))
    if rules.impossible_travel_check:
        out = flag_impossible_travel(out)
    return out
