"""One row per key, chosen by an explicit order, with partial aggregation.

Few keys repeat as a rule, so these are looked for first, by a hash of the key alone.
Only their rows are shuffled whole; all others stay where they are.

The survivor of each key is the minimum of a sortable struct, computed with
``groupBy(key).agg(min(struct))``.  Spark sorts and combines the rows of each task
first: a key repeated many times collapses inside each task before the
shuffle, so even a very hot key never concentrates its rows in one task.
Rows whose key is NULL are never merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.plans.materialize import materialize
from cardlake.schema import TS

# With more repeated keys than this, their hashes are not sent to every task and all rows are shuffled.
MOST_SENT = 2_000_000


def split_repeated(df: DataFrame, key: str, most_sent: int = MOST_SENT) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is NULL or their own, and the rows that may share theirs.

    Rows with the same key are always in the second part.  It may hold some others too:
    rows whose key has the hash of another, or all rows with a key if very many repeat.
    """
    keyed = F.col(key).isNotNull()
    hashes = df.where(keyed).groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = materialize(hashes.where("_rows > 1").select("_hash"), "repeated-keys")
    if repeated.count() > most_sent:
        return df.where(~keyed), df.where(keyed)
    same = keyed & (F.xxhash64(key) == F.col("_hash"))
    return df.join(F.broadcast(repeated), same, "left_anti"), df.join(F.broadcast(repeated), same, "left_semi")


def first_per_key(
    df: DataFrame,
    key: str,
    leading: Sequence[str] = (),
    derived: Sequence[Column] = (),
) -> DataFrame:
    """Keep, per non-NULL ``key``, the row that sorts first.

    Order: the ``derived`` sort keys ascending, then the ``leading`` columns,
    then every remaining column in table order, each ascending with NULL last.
    Exact copies therefore collapse to one row.  Rows with a NULL key all stay.
    """
    ordered = list(leading) + [c for c in df.columns if c != key and c not in leading]
    fields: list[Column] = []
    for i, expr in enumerate(derived):
        fields.append(expr.alias(f"_d{i}"))
    for i, name in enumerate(ordered):
        fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(name))
    alone, shared = split_repeated(df, key)
    best = shared.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*fields)).alias("_best"))
    return alone.unionByName(best.select(*[
        F.col("_key").alias(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns
    ]))


def drop_duplicate_transactions(df: DataFrame, key: str = "trans_num", ts: str = TS) -> DataFrame:
    """One row per transaction number: the earliest time (NULL last), then the other columns."""
    leading = [ts] if ts in df.columns else []
    return first_per_key(df, key, leading=leading)


def latest_restatement(df: DataFrame, key: str = "trans_num", restated_at: str = "restated_at",
                       label: str = "is_fraud") -> DataFrame:
    """The winning restatement per key.

    Latest ``restated_at`` wins and NULL counts as oldest; among equal times a
    fraud label (1) wins, then the remaining columns in table order ascending.
    The winner depends only on the rows, never on their arrival order.
    """
    at = F.col(restated_at)
    derived = [
        at.isNull(),
        -F.unix_micros(at),
        ~F.coalesce(F.col(label) == 1, F.lit(False)),
    ]
    return first_per_key(df, key, derived=derived)
