"""Transactions for people outside the team: no direct identifiers, and no rare combinations of personal traits."""

from __future__ import annotations

import hashlib
import hmac

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parse import strict_date
from cardlake.functions.timeparts import utc_date
from cardlake.schema import TS

TRAITS = ("gender", "birth_decade", "state")


def keyed_token(text: str | Column, key: bytes) -> Column:
    """A token for each text, the same wherever the key is the same, that nobody can derive without the key.

    It is the HMAC-SHA-256 of the text; NULL has a token of its own.  The key is
    part of the function that tasks run.  It is never a value of the query, so
    plans, settings and event logs don't show it.
    """

    @F.pandas_udf("string")
    def token(values: pd.Series) -> pd.Series:
        # A card is computed once for each batch, however many rows it has there.
        place, distinct = pd.factorize(values, use_na_sentinel=False)
        made = [
            hmac.new(key, b"" if pd.isna(value) else b"=" + value.encode(), hashlib.sha256).hexdigest() for value in distinct
        ]
        return pd.Series(np.array(made, object)[place])

    return token(text)


def pseudonymised_transactions(curated: DataFrame, key: bytes, least_cards: int = 5) -> DataFrame:
    """Curated transactions with a token for the card number and only coarse personal traits.

    ``gender``, ``birth_decade`` and ``state`` together could point to a person.
    Where fewer than ``least_cards`` cards share a combination (NULL counts as a
    value), all three become NULL.  Cards are counted after one partial
    aggregation of card and traits, so the busiest card costs no more than others.

    Raises ValueError without a key.
    """
    if not key:
        raise ValueError("transactions are not shared without a secret key for the card tokens")
    decade = (F.floor(F.year(strict_date(F.col("dob"))) / 10) * 10).cast("int")
    rows = curated.withColumns({"gender": F.upper("gender"), "birth_decade": decade})
    common = (
        rows.select(*TRAITS, "cc_num").distinct()
        .groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("cards")).where(F.col("cards") >= least_cards)
        .select(*[F.col(c).alias(f"common_{c}") for c in TRAITS], F.lit(True).alias("common"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"common_{c}")) for c in TRAITS]
    return rows.join(common, same, "left").select(
        keyed_token("cc_num", key).alias("card_token"),
        *[F.when(F.col("common"), F.col(c)).alias(c) for c in TRAITS],
        utc_date(F.col(TS)).alias("day"), "hour_of_day", "category", "merchant", "amt", "is_fraud",
    )
