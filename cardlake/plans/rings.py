"""Groups of cards and merchants that fraud ties together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.rates import is_fraud
from cardlake.plans.directories import merchant_name
from cardlake.plans.materialize import materialize


def fraud_links(rows: DataFrame, least_cards: int = 2, least_share: float = 0.2) -> DataFrame:
    """Merchants and the cards hit there, where these are at least ``least_cards`` and ``least_share`` of the merchant's cards.

    So a busy merchant with a fraud now and then links nobody.  Returns
    ``merchant``, ``card`` and ``frauds``.  Rows are first counted per text and
    card, and only these counts are normalised.
    """
    counted = rows.where("merchant IS NOT NULL AND cc_num IS NOT NULL").groupBy("merchant", "cc_num").agg(
        F.count_if(is_fraud(F.col("is_fraud"))).alias("frauds")
    )
    visits = materialize(
        counted.select(merchant_name(F.col("merchant")).alias("merchant"), F.col("cc_num").alias("card"), "frauds")
        .where("merchant != ''").groupBy("merchant", "card").agg(F.sum("frauds").alias("frauds")),
        "card-visits",
    )
    linking = visits.groupBy("merchant").agg(F.count_if(F.col("frauds") > 0).alias("hit"), F.count(F.lit(1)).alias("cards")).where(
        (F.col("hit") >= least_cards) & (F.col("hit") >= F.col("cards") * least_share)
    )
    return visits.where("frauds > 0").join(linking.select("merchant"), "merchant")


def ring_of_cards(links: DataFrame) -> DataFrame:
    """For each ``card`` the smallest one that the links connect it to, as ``ring``.

    Every round, a merchant learns the smallest ring of its cards and a card that
    of its merchants; then each card takes over the ring of the card its ring is
    named for, which shortens long chains by half.  Each round is written, so a lost
    executor costs one round, and a join never meets an aggregate that it cannot split.
    """
    rings = materialize(links.select("card", F.col("card").alias("ring")).distinct(), "rings")
    while True:
        of_merchant = materialize(links.join(rings, "card").groupBy("merchant").agg(F.min("ring").alias("ring")), "merchant-rings")
        of_card = materialize(links.join(of_merchant, "merchant").groupBy("card").agg(F.min("ring").alias("ring")), "card-rings")
        named_for = of_card.select(F.col("card").alias("ring"), F.col("ring").alias("further"))
        following = materialize(of_card.join(named_for, "ring").select("card", F.col("further").alias("ring")), "rings")
        if following.join(rings, ["card", "ring"], "left_anti").isEmpty():
            return rings
        rings = following


def card_merchant_rings(rows: DataFrame) -> DataFrame:
    """One row for each card and merchant of a ring, with the ring's smallest card as its name.

    ``links`` counts the merchants that link a card, or the cards that a merchant
    links, and ``frauds`` the fraudulent transactions on these links.
    """
    links = materialize(fraud_links(rows), "fraud-links")
    ringed = links.join(ring_of_cards(links), "card")

    def members(kind: str) -> DataFrame:
        return ringed.groupBy("ring", F.lit(kind).alias("kind"), F.col(kind).alias("member")).agg(
            F.count(F.lit(1)).alias("links"), F.sum("frauds").alias("frauds")
        )

    return members("card").unionByName(members("merchant"))
