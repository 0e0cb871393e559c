"""Places where card fraud clusters."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.rates import is_fraud
from cardlake.operators.signals import EARTH_RADIUS_KM, distance_km, valid_position
from cardlake.plans.materialize import materialize

CELLS_PER_DEGREE = 10


def cube(lat: Column, long: Column, side_km: float) -> list[Column]:
    """The cube that holds a point of the globe, in a grid of cubes through the earth.

    Points at most ``side_km`` apart lie in the same cube or in neighbouring ones, also
    at the poles and across the 180th meridian, where degrees are no measure of distance.
    """
    phi, theta = F.radians(lat), F.radians(long)
    axes = F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi)
    # Slightly larger cubes, so that rounding never puts a point two cubes away.
    return [F.floor(axis * (EARTH_RADIUS_KM / (side_km * 1.001))) for axis in axes]


def _near(places: DataFrame, points: DataFrame, radius_km: float) -> DataFrame:
    """Each of ``points`` beside each of ``places`` whose centre is at most ``radius_km`` away.

    Both carry the cube they lie in; a place looks into its own and the 26 around it.
    """
    around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    for axis in "xyz":
        places = places.withColumn("_step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_step"))
    close = distance_km(F.col("centre_lat"), F.col("centre_long"), F.col("merch_lat"), F.col("merch_long")) <= radius_km
    return places.drop("_step").join(points, ["x", "y", "z"]).where(close)


def merchant_hotspots(
    rows: DataFrame, radius_km: float = 25.0, least_cards: int = 3, factor: int = 2
) -> DataFrame:
    """Places with fraud on ``least_cards`` cards and at ``factor`` times the usual rate within ``radius_km``.

    A place is a square of a tenth of a degree with at least one fraud, named by its
    lower edges in tenths of a degree (``lat_cell``, ``long_cell``).  The counts cover all
    transactions within the radius of its centre, whichever square they are in.

    Transactions are first counted per position.  Frauds are few, so they are counted
    around the places first, and all transactions only around places with enough cards.
    """
    located = rows.where(valid_position("merch_lat", "merch_long"))
    positions = ["merch_lat", "merch_long"]
    here = F.col("merch_lat"), F.col("merch_long")
    x, y, z = cube(*here, radius_km)
    counted = materialize(
        located.groupBy(*positions).agg(
            F.count(F.lit(1)).alias("transactions"), F.count_if(is_fraud(F.col("is_fraud"))).alias("frauds")
        ).withColumns({"x": x, "y": y, "z": z}),
        "positions",
    )
    total = counted.agg(F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds")).first()
    by_card = materialize(
        located.where(is_fraud(F.col("is_fraud"))).groupBy(*positions, "cc_num").agg(F.count(F.lit(1)).alias("frauds"))
        .withColumns({"x": x, "y": y, "z": z}),
        "fraud-positions",
    )
    cells = {name: F.floor(degrees * CELLS_PER_DEGREE).cast("int") for name, degrees in zip(("lat_cell", "long_cell"), here, strict=True)}
    centres = by_card.select(*[cell.alias(name) for name, cell in cells.items()]).distinct().withColumns({
        "centre_lat": (F.col("lat_cell") + 0.5) / CELLS_PER_DEGREE, "centre_long": (F.col("long_cell") + 0.5) / CELLS_PER_DEGREE,
    })
    cx, cy, cz = cube(F.col("centre_lat"), F.col("centre_long"), radius_km)
    places = materialize(centres.withColumns({"x": cx, "y": cy, "z": cz}), "fraud-places")
    place = ["lat_cell", "long_cell"]
    struck = materialize(
        _near(places, by_card, radius_km).groupBy(*place, "cc_num").agg(F.sum("frauds").alias("frauds"))
        .groupBy(*place).agg(F.sum("frauds").alias("frauds"), F.count(F.lit(1)).alias("fraud_cards"))
        .where(F.col("fraud_cards") >= least_cards),
        "struck-places",
    )
    busy = _near(places.join(struck.select(*place), place), counted.drop("frauds"), radius_km).groupBy(*place).agg(
        F.sum("transactions").alias("transactions")
    )
    # frauds / transactions >= factor * all frauds / all transactions, without rounding.
    share = F.col("frauds").cast("decimal(18,0)") * F.lit(Decimal(total.transactions or 0))
    usual = F.col("transactions").cast("decimal(18,0)") * F.lit(Decimal(factor * (total.frauds or 0)))
    return struck.join(busy, place).where(share >= usual).select(*place, "transactions", "frauds", "fraud_cards")
