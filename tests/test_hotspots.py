"""Fraud hotspots against a comparison of every place with every transaction."""

import math
import random

from cardlake.plans.hotspots import merchant_hotspots

SCHEMA = "cc_num string, merch_lat double, merch_long double, is_fraud int"


def _km(a, b):
    (p1, l1), (p2, l2) = [tuple(map(math.radians, point)) for point in (a, b)]
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _direct(rows, radius=25, cards=3, factor=2):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and abs(r[1]) <= 90 and abs(r[2]) <= 180]
    frauds = [r for r in rows if r[3] == 1]
    found = set()
    for lat, long in {(math.floor(10 * r[1]), math.floor(10 * r[2])) for r in frauds}:
        centre = (lat + 0.5) / 10, (long + 0.5) / 10
        near = [r for r in rows if _km(centre, r[1:3]) <= radius]
        hit = [r for r in near if r[3] == 1]
        if len({r[0] for r in hit}) >= cards and len(hit) * len(rows) >= factor * len(frauds) * len(near):
            found.add((lat, long, len(near), len(hit), len({r[0] for r in hit})))
    return found


def test_hotspots_equal_a_full_comparison_also_at_the_poles_and_the_date_line(spark):
    # Cards and positions are made up for the test; the first area has no fraud.
    rng = random.Random(4)
    centres = [(-23.5, -46.6), (0.0, 179.95), (0.0, -179.95), (89.95, 10.0), (-89.9, -170.0), (60.0, 25.0)]
    rows = []
    for number, (lat, long) in enumerate(centres):
        for _ in range(150 if number else 1500):
            spread = 180 if abs(lat) > 89 else 0.5
            point = max(-90.0, min(90.0, lat + rng.uniform(-0.5, 0.5))), (long + rng.uniform(-spread, spread) + 180) % 360 - 180
            rows.append((f"c{rng.randrange(30)}", *point, int(number > 0 and rng.random() < 0.3)))
    rows += [("c1", 90.0, 180.0, 1), ("c2", -90.0, -180.0, 1), ("c3", None, 5.0, 1), ("c4", 91.0, 5.0, 1), ("c5", float("nan"), 5.0, 1)]
    want = _direct(rows)
    assert {lat // 100 for lat, *_ in want} >= {8, -9, 5} and {long > 0 for lat, long, *_ in want if abs(lat) < 10} == {True, False}
    assert {tuple(r) for r in merchant_hotspots(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_no_place_without_fraud(spark):
    assert merchant_hotspots(spark.createDataFrame([("c1", 1.0, 1.0, 0)], SCHEMA)).count() == 0
    assert merchant_hotspots(spark.createDataFrame([], SCHEMA)).count() == 0
