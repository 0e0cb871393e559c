"""Shifts of the fraud rate against trying every split, and on series with known shifts."""

import datetime
import itertools
import math
import random

import numpy as np

from cardlake.plans import queries
from cardlake.plans.shifts import best_cuts, category_fraud_shifts


def tried(rows, frauds, least, cost):
    def fit(a, b):
        n, f = sum(rows[a:b]), sum(frauds[a:b])
        return sum(x * math.log(x / n) for x in (f, n - f) if x)

    best = None
    for count in range(len(rows) // least):
        for cuts in itertools.combinations(range(1, len(rows)), count):
            edges = [0, *cuts, len(rows)]
            if all(b - a >= least for a, b in zip(edges, edges[1:], strict=False)):
                value = sum(fit(a, b) for a, b in zip(edges, edges[1:], strict=False)) - cost * count
                if best is None or value > best[0] + 1e-9:
                    best = (value, list(cuts))
    return best[1]


def test_cuts_equal_trying_every_split():
    draw = random.Random(6)
    for _ in range(60):
        rows = [draw.randrange(1, 40) for _ in range(draw.randrange(4, 12))]
        frauds = [draw.randrange(n + 1) if draw.random() < 0.5 else 0 for n in rows]
        least, cost = draw.choice([1, 2, 3]), draw.choice([0.5, 3, 10])
        if len(rows) >= 2 * least:
            assert best_cuts(np.array(rows), np.array(frauds), least, cost) == tried(rows, frauds, least, cost)


def test_finds_planted_shifts_and_leaves_level_series_alone(spark):
    first, rows = datetime.datetime(2026, 1, 1, 12), []
    for day in range(60):
        at = first + datetime.timedelta(days=day)
        rows += [("shifts", at, int(i < (8 if 20 <= day < 40 else 1))) for i in range(40)]
        rows += [("level", at, int(i < 2)) for i in range(40)]
        rows += [("short", at, int(day > 6)) for _ in range(40) if day < 13]
    rows += [("level", None, 1)] * 500
    table = spark.createDataFrame(rows, "category string, trans_date_trans_time timestamp, is_fraud int")
    found = sorted(map(tuple, category_fraud_shifts(table).collect()))
    assert found == [("shifts", datetime.date(2026, 1, 21), 0.025, 0.2), ("shifts", datetime.date(2026, 2, 10), 0.2, 0.025)]
    assert category_fraud_shifts(table.limit(0)).collect() == []


def test_query_returns_shifts(spark, small_tables):
    assert queries.category_fraud_shifts(spark, small_tables).columns == ["category", "day", "rate_before", "rate_after"]
