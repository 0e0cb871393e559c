"""Monthly figures as known at each month's end, against a replay of the corrections."""

import calendar
import datetime
from collections import defaultdict

from pyspark.sql import functions as F

from cardlake.plans import queries
from cardlake.plans.history import fraud_figures_as_known
from tests.helpers import as_bag


def replayed(versions, unnumbered):
    """Plays back every version at every month end."""

    def month(t):
        return t and datetime.date(t.year, t.month, 1)

    times = [t for r in versions for t in (r.trans_date_trans_time, r.valid_from)] + [r.trans_date_trans_time for r in unnumbered]
    of = defaultdict(list)
    for r in versions:
        of[r.trans_num].append(r)
    rows = []
    for end in sorted({month(t) for t in times if t}):
        last = end.replace(day=calendar.monthrange(end.year, end.month)[1])
        standing = list(unnumbered)
        for known in of.values():
            known = [r for r in known if r.valid_from is None or r.valid_from.date() <= last]
            standing += [max(known, key=lambda r: r.version)] if known else []
        figures = defaultdict(list)
        for r in standing:
            if r.trans_date_trans_time and month(r.trans_date_trans_time) <= last:
                figures[month(r.trans_date_trans_time)].append(r)
        for start, known in figures.items():
            frauds = [r.amt for r in known if r.is_fraud == 1]
            rows.append((start, last, len(known), len(frauds), round(len(frauds) / len(known) * 100, 2), round(sum(frauds), 2) + 0.0))
    return rows


def test_figures_equal_a_replay(spark, small_tables):
    versions = queries.transaction_version_history(spark, small_tables)
    unnumbered = queries.deduplicated(spark, small_tables).where("trans_num IS NULL")
    want = replayed(versions.collect(), unnumbered.collect())
    assert as_bag(queries.fraud_figures_as_known(spark, small_tables).collect()) == as_bag(want)


def test_corrections_move_a_transaction_between_months(spark):
    def day(text):
        return text and datetime.datetime.fromisoformat(f"{text}T12:00:00")

    rows = [
        # Replaced at once, as the next version has no time either.
        ("a", 1, None, None, False, "2026-01-05", 10.0, 1), ("a", 2, None, "2026-03-31", False, "2026-01-05", 10.0, 0),
        ("a", 3, "2026-03-31", None, True, "2026-02-01", 10.5, 1),
        # First heard of in May.
        ("b", 1, "2026-05-02", None, True, "2026-01-09", 7.0, 2), ("c", 1, None, None, True, None, 7.0, 1),
    ]
    versions = spark.createDataFrame(
        [(n, v, day(f), day(u), c, day(t), a, x) for n, v, f, u, c, t, a, x in rows],
        "trans_num string, version int, valid_from timestamp, valid_to timestamp, is_current boolean, "
        "trans_date_trans_time timestamp, amt double, is_fraud int",
    )
    nothing = versions.limit(0)
    want = replayed(versions.collect(), [])
    assert as_bag(fraud_figures_as_known(versions, nothing).collect()) == as_bag(want)
    assert (datetime.date(2026, 2, 1), datetime.date(2026, 3, 31), 1, 1, 100.0, 10.5) in want
    assert fraud_figures_as_known(nothing, nothing).collect() == []
    assert fraud_figures_as_known(versions, nothing).where(F.col("transactions") < 1).count() == 0
