"""The summary of frequent merchants keeps its error bound, also after a stop."""

import os
import random
from collections import Counter
from cardlake.streaming.frequent import SUMMARY_SCHEMA, count_merchants, merge_summaries


def test_counts_stay_within_the_bound_in_any_order(spark):
    # Merchant names are made up for the test.
    rng = random.Random(2)
    often = [f"shop {i}" for i in range(5) for _ in range(60 + 20 * i)]
    rare = [f"kiosk {i}" for i in range(400)]
    for arrivals in (often + rare, rare + often, rng.sample(often + rare, len(often + rare))):
        exact, counters = Counter(arrivals), 9
        summary = spark.createDataFrame([], SUMMARY_SCHEMA)
        for start in range(0, len(arrivals), 180):
            batch = spark.createDataFrame([(m,) for m in [*arrivals[start : start + 180], None, " "]], "merchant string")
            merged = merge_summaries(summary, count_merchants(batch), counters).collect()
            summary = spark.createDataFrame(merged, SUMMARY_SCHEMA)
        kept = {r.merchant_name: r.transactions for r in merged}
        assert kept.pop(None) == len(arrivals)
        assert len(kept) <= counters
        assert all(0 <= exact[m] - kept.get(m, 0) <= len(arrivals) / (counters + 1) for m in exact)
