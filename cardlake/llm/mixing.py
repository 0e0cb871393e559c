"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.text import row_hash, without


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3
) -> DataFrame:
    """Target size of each source, from one row per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, take the weights in turn and share
    the size of the whole corpus by weight.  No target exceeds ``max_repeats``
    times its source; what such a source cannot take is shared again among the
    others.  With the sources sorted by how soon they fill up, the share per
    unit of weight follows from running sums, without repeated passes.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    weighted = weighted.withColumns({
        "_limit": F.col("source_size") * float(max_repeats),
        "_fills_at": F.col("source_size") * float(max_repeats) / F.col("_weight"),
    })
    sooner = (
        Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Share per unit of weight if exactly the sources that fill up sooner are full.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(sooner), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(sooner), F.lit(0.0))
    )
    shared = weighted.withColumn("_share", share)
    full = F.col("_share") >= F.col("_fills_at")
    level = F.max(F.when(~full, F.col("_share"))).over(everything)
    return shared.withColumn(
        "target", F.when(full, F.col("_limit")).otherwise(level * F.col("_weight"))
    ).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    size: str = "size",
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 0,
    rows_per_run: int = 2_000,
    offsets: int = 32,
    order: Sequence[str] = (),
) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    Every document of a source is expected ``target / source_size`` times.  The
    expected copies are summed along the source, one random offset is added,
    and a document is taken once for each integer that the sum crosses at it.
    The source is walked in runs sorted by size, so that documents of every
    length are taken alike.  Of ``offsets`` random offsets each source uses the
    one that brings the words taken closest to the target, which matters for
    small sources with a few long documents.

    A source of any size is spread over runs of about ``rows_per_run`` rows;
    only totals per run and per source cross tasks.  Offsets and order depend
    on ``seed`` and the columns in ``order`` (all, unless named), so reruns agree.

    NULL is a source of its own.  A NULL size counts as 0.  In a source without
    any words every document is taken once.  Equal rows are told apart only by
    their place in the order.  Columns of the same names are replaced.
    """
    kept = without(docs, "source_size", "target", "copies")
    # The columns of the caller stay in one struct, apart from those added here.
    docs = kept.select(
        F.struct("*").alias("row"), "source", F.coalesce(F.col(size), F.lit(0)).alias("size"),
        row_hash(kept.select(*order) if order else kept).alias("_hash"),
    )
    words = F.col("size")
    totals = docs.groupBy("source").agg(F.sum(words).alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    runs_in_source = totals.select(
        F.col("source").alias("_source"), F.ceil(F.col("_rows") / rows_per_run).alias("_runs")
    )
    placed = (
        docs.join(runs_in_source, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_run", F.pmod(F.xxhash64("_hash", F.lit(seed)), F.col("_runs")))
        .drop("_runs", "_source")
    )
    earlier = Window.partitionBy("source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(totals.select("source", "source_size"), weights, max_repeats)
    runs = (
        placed.groupBy("source", "_run").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
        .select(F.col("source").alias("_source"), F.col("_run").alias("_at"), "_before", "source_size", "target")
    )
    in_run = Window.partitionBy("source", "_run").orderBy(words, "_hash")
    expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(1.0))
    summed = (
        placed.withColumn("_place", F.row_number().over(in_run))
        .join(runs, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_run") == F.col("_at")))
        .withColumns({"_from": (F.col("_before") + F.col("_place") - 1) * expected,
                      "_to": (F.col("_before") + F.col("_place")) * expected})
    )

    def copies(offset: Column) -> Column:
        return F.least(F.floor(F.col("_to") + offset) - F.floor(F.col("_from") + offset), F.lit(max_repeats))

    draws = [random.Random(f"{seed}/{i}").randrange(1 << 20) / (1 << 20) for i in range(offsets)]
    misses = [
        F.struct(F.abs(F.sum(words * copies(F.lit(u))) - F.first("target")).alias("miss"), F.lit(u).alias("offset"))
        for u in draws
    ]
    chosen = summed.groupBy("source").agg(F.array_min(F.array(*misses))["offset"].alias("_offset")).select(
        F.col("source").alias("_chosen_for"), "_offset"
    )
    return (
        summed.join(chosen, F.col("source").eqNullSafe(F.col("_chosen_for")))
        .withColumn("copies", copies(F.col("_offset")).cast("int"))
        .select("row.*", "source_size", "target", "copies")
    )


def take_copies(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """The mixed corpus itself: each row as often as it is taken, without the column of copies."""
    return mixed.withColumn(copies, F.explode(F.array_repeat(F.lit(True), F.col(copies)))).drop(copies)
