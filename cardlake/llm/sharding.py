"""Shards of nearly equal size by range partitioning at sampled splitters."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.text import row_hash, without


def range_of(splitters: np.ndarray) -> Column:
    """Number of splitters at or below a key: the range that the key falls into."""

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype("int32"))

    return place(F.col("_key"))


def _draw(keyed: DataFrame, per_byte: Column, seed: int) -> np.ndarray:
    """Sorted keys of a sample in which a row's expected number of draws grows with its size."""
    chance = F.pmod(F.xxhash64("_hash", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    draws = F.floor(F.col("_size") * per_byte + chance)
    drawn = keyed.select("_key", draws.alias("draws")).where("draws > 0").toPandas()
    return np.sort(np.repeat(drawn["_key"].to_numpy(dtype="int64"), drawn["draws"].to_numpy(dtype="int64")))


def sampled_splitters(
    keyed: DataFrame, ranges: int, draws_per_range: int = 50, most: float = 2.0, seed: int = 0
) -> np.ndarray:
    """Keys that cut ``keyed`` (``_key``, ``_hash``, ``_size``) into ranges of similar total size.

    The quantiles of a size-weighted key sample give the first cuts.  Ranges
    that hold more than ``most`` times the mean besides their largest row are
    sampled again on their own and subdivided, until none is left or a range
    cannot be cut because all of its rows have one key.  A sample has about
    ``ranges * draws_per_range`` keys, whatever the size of the input.
    """
    total = keyed.agg(F.sum("_size")).first()[0] or 0
    if not total:
        return np.array([], dtype="int64")
    mean = total / ranges
    sample = _draw(keyed, F.lit(draws_per_range / mean), seed)
    splitters = np.unique(sample[draws_per_range::draws_per_range])
    while True:
        seed += 1
        sizes = keyed.groupBy(range_of(splitters).alias("_range")).agg(
            (F.sum("_size") - F.max("_size")).alias("size"), F.min("_key").alias("first"), F.max("_key").alias("last")
        )
        overfull = sizes.where((F.col("size") > most * mean) & (F.col("first") < F.col("last"))).toPandas()
        if overfull.empty:
            return splitters
        inside = keyed.withColumn("_range", range_of(splitters)).where(
            F.col("_range").isin([int(r) for r in overfull["_range"]])
        )
        sample = _draw(inside, F.lit(draws_per_range / mean), seed)
        cuts = [overfull["first"].to_numpy(dtype="int64") + 1]  # the first key at least becomes a range of its own
        for first, last in zip(overfull["first"], overfull["last"], strict=True):
            own = sample[(sample > first) & (sample <= last)]
            cuts.append(own[draws_per_range // 2 :: draws_per_range])
        splitters = np.unique(np.concatenate([splitters, *cuts]))


def shard_by_size(
    docs: DataFrame,
    shards: int,
    size: str = "size",
    group: str = "text_crc32",
    ranges_per_shard: int = 8,
    seed: int = 0,
    order: Sequence[str] = (),
) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Rows are ordered by a key whose upper half is the hash in ``group`` and
    whose lower half spreads the rows of a group by the columns in ``order`` (all,
    unless named): members of a group lie side by side, yet a group of any size can be cut.  Sampled splitters
    range-partition the rows; the exact sizes of the ranges, summed along the
    order, then give the shard boundaries, so total sizes differ by about one row.

    Every range is sorted by one task; their number is ``shards`` times
    ``ranges_per_shard``, which is to grow with the corpus.  Only totals per
    range cross tasks.  A NULL group counts as 0 and a NULL size as 0; equal
    rows are interchangeable.  Columns of the same names are replaced.
    """
    kept = without(docs, "shard", "slot")
    # The columns of the caller stay in one struct, apart from those added here.
    docs = kept.select(
        F.struct("*").alias("row"), F.coalesce(F.col(group), F.lit(0)).cast("bigint").alias("_group"),
        F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("_size"),
        row_hash(kept.select(*order) if order else kept).alias("_hash"),
    )
    # 32 bits of the group above 31 bits of the row.
    key = F.shiftleft(F.col("_group") - F.lit(1 << 31), 31) + F.pmod(
        F.col("_hash"), F.lit(1 << 31)
    )
    keyed = docs.withColumn("_key", key)
    splitters = sampled_splitters(keyed.select("_key", "_hash", "_size"), shards * ranges_per_shard, seed=seed)
    ranged = keyed.withColumn("_range", range_of(splitters))

    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("_range").agg(F.sum("_size").alias("_bytes"))
        .select(
            F.col("_range").alias("_start_of"),
            F.coalesce(F.sum("_bytes").over(earlier_ranges), F.lit(0)).alias("_start"),
            F.greatest(F.sum("_bytes").over(Window.partitionBy()), F.lit(1)).alias("_total"),
        )
    )
    so_far = (
        Window.partitionBy("_range").orderBy("_key", "_hash")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The middle of a row, in half bytes from the start of the corpus, decides its shard.
    middle = 2 * (F.col("_start") + F.col("_end")) - F.col("_size")
    sharded = (
        ranged.withColumn("_end", F.sum("_size").over(so_far))
        .join(F.broadcast(starts), F.col("_range") == F.col("_start_of"))
        .withColumn("shard", F.least(F.floor(middle * shards / (2 * F.col("_total"))), F.lit(shards - 1)).cast("int"))
    )
    earlier_parts = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        sharded.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            F.col("shard").alias("_part_shard"), F.col("_range").alias("_part_range"),
            F.coalesce(F.sum("_rows").over(earlier_parts), F.lit(0)).alias("_before"),
        )
    )
    in_part = Window.partitionBy("_range", "shard").orderBy("_key", "_hash")
    return (
        sharded.withColumn("_place", F.row_number().over(in_part))
        .join(F.broadcast(parts), (F.col("shard") == F.col("_part_shard")) & (F.col("_range") == F.col("_part_range")))
        .withColumn("slot", (F.col("_before") + F.col("_place") - 1).cast("bigint"))
        .select("row.*", "shard", "slot")
    )
