"""How late rows arrive compared with the rows delivered before them.

Streaming jobs need a lateness allowance; this report measures, for every
timed row of a landed export, how far its event time lies behind the latest
event time delivered before it, and counts rows per lateness band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.typing import typed_expr
from cardlake.schema import TS

# Lateness bands: label and upper bound in seconds (inclusive); the last band is open.
LATENESS_BANDS = (
    ("on_time", 0),
    ("up_to_1_hour", 3600),
    ("up_to_1_day", 86400),
    ("up_to_10_days", 864000),
    ("over_10_days", None),
)
DEFAULT_BLOCK_ROWS = 1_000_000


def with_arrival_position(landed: DataFrame) -> DataFrame:
    """Arrival order of a landed table: file modification time, full file path, row within the file."""
    return landed.select(
        "*",
        F.col("_metadata.file_modification_time").alias("_arrival_time"),
        F.col("_metadata.file_path").alias("_arrival_file"),
        F.col("_metadata.row_index").alias("_arrival_row"),
    )


def arrival_lateness(landed: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per timed row: ``lateness_seconds`` behind the latest event time delivered before it.

    The running maximum over arrival order is computed per block of
    ``block_rows`` consecutive rows of a file, plus a carry from all earlier
    blocks taken from a per-block table (one row per block), so no task holds
    more than one block.
    """
    rows = with_arrival_position(landed)
    event = F.unix_seconds(typed_expr(landed.columns, TS))
    rows = rows.select(
        "trans_num", F.col("_arrival_time"), F.col("_arrival_file"), F.col("_arrival_row"),
        event.alias("_secs"),
        F.floor(F.col("_arrival_row") / block_rows).alias("_block"),
    )
    block_key = ["_arrival_time", "_arrival_file", "_block"]
    in_block = (
        Window.partitionBy(*block_key).orderBy("_arrival_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_prior_in_block", F.max("_secs").over(in_block))
    blocks = rows.groupBy(*block_key).agg(F.max("_secs").alias("_block_max"))
    # One row per block: the carry needs the whole (small) block list in order.
    carry = blocks.withColumn("_carry", F.max("_block_max").over(
        Window.orderBy(*block_key).rowsBetween(Window.unboundedPreceding, -1)
    )).select(*block_key, "_carry")
    prior = F.greatest(F.col("_prior_in_block"), F.col("_carry"))
    return rows.join(carry, block_key, "left").where(F.col("_secs").isNotNull()).select(
        "trans_num", "_arrival_file", "_arrival_row",
        F.greatest(F.coalesce(prior - F.col("_secs"), F.lit(0)), F.lit(0)).cast("bigint").alias("lateness_seconds"),
    )


def late_arrival_profile(landed: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Timed rows per lateness band, with their share and the largest lateness in the band."""
    late = arrival_lateness(landed, block_rows)
    band = None
    for label, upper in LATENESS_BANDS:
        cond = F.col("lateness_seconds") <= upper if upper is not None else F.lit(True)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    order = F.array_position(F.array(*[F.lit(label) for label, _ in LATENESS_BANDS]), F.col("band"))
    counted = late.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("lateness_seconds").alias("max_lateness_seconds")
    )
    everything = F.sum("rows").over(Window.partitionBy())  # over one row per band
    return counted.select(
        order.cast("int").alias("band_order"), "band", "rows",
        (F.col("rows") / everything).alias("share"), "max_lateness_seconds",
    )
