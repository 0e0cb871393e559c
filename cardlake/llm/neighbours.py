"""Reading a table in the order of a key, each row together with the next one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.sharding import range_of, sampled_splitters
from cardlake.llm.text import slices

# Texts are compressed before they are shuffled.
CODEC = "zstd"


def map_with_next(
    docs: DataFrame,
    prepare: Callable[[str], Any],
    describe: Callable[[int | None, str, Any, str, Any], dict],
    schema: pa.Schema,
    returns: str,
    key: str = "doc_id",
    text: str = "text",
    rows_per_range: int = 2_000,
    rows_per_batch: int = 500,
) -> DataFrame:
    """``describe`` for every row, with the row that follows it in ascending order of an integer key.

    ``describe`` gets the key, the text and what ``prepare`` made of it, then
    the text of the next row and what was made of that.  The last row is
    followed by the first.  Rows with equal keys follow each other in the order
    of a hash of the text, NULL keys come last, a NULL text is empty.

    Sampled splitters deal the rows into ranges of about ``rows_per_range``
    rows.  Every range also gets the first row of the next one, so each row
    meets its successor although no task sees more than its range; tasks
    stream over the sorted rows and hold two texts at a time.
    """
    largest = np.iinfo(np.int64).max
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(
        F.col(key).cast("bigint").alias("id"), content.alias("text"), F.xxhash64(content).alias("tie"),
        F.coalesce(F.col(key).cast("bigint"), F.lit(largest)).alias("_key"),
    )
    ranges = max(1, docs.count() // rows_per_range)
    splitters = sampled_splitters(
        keyed.select("_key", F.xxhash64("_key").alias("_hash"), F.lit(1).cast("bigint").alias("_size")), ranges
    )
    keyed = keyed.withColumn("range", range_of(splitters))
    firsts = keyed.groupBy("range").agg(F.min("_key").alias("first")).orderBy("range").toPandas()
    guests_of = pd.DataFrame({"first": firsts["first"], "host": np.roll(firsts["range"], 1)})
    guests = (
        keyed.join(F.broadcast(keyed.sparkSession.createDataFrame(guests_of, "first long, host int")), F.expr("_key = first"))
        .groupBy("host").agg(F.min(F.struct("_key", "tie", "text", "id")).alias("row"))
        .select(F.col("host").alias("range"), F.lit(True).alias("guest"), "row.id", "row.tie", "row.text")
    )
    dealt = keyed.select("range", F.lit(False).alias("guest"), "id", "tie", "text").unionByName(guests)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.as_py().encode("utf-8", "surrogatepass") for t in batch.column("text")]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            packed = pa.array([pa.compress(t, codec=CODEC, asbytes=True) for t in texts], pa.binary())
            columns = [*(batch.column(c) for c in ("range", "guest", "id", "tie")), sizes, packed]
            yield pa.RecordBatch.from_arrays(columns, names=["range", "guest", "id", "tie", "bytes", "packed"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, waiting, at = [], None, None
        for batch in slices(batches):
            for row in batch.to_pylist():
                raw = pa.decompress(row["packed"], row["bytes"], codec=CODEC, asbytes=True) if row["bytes"] else b""
                found = raw.decode("utf-8", "surrogatepass")
                made = prepare(found)
                if waiting and at == row["range"]:
                    rows.append(describe(*waiting, found, made))
                    if len(rows) == rows_per_batch:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                at, waiting = row["range"], None if row["guest"] else (row["id"], found, made)
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        dealt.mapInArrow(pack, "range int, guest boolean, id long, tie long, bytes long, packed binary")
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "guest", F.col("id").asc_nulls_last(), "tie")
        .mapInArrow(follow, returns)
    )
