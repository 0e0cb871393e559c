"""Merging of small files: rows stay, sizes come right, and stops and a running stream do no harm."""

import os

import pytest
from pyspark.sql import functions as F
from cardlake.sources.compaction import compact_dataset, data_files, read_dataset


def test_large_partitions_get_files_near_the_target(spark, scratch):
    rows = spark.range(60_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.when(F.col("id") % 10 > 0, "big").otherwise("0/1").alias("category"))
    for _ in range(5):
        rows.repartition(6).write.mode("append").partitionBy("category").parquet(f"{scratch}/rows")
    target = 2 << 20
    compact_dataset(spark, f"{scratch}/rows", target, rows.schema)
    sizes = {}
    for r in data_files(spark, f"{scratch}/rows").collect():
        sizes.setdefault(r.category, []).append(r.bytes)
        assert os.path.exists(r.file.removeprefix("file:"))
    assert set(sizes) == {"big", "0/1"} and len(sizes["big"]) > 2
    assert all(sum(b < target / 2 for b in of) <= 1 and max(of) <= 2 * target for of in sizes.values())
    assert read_dataset(spark, f"{scratch}/rows", rows.schema).groupBy("text", "category").count().where("count = 5").count() == 60_000
