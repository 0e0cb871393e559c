"""Cutting lineage by writing an intermediate table to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardlake.workspace import fresh_folder


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Used where a plan would otherwise recompute an expensive shuffle twice
    (for example statistics and filter over deduplicated rows).  The table is
    columnar, so later reads prune columns; a lost executor only costs the
    read, not the upstream shuffle.  With ``free_shuffles`` the shuffle files of the
    write are removed when it ends, not when Spark happens to collect its plan.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true" if free_shuffles else before)
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
