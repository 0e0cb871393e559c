"""The curated dataset: partitioned Parquet, written whole and read back with a schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardlake.operators.publishing import default_partition_value
from cardlake.schema import curated_schema


def sink_parquet_partitioned(
    df: DataFrame,
    path: str,
    partition_keys: Iterable[str] = ("category",),
    compression: str = "snappy",
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_keys``.

    With the default mode the whole dataset at ``path`` is replaced, including
    partitions the new rows lack.  NULL or empty string keys get the default
    partition value first, so no default-partition folder appears.  Rows are
    rebalanced on the partition keys so each task writes few files, while a
    hot key is still split over several tasks.
    """
    keys = list(partition_keys)
    out = default_partition_value(df, keys)
    if keys:
        out = out.hint("rebalance", *keys)
    (
        out.write.mode(mode)
        .option("compression", compression)
        .partitionBy(*keys)
        .parquet(path)
    )


def upsert_partitions(df: DataFrame, path: str, partition_keys: Iterable[str] = ("category",),
                      compression: str = "snappy") -> None:
    """Replace only the partitions present in ``df``; the others stay untouched."""
    keys = list(partition_keys)
    out = default_partition_value(df, keys)
    (
        out.hint("rebalance", *keys).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*keys)
        .parquet(path)
    )


# Characters that Spark writes as %XX in the folder name of a partition value.
ESCAPED = frozenset([*map(chr, range(1, 32)), *'"#%\'*/:=?\\\x7f{[]^'])


def partition_folder(key: str, value: str) -> str:
    """Name of the folder that holds the rows with ``value`` in the partition column ``key``."""
    return f"{key}=" + "".join(f"%{ord(c):02X}" if c in ESCAPED else c for c in value)


def empty_partition(like: DataFrame, path: str, key: str, value: str) -> None:
    """Replace one partition by a file without rows; dynamic overwrite cannot, as it needs a row."""
    like.limit(0).drop(key).write.mode("overwrite").parquet(f"{path}/{partition_folder(key, value)}")


def was_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` ran to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def scan_parquet_partitioned(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read the curated dataset with an explicit schema.

    Partition columns come from folder names and keep the schema's type, so a
    category such as '01' stays text.  A missing path raises an error; filters
    on the partition keys read only the matching folders.
    """
    schema = schema or curated_schema()
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"curated dataset {path} cannot be read: {err}") from err
    # Partition columns come back last; restore the schema's column order.
    return df.select(*schema.fieldNames())
