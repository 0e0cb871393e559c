"""Few large files in place of the many small ones that continuous curation leaves.

A stream appends small files to its dataset and keeps a list of them, which no
other job may change.  So merged files go to a folder beside the dataset, and a
register there names the files that they replace.  Writing the register entry is
the one step that makes a merge count: before it, readers see the old files, and
after it the merged ones.  A merge that was stopped leaves files that nobody reads.
The stream's own files stay, so it can go on, also during a merge.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.schema import curated_schema

log = logging.getLogger(__name__)


def _beside(path: str) -> str:
    return f"{path.rstrip('/')}-compacted"


def _listed(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Data files under ``root`` with their partition value and bytes; no file is opened."""
    found = spark.read.format("binaryFile").load(root)
    # Folder names keep the value as text, with some characters as %XX.
    value = F.url_decode(F.replace(F.regexp_extract("path", f"/{key}=([^/]*)/", 1), F.lit("+"), F.lit("%2B")))
    return found.select(F.lit(root).alias("root"), value.alias(key), F.col("path").alias("file"), F.col("length").alias("bytes"))


def data_files(spark: SparkSession, path: str, key: str = "category") -> DataFrame:
    """The files that hold the rows of the dataset now: ``root``, the partition value, ``file`` and ``bytes``."""
    files = _listed(spark, path, key)
    try:
        register = spark.read.parquet(f"{_beside(path)}/register")
    except AnalysisException:  # nothing was merged so far
        return files
    for run in register.select("run").distinct().toLocalIterator():
        files = files.unionByName(_listed(spark, f"{_beside(path)}/{run.run}", key))
    return files.join(register.select("file"), "file", "left_anti")


def _read(spark: SparkSession, files: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of the listed files, and ``_row``, a hash of where each lies."""
    by_root: dict[str, list[str]] = {}
    for row in files.select("root", "file").toLocalIterator():
        by_root.setdefault(row.root, []).append(row.file)
    rows = spark.createDataFrame([], T.StructType([*schema, T.StructField("_row", T.LongType())]))
    for root, paths in by_root.items():
        found = spark.read.schema(schema).option("basePath", root).parquet(*paths)
        rows = rows.unionByName(found.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index")))
    return rows


def read_dataset(spark: SparkSession, path: str, schema: T.StructType | None = None, key: str = "category") -> DataFrame:
    """All rows of a dataset that is compacted now and then, each once, whatever a stopped merge left."""
    return _read(spark, data_files(spark, path, key), schema or curated_schema()).drop("_row")


def _merge(spark: SparkSession, path: str, target_bytes: int, schema: T.StructType, key: str) -> bool:
    """Merges the small files of each partition that has several; False if that leaves no fewer files."""
    small = data_files(spark, path, key).where(F.col("bytes") < target_bytes / 2)
    crowded = (
        small.groupBy(key).agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")).where("files > 1").orderBy(key).collect()
    )
    if not crowded:
        return False
    partitions = spark.createDataFrame([(row[key],) for row in crowded], "_of string")
    chosen = small.join(F.broadcast(partitions), F.col(key) == F.col("_of"), "left_semi")
    chosen = spark.createDataFrame(chosen.select("root", key, "file").toArrow())
    rows, share, largest = _read(spark, chosen, schema), target_bytes, None
    while largest is None or largest > 2 * target_bytes:
        # Each merged file is the work of one task, which has a number of its own.
        first, places = 0, []
        for row in crowded:
            count = max(1, round(row.bytes / share))
            places.append((row[key], first, count))
            first += count
        places = F.broadcast(spark.createDataFrame(places, "_of string, _first int, _files int"))
        task = (F.col("_first") + F.pmod("_row", F.col("_files").cast("bigint"))).cast("int")
        run = f"merged-{uuid.uuid4().hex}"
        placed = rows.join(places, F.col(key) == F.col("_of")).repartitionById(first, task).select(*schema.fieldNames())
        placed.write.partitionBy(key).parquet(f"{_beside(path)}/{run}")
        largest = _listed(spark, f"{_beside(path)}/{run}", key).agg(F.max("bytes")).first()[0]
        share /= 2  # if files grew, because they compress worse together
    # One file, so that the entry appears whole or not at all.
    chosen.select(F.lit(run).alias("run"), "file").coalesce(1).write.mode("append").parquet(f"{_beside(path)}/register")
    return first < sum(row.files for row in crowded)


def compact_dataset(
    spark: SparkSession, path: str, target_bytes: int = 128 << 20, schema: T.StructType | None = None, key: str = "category"
) -> DataFrame:
    """Merges small files until each partition has at most one file smaller than half of ``target_bytes``.

    Returns the number of files and their bytes before and after, one row for each
    partition.  No row changes.  Partitions with at most one small file are left
    alone, so a second run writes nothing.  After a stop at any moment, the next run
    starts from what counts by then.  Only one merge may run at a time.  Read the
    dataset with ``read_dataset``; files that were replaced are not deleted, since
    queries may still read them.
    """

    def sizes(name: str) -> DataFrame:
        found = data_files(spark, path, key).groupBy(key).agg(F.count(F.lit(1)).alias(f"files_{name}"), F.sum("bytes").alias(f"bytes_{name}"))
        return spark.createDataFrame(found.toArrow())

    before = sizes("before")
    while _merge(spark, path, target_bytes, schema or curated_schema(), key):
        pass
    report = before.join(sizes("after"), key).orderBy(key)
    for row in report.toLocalIterator():
        log.warning("Compacted %s: %s files of %s bytes, before %s of %s", row[key], row.files_after, row.bytes_after, row.files_before, row.bytes_before)
    return report
