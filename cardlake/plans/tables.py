"""Access to the export tables of a landing folder and to their curated datasets.

A landing folder holds one text-Parquet table per feed: ``txn_export``,
``txn_export_merged`` and ``txn_restated``.  The curated dataset of a folder is
written once per Spark application to the shared folder and then read back,
pruned, by every metric, as a dashboard would read the published dataset.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans.curation import run_curation
from cardlake.schema import curated_schema
from cardlake.settings import JobSettings, QualityRules
from cardlake.sources.curated import scan_parquet_partitioned
from cardlake.workspace import fresh_folder

EXPORT = "txn_export"
MERGED = "txn_export_merged"
RESTATED = "txn_restated"

_published: dict[tuple, str] = {}
_lock = threading.Lock()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def export_settings(spark: SparkSession, tables_dir: str, name: str = EXPORT, **overrides) -> JobSettings:
    """Job settings reading a landed feed and writing to a fresh shared folder."""
    values = dict(
        raw_path=table_path(tables_dir, name),
        output_path=fresh_folder(spark, f"curated-{name}"),
        raw_format="parquet",
    )
    values.update(overrides)
    return JobSettings(**values)


def landed_files(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Path, bytes and time of the files of a landed feed; none of them is opened."""
    files = spark.read.format("binaryFile").load(table_path(tables_dir, name))
    return files.select("path", "length", "modificationTime")


def _landed(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """Identifies what a landed feed holds now: its folder, the number of files, their bytes and a sum over all of them."""
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(20)")
    state = landed_files(spark, tables_dir, name).agg(F.count(F.lit(1)), F.sum("length"), F.sum(each)).first()
    return (spark.sparkContext.applicationId, table_path(tables_dir, name), *state)


def publish(spark: SparkSession, tables_dir: str, path: str, name: str = EXPORT) -> None:
    """Make ``path``, a standard curation of the feed, the dataset the metrics read."""
    with _lock:
        _published[_landed(spark, tables_dir, name)] = path


def published_curated_path(spark: SparkSession, tables_dir: str, name: str = EXPORT) -> str:
    """Path of the standard curated dataset of one feed, written on first use and again when the feed changes."""
    with _lock:
        key = _landed(spark, tables_dir, name)
        if key not in _published:
            settings = export_settings(spark, tables_dir, name)
            run_curation(spark, settings, QualityRules())
            _published[key] = settings.output_path
        return _published[key]


def curated(spark: SparkSession, tables_dir: str, name: str = EXPORT) -> DataFrame:
    """The published curated dataset, read back with its explicit schema."""
    return scan_parquet_partitioned(spark, published_curated_path(spark, tables_dir, name), curated_schema())
