"""The corpus pipeline: from raw documents to shards of a training mix.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the corpus tables.  All stages but the last return the columns of
``documents``; ``run`` writes the result of each stage and reads it again for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.decontamination import find_passages
from cardlake.llm.mixing import mix_sources, take_copies
from cardlake.llm.near_duplicates import near_duplicates
from cardlake.llm.queries import toxicity_model
from cardlake.llm.sharding import shard_by_size
from cardlake.llm.text import word_count
from cardlake.llm.toxicity import score
from cardlake.plans.materialize import materialize

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model takes for clean."""
    return score(docs, toxicity_model(spark, folder)).where("score < 0.5").drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows that repeat a kept document, id and text alike, go as well.
    """
    dropped = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_of"))
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    kept = hashed.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_of")), "left_anti")
    repeats = Window.partitionBy("doc_id", "_hash").orderBy("source")
    return kept.withColumn("_repeat", F.row_number().over(repeats)).where("_repeat = 1").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return find_passages(docs, benchmark).where(F.size("passages") == 0).drop("passages")


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number each (``number``, ``doc``), written once, so that every read agrees on the numbers.

    Stages that only weigh sizes work on narrow rows and meet the texts once, by number.
    """
    return materialize(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "numbered")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    numbered = _numbered(docs)
    content = F.xxhash64("doc.doc_id", "doc.text").alias("content")
    sizes = materialize(numbered.select("number", "doc.source", word_count("doc.text").alias("size"), content), "sizes")
    copies = mix_sources(sizes, order=["content"]).where("copies > 0").select("number", "copies")
    return take_copies(numbered.join(copies, "number")).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard and the slot where they belong; shards have nearly the same number of bytes."""
    numbered = _numbered(docs)
    text = F.coalesce("doc.text", F.lit(""))
    sizes = materialize(numbered.select(
        "number", (F.octet_length(text) + 16).alias("size"), F.crc32(text.cast("binary")).alias("group"),
        F.xxhash64("doc.doc_id", "doc.text").alias("content"),
    ), "sizes")
    places = shard_by_size(sizes, SHARDS, group="group", order=["content"]).select("number", "shard", "slot")
    kept = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    return numbered.join(places, "number").select(*[F.col("doc")[name].alias(name) for name in kept], "shard", "slot")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
