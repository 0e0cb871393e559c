"""The corpus operators applied to the tables of a folder, one function per report.

Each function takes the session and a folder with ``documents``, ``pages``,
``labels`` and ``benchmark`` as Parquet, works on whole tables and whole texts,
and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import fingerprints, mixing, secrets, sharding, toxicity, warc
from cardlake.llm.decontamination import find_passages
from cardlake.llm.licences import scan_licences
from cardlake.llm.near_duplicates import near_duplicates
from cardlake.llm.neighbours import map_with_next
from cardlake.llm.periodic_runs import collapse_runs
from cardlake.llm.ranked_search import search_documents
from cardlake.llm.repeated_passages import remove_repeated_passages
from cardlake.llm.suffix_tree import score_texts
from cardlake.llm.text import word_count
from cardlake.workspace import fresh_folder

# Labelled documents that a classifier is trained on at most; one task holds them.
MAX_LABELLED = 10_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document as ``kind:start:end``, and how many look live or like copied examples.

    A source owns its documents and keeps one repository per language.
    """
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", F.col("source").alias("owner"), F.concat_ws("/", "source", "lang").alias("repository")
    )
    found = secrets.scan_secrets(docs)
    known = secrets.KINDS[:-1]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(listed(of(*known)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).alias("n_owner_specific"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).alias("n_copied_examples"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, to see how well fingerprints survive edits.

    The edited copy ends with the beginning of the next document instead of its
    own last quarter.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    lexicon = fingerprints.build_lexicon(docs)

    def prepare(text):
        return fingerprints.fingerprint(fingerprints.terms(text), lexicon)

    def describe(doc_id, text, own, next_text, following):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + next_text[:cut]
        changed = prepare(edited)
        return {
            "doc_id": doc_id,
            "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": fingerprints.as_text(own),
            "edited_fingerprint": fingerprints.as_text(changed),
            "near_edited": fingerprints.likeness(own, changed),
            "near_next": fingerprints.likeness(own, following),
        }

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ])
    returns = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return map_with_next(docs, prepare, describe, schema, returns)


def toxicity_model(spark: SparkSession, folder: str, held_out_fold: int = 0, folds: int = 5):
    """A toxicity model from the labelled documents outside one fold of document ids."""
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != held_out_fold
    chosen = (
        _table(spark, folder, "labels").where(learned & F.col("toxic").isin(0, 1))
        .groupBy("doc_id").agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED)
    )
    texts = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.train(texts.join(F.broadcast(chosen), "doc_id"), MAX_LABELLED)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; the fold ``held_out`` was kept from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return toxicity.score(docs, toxicity_model(spark, folder)).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by sets of four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=4).drop("text_hash")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur elsewhere."""
    return remove_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item: one row for each document and item, with the passage."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return find_passages(docs, _table(spark, folder, "benchmark")).select("doc_id", F.inline("passages"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a licence notice or text: one row for each document and licence."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", F.inline("licences"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at target weights takes from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of each document, with nearly the same number of bytes in every shard.

    The size of a document is its text in bytes plus 16 for its record frame.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.shard_by_size(docs, shards, group="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to deduplicated WARC archives, reads them back and describes each record."""
    path = fresh_folder(spark, "warc")
    warc.write_archives(warc.deduplicated_records(_table(spark, folder, "pages")), path, date="2026-01-01T00:00:00Z")
    return warc.resolve_revisits(warc.read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to review what the corpus has close to it."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_scores(spark: SparkSession, folder: str, held_out_fold: int = 1, folds: int = 5) -> DataFrame:
    """Log probability of each document, by word frequencies and by contexts; the fold ``held_out`` was kept from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out_fold, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return score_texts(docs).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def periodic_documents(docs: DataFrame) -> DataFrame:
    """For each document the number of periodic runs, the longest one, and hashes of all runs and of the text without repeats."""
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["period"].alias("of"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"), F.col("longest.length"), F.col("longest.of").alias("period"),
        F.expr("1000 * longest.length DIV longest.of").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
