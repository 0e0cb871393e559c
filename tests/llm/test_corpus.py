"""Mixing, sharding, archives, toxicity, decontamination and the pipeline, over small rows made up for the tests."""

import base64
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardlake.llm import queries
from cardlake.llm.decontamination import BenchmarkIndex, find_passages
from cardlake.llm.mixing import mix_sources, source_targets, take_copies
from cardlake.llm.sharding import sampled_splitters, shard_by_size
from cardlake.llm.text import word_hashes
from cardlake.llm.toxicity import score, train
from cardlake.llm.warc import deduplicated_records, read_archives, resolve_revisits, write_archives


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bdklmnprst')}{draw.choice('aeiou')}{draw.randrange(60)}" for _ in range(words))


def shared_out(sizes: dict, weights, most) -> dict:
    """Targets by sharing again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[n] for n in full)
        share = {n: left * weight[n] / sum(weight[m] for m in names if m not in full) for n in names if n not in full}
        over = {n for n, target in share.items() if target > most * sizes[n]}
        if not over:
            return share | {n: most * sizes[n] for n in full}
        full |= over


def test_targets_match_repeated_sharing(spark):
    sizes = {"a": 10, "b": 500, "c": 9000, "d": 3, None: 40, "é": 0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(shared_out(sizes, (5, 2, 1), 3))


def test_mix_takes_the_target_of_each_source(spark):
    draw = random.Random(1)
    rows = [(i, f"s{i % 7 if i % 3 else 0}", draw.randrange(1, 400)) for i in range(3000)]
    rows += [(1, None, 5), (1, None, 5), (2, None, None), (3, "only empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("Target", F.lit("own"))
    mixed = mix_sources(docs, rows_per_run=100)
    found = mixed.toPandas()
    assert len(found) == len(rows) and found["copies"].between(0, 3).all()
    found["taken"] = found["size"].fillna(0) * found["copies"]
    for _, rows_of in found.groupby("source", dropna=False):
        assert abs(rows_of["taken"].sum() - rows_of["target"].iloc[0]) <= max(400, 0.01 * rows_of["target"].iloc[0])
    assert found[found["source"] == "only empty"]["copies"].tolist() == [1]
    again = mix_sources(docs.repartition(5), rows_per_run=100).toPandas()
    keys = ["doc_id", "source", "copies"]
    assert sorted(map(repr, found[keys].values.tolist())) == sorted(map(repr, again[keys].values.tolist()))
    assert take_copies(mixed).count() == found["copies"].sum()


def test_shards_are_even_and_gapless(spark):
    draw = random.Random(2)
    rows = [(i, draw.randrange(10, 300), 7 if i % 3 == 0 else i) for i in range(4000)] + [(1, 20, 5)] * 30 + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, text_crc32 long").withColumn("SLOT", F.lit(0))
    found = shard_by_size(docs, 10).toPandas()
    assert len(found) == len(rows)
    bytes_in = found.groupby("shard")["size"].sum()
    assert len(bytes_in) == 10 and bytes_in.max() - bytes_in.min() <= 600
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])


def test_overfull_ranges_are_subdivided(spark):
    # One key holds most rows and another is heavy by itself.
    keyed = spark.range(3000).select(
        F.when(F.col("id") < 2000, 500).otherwise(F.col("id")).cast("long").alias("_key"), F.xxhash64("id").alias("_hash"),
        F.when(F.col("id") == 2500, 5000).otherwise(1).cast("long").alias("_size"),
    )
    splitters = sampled_splitters(keyed, ranges=20)
    assert 500 in splitters and (splitters <= 2000).any() and len(splitters) < 60


def test_archives_hold_each_payload_once(spark, scratch):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", "", None, "x" * 70_000]
    rows = [(i, f"http://h/{i}\nX: y" if i % 5 else None, html[i % 4]) for i in range(40)] + [(0, None, html[0])] * 2 + [(None, "u", "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(deduplicated_records(pages), f"{scratch}/warc", "2026-01-01T00:00:00Z", records_per_archive=7)
    records = read_archives(spark, f"{scratch}/warc")
    assert sorted((r.payload or b"").decode() for r in records.where("record_type = 'response'").collect()) == sorted({h or "" for h in html} | {"own"})
    found = resolve_revisits(records).collect()
    assert len(found) == len(rows)
    first = {}
    for page_id, _, content in rows:
        first[content or ""] = min(first.get(content or "", math.inf), math.inf if page_id is None else page_id)
    for r in found:
        content = next(h or "" for i, _, h in rows if i == r.page_id)
        assert r.payload_bytes == len(content.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(content.encode()).digest()).decode()
        if r.page_id is not None:
            assert r.refers_to == (None if r.record_type == "response" else first[content])
    assert sum(r.record_type == "response" for r in found) == 4


def test_small_payloads_are_not_shared(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "v", "ab"), (3, "w", "abcdef"), (4, "x", "abcdef")], "page_id long, url string, html string")
    found = {r.page_id: r.refers_to and r.refers_to.page_id for r in deduplicated_records(pages, 5).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}


def test_archives_of_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(deduplicated_records(pages), f"{scratch}/none", "2026-01-01T00:00:00Z")
    assert resolve_revisits(read_archives(spark, f"{scratch}/none")).count() == 0


def test_toxicity_generalises_to_misspellings(spark):
    # The rude words are made up.
    rude = ["grumbolt", "snarkfiend", "blotterwit"]
    rows = [(i, prose(40, i) + (f" {rude[i % 3]} {rude[i % 2]}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train(labelled.where("doc_id < 900"))
    found = score(labelled.where("doc_id >= 900"), model).toPandas()
    assert ((found["score"] >= 0.5) == (found["label"] == 1)).mean() > 0.95
    odd = [(1, prose(40, 1) + " grumbollt snarkfiendd"), (2, prose(40, 2)), (3, None), (4, "")]
    scores = {r.doc_id: r.score for r in score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[3] == scores[4] < 0.5


def test_toxic_words_of_few_texts_are_learned(spark):
    # The rude words are made up; each is in about 13 of the 320 training texts.
    rude = ["grumbolt", "snarkfiend", "blotterwit"]
    rows = [(i, prose(150, i) + (f" {rude[i % 3]} {prose(20, -i)}" if i % 8 == 0 else ""), int(i % 8 == 0)) for i in range(640)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = score(labelled.where("doc_id >= 320"), train(labelled.where("doc_id < 320"))).toPandas()
    toxic = found["label"] == 1
    assert (found["score"] >= 0.5)[toxic].mean() > 0.9 and (found["score"] < 0.5)[~toxic].mean() > 0.98


def test_without_labels_every_text_is_clean(spark):
    model = train(spark.createDataFrame([("a", None)], "text string, label int"))
    assert score(spark.createDataFrame([("worst",)], "text string"), model).first().score < 0.5


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, prose(40, 100)), (2, prose(18, 101)), (3, "two words"), (4, ""), (5, None), (6, prose(40, 100) + " more")]
    return spark.createDataFrame(items, "item_id long, text string")


def test_benchmark_passages_survive_small_edits(spark, benchmark):
    item = prose(40, 100).upper()
    words = item.split()
    rows = [
        (1, f"{prose(50, 1)}\n{item} {prose(9, 2)}"), (2, f"{prose(30, 3)} {' '.join(['new', *words[1:]])}"),
        (3, f"{' '.join(words[:20])} {prose(60, 4)}"), (4, prose(300, 5)), (5, None), (6, ""), (7, prose(17, 101)), (8, "say two words"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (5_000, 2):
        found = {r.doc_id: {m.item_id: m.first_word for m in r.passages} for r in find_passages(docs, benchmark, items_per_part=parts).collect()}
        assert found[1][1] == 50 and found[2][1] == 30 and found[8] == {3: 1}
        assert found[7] == {2: 0}  # all but the last word of an item
        assert not any(found[i] for i in (3, 4, 5, 6))


def test_parts_of_a_benchmark_do_not_change_similarities(spark):
    # Items share 38 of 50 shingles in pairs; documents change a word of the shared words.
    items = [(i, f"{prose(42, i // 2)} {prose(12, 500 + i)}") for i in range(12)]
    docs = [(i, " ".join(["new", *text.split()[1:]])) for i, text in items] + [(100 + i, text) for i, text in items]
    benchmark, texts = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")
    whole, parts = (
        {(r.doc_id, m.item_id): m.similarity for r in find_passages(texts, benchmark, items_per_part=n).collect() for m in r.passages}
        for n in (5_000, 3)
    )
    assert len(whole) >= 12 and parts == pytest.approx(whole)


def test_edited_passages_of_repeated_items_are_found():
    for seed in range(20):
        text = prose(54, seed)
        index = BenchmarkIndex([(i, text) for i in range(10)])
        edited = word_hashes(f"{text.rsplit(' ', 1)[0]} other")
        assert [m[0] for m in index.matches(edited)] == list(range(10))


def test_lookups_find_all_fingerprints_within_the_radius():
    index = BenchmarkIndex([(i, prose(30, i // 3) + f" {i}") for i in range(120)])
    for fingerprint in index.prints:
        near = np.flatnonzero(np.bitwise_count(index.prints ^ fingerprint).sum(1) <= index.radius)
        assert index.within_radius(fingerprint).tolist() == near.tolist()


def test_pipeline_stages_keep_clean_documents(spark, scratch):
    rude = "grumbolt snarkfiend"  # made up
    rows = [(i, prose(60, i) + (f" {rude}" if i % 5 == 0 else ""), "en", f"s{i % 3}", 1) for i in range(400)]
    rows += [(1000, prose(60, 1), "en", "s0", 1), (1001, f"{prose(30, 7000)} {prose(30, 8000)}", "en", "s1", 1), (2, prose(60, 2), "en", "s2", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(30, 8000))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, scratch)
    assert clean.columns == docs.columns
    kept = {r.doc_id for r in clean.collect()}
    assert len({i for i in range(400) if i % 5} - kept) <= 4 and len({i for i in range(0, 400, 5)} & kept) <= 4
    single = stages["near duplicates"](spark, docs, scratch)
    assert sorted(r.doc_id for r in single.collect()) == [*range(400), 1001]
    safe = stages["benchmark decontamination"](spark, docs, scratch)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in safe.collect()} == {1001}
    assert stages["source mix"](spark, docs, scratch).columns == docs.columns
    final = corpus_pipeline.run(spark, scratch)
    assert final.columns == [*docs.columns, "shard", "slot"]
    assert not {1000, 1001} & {r.doc_id for r in final.collect()}


def test_queries_return_a_row_for_each_document(spark, small_tables):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet").count()
    for query in (queries.toxic_documents, queries.document_secrets, queries.document_fingerprints, queries.mixed_sources, queries.document_shards):
        assert query(spark, small_tables).count() == documents


def test_columns_of_the_caller_pass_through_mix_and_shards(spark):
    names = ["row", "_hash", "_run", "_runs", "_place", "_source", "_from", "_to", "_before", "_at", "_offset", "_chosen_for",
             "_key", "_size", "_range", "_end", "_start", "_total", "_group", "_before", "number", "content"]
    names = list(dict.fromkeys(names))
    docs = spark.createDataFrame([(i, f"s{i % 2}", i % 7, i) for i in range(60)], "doc_id long, source string, size int, text_crc32 long")
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for found in (mix_sources(docs), shard_by_size(docs, 3)):
        assert found.columns[: len(docs.columns)] == docs.columns
        assert sorted(found.select(*docs.columns).collect()) == sorted(docs.collect())
