"""Removal of passages that a corpus holds more than once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import each_word_hashes, slices, window_hashes
from cardlake.plans.materialize import materialize

# Of the second half of a window's hash.
SECOND_BASE = 0xD6E8FEB86659FD93
NOTHING = hashlib.sha256(b"").hexdigest()


def _raw(column: pa.Array) -> list[bytes]:
    return [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in column]


def anchors(words: np.ndarray, length: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the windows of ``length`` words the anchors, and the first and last window that each anchor stands for.

    The anchor of a window is the run of ``anchor_words`` words in it with the
    smallest hash, so equal windows have equal anchors wherever they are.
    Neighbouring windows mostly share theirs.
    """
    runs = window_hashes(words, anchor_words)
    within = length - anchor_words + 1
    if len(runs) < within:
        return np.array([], np.int64), np.array([], np.int32), np.array([], np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(runs, within)
    place = windows.argmin(1) + np.arange(len(windows))
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], len(windows)) - 1
    return runs[place[first]].view(np.int64), first.astype(np.int32), last.astype(np.int32)


def remove_repeated_passages(docs: DataFrame, length: int = 35, anchor_words: int = 12) -> DataFrame:
    """What stays of each row of ``docs`` (``doc_id``, ``text``) without passages that also start elsewhere.

    A window is ``length`` consecutive words.  Every word that lies in a window
    whose words also start at another place, in the same or another document,
    is removed.  All places of a repeated passage are judged alike, on the input.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (the kept
    words joined by single spaces) and ``kept_text``, which is NULL where no
    word is removed and the text can stay as it is.

    1. A text that several rows have is repeated as a whole; one of the rows
       stands for it from here on.
    2. Each text sends its anchors (see ``anchors``), a tenth of its words.
       Windows can only repeat if their anchors do.
    3. Texts with repeated anchors send the 128-bit hashes of the windows there,
       and get back those that were sent more than once.

    Counts are partial aggregates.  They are written before they are joined back, since
    adaptive execution splits a frequent key only of a join without an aggregate on it; so
    a passage in every third document stays spread over tasks.  A NULL text is
    empty.  Rows with equal ``doc_id`` are told apart by their texts.
    """
    content = F.coalesce("text", F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(content).alias("key"),
        F.octet_length(content).alias("bytes"), content.alias("text"),
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw = _raw(batch.column("text"))
            split = [t.split() for t in raw]
            found = [anchors(words, length, anchor_words) for words in each_word_hashes(raw)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "key", "bytes")),
                    pa.array([len(words) for words in split], pa.int64()),
                    pa.array([hashlib.sha256(b" ".join(words)).hexdigest() for words in split]),
                    *(pa.array([f[k] for f in found], pa.list_(kind)) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))),
                ],
                names=["doc_id", "key", "bytes", "n_words", "sha256", "anchors", "firsts", "lasts"],
            )

    described = materialize(texts.mapInArrow(
        describe,
        "doc_id long, key long, bytes int, n_words long, sha256 string, anchors array<long>, firsts array<int>, lasts array<int>",
    ), "anchors")
    copies = materialize(
        described.groupBy("key", "bytes").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id")), "text-copies"
    )
    counted = described.join(copies, ["key", "bytes"])
    standing = counted.where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        "doc_id", "key", "bytes", F.inline(F.arrays_zip("anchors", "firsts", "lasts"))
    )
    common = materialize(
        standing.groupBy("anchors").count().where("count > 1").select(F.col("anchors").alias("common")), "common-anchors"
    )
    suspects = (
        standing.join(common, F.col("anchors") == F.col("common"), "left_semi")
        .groupBy("doc_id", "key", "bytes").agg(F.collect_list(F.struct("firsts", "lasts")).alias("ranges"))
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("of")) & (F.col("bytes") == F.col("size"))
    candidates = materialize(
        texts.join(suspects.select(F.col("doc_id").alias("id"), F.col("key").alias("of"), F.col("bytes").alias("size"), "ranges"), same_row)
        .select("key", "bytes", "text", F.col("ranges.firsts").alias("firsts"), F.col("ranges.lasts").alias("lasts")),
        "passage-candidates",
    )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = zip(each_word_hashes(_raw(batch.column("text"))), batch.column("firsts"), batch.column("lasts"), strict=True)
            hashes, seconds, starts = [], [], []
            for words, firsts, lasts in rows:
                edges = np.zeros(len(words) + 1, int)
                np.add.at(edges, firsts.values.to_numpy(), 1)
                np.add.at(edges, lasts.values.to_numpy() + 1, -1)
                start = np.flatnonzero(np.cumsum(edges) > 0)
                hashes.append(window_hashes(words, length)[start])
                seconds.append(window_hashes(words, length, SECOND_BASE)[start])
                starts.append(start)
            owner = pa.array(np.repeat(np.arange(len(starts)), [len(s) for s in starts]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(owner), batch.column("bytes").take(owner),
                    pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(seconds).view(np.int64)),
                    pa.array(np.concatenate(starts).astype(np.int32)),
                ],
                names=["key", "bytes", "window", "second", "start"],
            )

    sent = candidates.select("key", "bytes", "text", "firsts", "lasts").mapInArrow(
        windows, "key long, bytes int, window long, second long, start int"
    )
    repeated = materialize(sent.groupBy("window", "second").count().where("count > 1").drop("count"), "repeated-windows")
    starts = (
        sent.join(repeated, ["window", "second"], "left_semi")
        .groupBy("key", "bytes").agg(F.collect_list("start").alias("starts"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, kept = [], []
            for text, start in zip(_raw(batch.column("text")), batch.column("starts"), strict=True):
                words = text.split()
                edges = np.zeros(len(words) + 1, int)
                np.add.at(edges, start.values.to_numpy(), 1)
                np.add.at(edges, start.values.to_numpy() + length, -1)
                stays = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                removed.append(len(words) - len(stays))
                kept.append(b" ".join([words[i] for i in stays]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"), batch.column("bytes"), pa.array(removed, pa.int64()),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                    pa.array([k.decode("utf-8", "surrogatepass") for k in kept]),
                ],
                names=["key", "bytes", "removed", "kept", "kept_text"],
            )

    cut = candidates.select("key", "bytes", "text").join(starts, ["key", "bytes"]).select("key", "bytes", "text", "starts")
    cut = cut.mapInArrow(remove, "key long, bytes int, removed long, kept string, kept_text string").dropDuplicates(["key", "bytes"])
    whole = (F.col("copies") > 1) & (F.col("n_words") >= length)
    return counted.drop("anchors", "firsts", "lasts").join(cut, ["key", "bytes"], "left").select(
        "doc_id", "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.lit(NOTHING)).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256"),
        F.when(whole, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
    )
