"""Groups of documents with nearly the same word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components
from cardlake.llm.sketches import may_reach, sketch
from cardlake.llm.text import each_word_hashes, mix, slices, window_hashes
from cardlake.plans.materialize import materialize

BANDS, ROWS_PER_BAND = 32, 4
REGISTERS = BANDS * ROWS_PER_BAND
PAIRS_AT_ONCE = 100_000


def shingle_sets(texts, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words of each text, A-Z in lower case.

    A text with fewer words has one shingle of all its words, an empty one none.
    """
    lowered = ((t or "").encode("utf-8", "surrogatepass").lower() for t in texts)
    for found in each_word_hashes(lowered):
        yield np.unique(window_hashes(found, max(1, min(words, len(found)))))


def set_key(shingles: np.ndarray) -> bytes | None:
    """128 bits that identify a set; None for the empty one."""
    if not len(shingles):
        return None
    return np.array([np.bitwise_xor.reduce(mix(shingles)), shingles.sum(dtype=np.uint64)]).tobytes()


def _describe(docs: DataFrame, words: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets((t.as_py() for t in batch.column("text")), words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_hash"),
                    pa.array([set_key(s) for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([sketch(s, REGISTERS).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                names=["doc_id", "text_hash", "set_key", "n_shingles", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        describe, "doc_id long, text_hash long, set_key binary, n_shingles long, sketch binary"
    )


def _leaders(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``count`` nodes the smallest node that the edges connect each of them to."""
    leader = np.arange(count)
    while True:
        least = np.minimum(leader[left], leader[right])
        moved = leader.copy()
        np.minimum.at(moved, left, least)
        np.minimum.at(moved, right, least)
        np.minimum.at(moved, leader[left], least)
        np.minimum.at(moved, leader[right], least)
        moved = moved[moved]
        if (moved == leader).all():
            return leader
        leader = moved


def _link_within(
    members: DataFrame, group: str, columns: list[str], link: Callable[[pa.Table, np.ndarray], np.ndarray], most: int
) -> DataFrame:
    """Edges (``a``, ``b``) between the ``set_key`` of linked members of each group.

    ``link`` gets rows of whole groups, sorted by group, with the offsets at
    which groups start, and returns for each row the row that leads it.  A group
    of more than ``most`` members is cut into blocks, and every pair of blocks
    is linked by a task of its own, so no task holds more than two blocks and
    no link is missed.  Each row gives one edge at most, whatever is linked.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / most).alias("blocks"), F.count(F.lit(1)).alias("size"))
    sizes = sizes.where("size > 1").withColumnRenamed(group, "of")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    dealt = (
        members.join(sizes, F.col(group) == F.col("of"))
        .withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select(F.xxhash64(group, F.least("own", "with"), F.greatest("own", "with")).alias("part"), "set_key", *columns)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table) -> pa.RecordBatch:
            parts = table.column("part").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]]))
            leader = link(table, starts)
            led = np.flatnonzero(leader != np.arange(len(leader)))
            keys = table.column("set_key").combine_chunks()
            return pa.RecordBatch.from_arrays([keys.take(pa.array(led)), keys.take(pa.array(leader[led]))], names=["a", "b"])

        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            parts = held.column("part").to_numpy()
            last = int(np.flatnonzero(parts != parts[-1])[-1]) + 1 if parts[0] != parts[-1] else 0
            if last:  # the last group may go on in the next batch
                yield linked(held.slice(0, last))
                held = held.slice(last)
        if held is not None:
            yield linked(held)

    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(run, "a binary, b binary")


def _pairs(starts: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same group, about ``PAIRS_AT_ONCE`` at a time."""
    left, right, held = [], [], 0
    for start, end in zip(starts, np.append(starts[1:], count), strict=True):
        for row in range(start, end - 1):
            left.append(np.full(end - row - 1, row))
            right.append(np.arange(row + 1, end))
            held += end - row - 1
            if held >= PAIRS_AT_ONCE:
                yield np.concatenate(left), np.concatenate(right)
                left, right, held = [], [], 0
    if held:
        yield np.concatenate(left), np.concatenate(right)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, most: int = 2_000) -> DataFrame:
    """The near-duplicate group of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_hash`` (xxHash of the text, which tells rows with
    one ``doc_id`` apart), ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets share at least ``percent``
    of their union.  ``component_id`` is the smallest ``doc_id`` reachable over
    links, and ``kept`` marks the document with that id.

    1. Equal sets are one set from here on, however many documents have it.
    2. SetSketch registers are cut into bands; sets that agree in a band meet.
       A pair with a similarity of 0.8 misses all bands once in 20 million.
    3. Where sets meet, the similarity is estimated from all registers by
       likelihood.  Pairs that may reach the threshold form clusters.
    4. Within each cluster the full sets are compared exactly.

    Groups of any size are cut into blocks of ``most`` members.  Texts without
    words have no shingles and link to nothing; a NULL text is empty.  Rows with
    equal texts are linked, also under one ``doc_id``; a NULL ``doc_id`` never
    names a component that has other ids.
    """
    described = materialize(_describe(docs, words), "shingles")
    sets = described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketch").alias("sketch")
    )
    width = 2 * ROWS_PER_BAND
    bands = sets.select("set_key", F.posexplode(F.array(*[
        F.xxhash64(F.lit(band), F.substring("sketch", band * width + 1, width)) for band in range(BANDS)
    ])).alias("band", "bucket"))
    shared = bands.groupBy("bucket").count().where("count > 1").select(F.col("bucket").alias("shared"))
    meeting = (
        bands.join(shared, F.col("bucket") == F.col("shared"), "left_semi")
        .join(sets.select(F.col("set_key").alias("key"), "n_shingles", "sketch"), F.col("set_key") == F.col("key"))
        .select("bucket", "band", "set_key", "n_shingles", "sketch")
    )

    def link_by_sketch(table: pa.Table, starts: np.ndarray) -> np.ndarray:
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sizes, band = table.column("n_shingles").to_numpy(), table.column("band").to_numpy()
        left, right = [np.array([], int)], [np.array([], int)]
        for i, j in _pairs(starts, len(sketches)):
            # A pair that meets in several bands is judged in the first.
            agree = (sketches[i] == sketches[j]).reshape(-1, BANDS, ROWS_PER_BAND).all(2)
            first = agree.argmax(1) == band[i]
            i, j = i[first], j[first]
            near = may_reach(sketches[i], sketches[j], sizes[i], sizes[j], percent / 100)
            left.append(i[near])
            right.append(j[near])
        return _leaders(len(sketches), np.concatenate(left), np.concatenate(right))

    clusters = connected_components(_link_within(meeting, "bucket", ["band", "n_shingles", "sketch"], link_by_sketch, most))
    chosen = clusters.join(sets.select(F.col("set_key").alias("key"), "first_id"), F.col("node") == F.col("key"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    clustered = texts.join(chosen, F.col("id").eqNullSafe(F.col("first_id"))).select(
        "component", F.col("node").alias("set_key"), "text"
    )

    def link_exactly(table: pa.Table, starts: np.ndarray) -> np.ndarray:
        keys = table.column("set_key").to_pylist()
        found = list(shingle_sets(table.column("text").to_pylist(), words))
        # Under a repeated doc_id a row may hold another text than the one that was clustered.
        found = [s if set_key(s) == k else s[:0] for s, k in zip(found, keys, strict=True)]
        leader = np.arange(len(found))
        for start, end in zip(starts, np.append(starts[1:], len(found)), strict=True):
            leader[start:end] = start + exact_leaders(found[start:end], percent)
        return leader

    links = connected_components(_link_within(clustered, "component", ["text"], link_exactly, most))
    grouped = sets.select("set_key", "first_id").join(links, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "first_id", F.coalesce("component", "set_key").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id")).withColumnRenamed("component", "of")
    named = grouped.join(smallest, F.col("component") == F.col("of")).select(F.col("set_key").alias("key"), "component_id")
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return described.join(named, F.col("set_key") == F.col("key"), "left").select(
        "doc_id", "text_hash", "n_shingles", component_id.alias("component_id"), component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def exact_leaders(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is connected to by exact similarity.

    Walks the sets breadth-first; an inverted index gives the overlap of one set with all others at once.
    """
    sizes = np.array([len(s) for s in sets])
    leader = np.arange(len(sets))
    if not sizes.sum():
        return leader
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(item, kind="stable")]
    held_by = np.bincount(item)
    first = np.cumsum(held_by) - held_by
    items = np.split(item, np.cumsum(sizes)[:-1])
    open_ = np.ones(len(sets), bool)
    for root in range(len(sets)):
        waiting = [root] if open_[root] else []
        open_[root] = False
        while waiting:
            one = waiting.pop()
            mine, counts = items[one], held_by[items[one]]
            places = np.repeat(first[mine] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(holders[places], minlength=len(sets))
            union = sizes[one] + sizes - shared
            near = np.flatnonzero(open_ & (shared > 0) & (100 * shared >= percent * union))
            open_[near] = False
            leader[near] = root
            waiting += near.tolist()
    return leader
