"""The documents that match search items best, ranked by weighted terms.

The ranking is a BM25 in whole numbers, so that it is the same on every machine.
Items and documents are vectors over the terms of the items, and both are put in
trees whose nodes hold the largest value of each coordinate.  The product of two
nodes bounds the score of every pair under them, so a whole batch of documents
is passed over where it cannot reach the weakest ranked score of any item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.text import slices
from cardlake.plans.materialize import materialize
from cardlake.workspace import fresh_folder

# Terms are separated by ASCII characters that are neither letters nor digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Numbers in the matrices that a task holds at a time: items by terms, and documents by terms.
MATRIX_CELLS = 4_000_000
FANOUT = 8
UNNAMED = np.iinfo(np.int64).max


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, A-Z in lower case, and for each the number of its text."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    text_of = np.repeat(np.arange(len(pieces)), pc.list_value_length(pieces).to_numpy())
    values = pieces.flatten()
    filled = pc.greater(pc.binary_length(values), 0)
    return values.filter(filled), text_of[filled.to_numpy(zero_copy_only=False)]


def item_blocks(items: DataFrame) -> Iterator[tuple[list[int | None], np.ndarray, list[str]]]:
    """The items in blocks: their ids, the counts of their terms (items by terms) and the terms.

    The driver reads one partition of the items at a time and keeps one block,
    whose matrix has at most ``MATRIX_CELLS`` numbers unless it is a single item.
    """
    ids, counts, terms = [], [], {}
    for item_id, text in items.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        found, of = np.unique(split_terms(pa.array([text], pa.string()))[0].to_pylist(), return_counts=True)
        new = sum(term not in terms for term in found.tolist())
        if ids and (len(ids) + 1) * (len(terms) + new) > MATRIX_CELLS:
            yield ids, _matrix(counts, terms), list(terms)
            ids, counts, terms = [], [], {}
        ids.append(item_id)
        counts.append(([terms.setdefault(term, len(terms)) for term in found.tolist()], of))
    yield ids, _matrix(counts, terms), list(terms)


def _matrix(counts: list, terms: dict) -> np.ndarray:
    matrix = np.zeros((len(counts), len(terms)), np.int64)
    for row, (columns, of) in enumerate(counts):
        matrix[row, columns] = of
    return matrix


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """For each document with terms: ``doc_id``, ``n_terms`` and how often each of ``terms`` occurs in it."""
    wanted = pa.array(terms, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, text_of = split_terms(batch.column("text"))
            n_terms = np.bincount(text_of, minlength=batch.num_rows)
            place = pc.index_in(values, wanted)
            known = place.is_valid().to_numpy(zero_copy_only=False)
            held, often = np.unique(text_of[known] * len(terms) + place.drop_null().to_numpy(), return_counts=True)
            ends = np.searchsorted(held, np.arange(batch.num_rows + 1) * len(terms))
            offsets = pa.array(ends, pa.int32())
            columns = [
                batch.column("doc_id"), pa.array(n_terms, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(held % max(1, len(terms)), pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(often, pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"]).filter(pa.array(n_terms > 0))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<int>"
    )


def similar_first(rows: np.ndarray, leaf: int = FANOUT) -> np.ndarray:
    """An order that puts similar rows together: halves along the coordinate that varies most, again and again."""
    order, open_ = np.arange(len(rows)), [(0, len(rows))]
    while open_:
        start, end = open_.pop()
        if end - start > leaf:
            part = rows[order[start:end]]
            order[start:end] = order[start:end][np.argsort(part[:, part.var(0).argmax()], kind="stable")]
            middle = start + max(1, (end - start) // (2 * leaf)) * leaf
            open_ += [(start, middle), (middle, end)]
    return order


class MaximaTree:
    """Rows in groups of ``FANOUT``, these in groups again, up to one root; each node holds coordinate maxima."""

    def __init__(self, rows: np.ndarray):
        self.order = similar_first(rows)
        self.levels = [rows[self.order]]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.over(self.levels[-1], np.maximum))

    @staticmethod
    def over(level: np.ndarray, pick: np.ufunc) -> np.ndarray:
        return pick.reduceat(level, np.arange(0, len(level), FANOUT))

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return below[below < len(self.levels[level - 1])]


class BestDocuments:
    """The best documents of each item so far, and the search for better ones in further documents."""

    def __init__(self, items: np.ndarray, top: int):
        self.items = MaximaTree(items)
        self.scores = np.zeros((len(items), top), np.int64)
        self.ids = np.full((len(items), top), UNNAMED)
        self._weakest()

    def _weakest(self) -> None:
        """For each node of the item tree the least score that still changes a ranking under it."""
        self.weakest = [np.maximum(self.scores[:, -1], 1)]
        for _ in self.items.levels[1:]:
            self.weakest.append(MaximaTree.over(self.weakest[-1], np.minimum))

    def reachable(self, maxima: np.ndarray) -> np.ndarray:
        """Items whose ranking documents with these coordinate maxima may change."""
        used = np.flatnonzero(maxima)
        nodes = np.arange(len(self.items.levels[-1]))
        for level in range(len(self.items.levels) - 1, -1, -1):
            bounds = self.items.levels[level][nodes][:, used] @ maxima[used]
            nodes = nodes[bounds >= self.weakest[level][nodes]]
            if level:
                nodes = self.items.children(level, nodes)
        return nodes

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Ranks documents, given as rows of term values, among the best so far."""
        tree = MaximaTree(rows)
        ids = ids[tree.order]
        open_ = [(len(tree.levels) - 1, 0)]
        while open_:
            level, node = open_.pop()
            items = self.reachable(tree.levels[level][node])
            if not len(items):
                continue
            if level > 1:
                open_ += [(level - 1, child) for child in tree.children(level, np.array([node]))]
                continue
            leaf = tree.children(1, np.array([node])) if level else np.array([node])
            found = (self.items.levels[0][items] @ tree.levels[0][leaf].T).astype(np.int64)
            scores = np.hstack([self.scores[items], found])
            names = np.hstack([self.ids[items], np.broadcast_to(ids[leaf], found.shape)])
            best = np.lexsort((names, -scores))[:, : self.scores.shape[1]]
            self.scores[items] = np.take_along_axis(scores, best, 1)
            self.ids[items] = np.take_along_axis(names, best, 1)
            self._weakest()

    def ranked(self) -> pa.RecordBatch:
        item, place = np.nonzero(self.scores)
        ids = self.ids[item, place]
        return pa.RecordBatch.from_arrays(
            [pa.array(self.items.order[item], pa.int64()), pa.array(ids, pa.int64(), mask=ids == UNNAMED),
             pa.array(self.scores[item, place], pa.int64())],
            names=["item", "doc_id", "score"],
        )


def _search_block(docs: DataFrame, ids: list[int | None], items: np.ndarray, terms: list[str], top: int) -> DataFrame:
    counted = materialize(count_terms(docs, terms), "terms")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = np.zeros(len(terms), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held_by[term] = held
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in held_by.tolist()], np.int64)
    # Doubles add whole numbers below 2^53 without error, and multiply matrices faster.
    exact = int((items @ weights).max(initial=0)) * 1_000_000 < 1 << 53
    number = np.float64 if exact else np.int64
    at_once = max(FANOUT, MATRIX_CELLS // max(1, len(terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(items.astype(number), top)
        for batch in slices(batches, at_once):
            columns, often = batch.column("terms"), batch.column("counts").flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(columns).to_numpy())
            column = columns.flatten().to_numpy()
            length = 25 + 75 * batch.column("n_terms").to_numpy() * n_docs // n_terms
            values = np.zeros((batch.num_rows, len(terms)), number)
            values[row, column] = weights[column] * (1_000_000_000 * often.astype(np.int64) // (1000 * often + 8 * length[row]))
            best.add(pc.fill_null(batch.column("doc_id"), UNNAMED).to_numpy(), values)
        yield best.ranked()

    if not terms:
        return counted.selectExpr("0L AS item_id", "0 AS rank", "doc_id", "0L AS score").limit(0)
    names = counted.sparkSession.createDataFrame(list(enumerate(ids)), "of long, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        counted.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(F.broadcast(names), F.col("item") == F.col("of")).select("item_id", "rank", "doc_id", "score")
    )


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    go by ascending ``doc_id``.  Every document is compared, over its whole text;
    only scores above 0 are ranked, so an item may have fewer rows or none.

    With N documents that have terms, L terms in them, and n terms in one of them,
    a term held by df documents weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``.
    A document where it occurs tf times scores ``w * (10^9 tf div (1000 tf + 8m))``
    for each occurrence in the item, with ``m = 25 + 75nN div L``.

    One pass over the texts leaves a narrow table of term counts.  Each task
    ranks its documents for all items and sends on ``top`` rows for each item.
    Items come in blocks of bounded size; a block is written before the next is read.

    A NULL text is empty and ranks nowhere.  Rows that repeat an id are ranked on
    their own, documents and items alike; a NULL ``doc_id`` comes last among equal scores.
    """
    path = fresh_folder(docs.sparkSession, "ranked")
    for ids, counts, terms in item_blocks(items):
        _search_block(docs, ids, counts, terms, top).write.mode("append").parquet(path)
    return docs.sparkSession.read.parquet(path)
