"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

The words of many texts are compressed to a grammar by recompression: rounds of
naming blocks (one symbol several times in a row) and pairs (two symbols side by
side), until each text is one symbol.  Equal stretches get equal names wherever
they are, but for a few symbols at their edges.  So the number of words that two
places have in common is read off in steps that grow with the logarithm of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import portions, split_words

# Bytes of text that a task compresses together; a longer text is alone.
BYTES_AT_ONCE = 4_000_000
# Pairs of places that are compared at a time.
PAIRS_AT_ONCE = 500_000


class Grammar:
    """A run-length grammar over sequences of words that lie one after another in ``words``.

    ``opens`` marks the first word of each sequence.  Nodes are numbered level by
    level, the words first; a level holds the sequences in shorter and shorter form.
    """

    def __init__(self, words: np.ndarray, opens: np.ndarray):
        symbol, sizes = words.astype(np.int64), np.ones(len(words), np.int64)
        names = int(symbol.max(initial=0)) + 1
        levels, offset, turn = [], 0, 0
        firsts = lasts = np.full(len(words), -1)
        while True:
            blocks = turn % 2 == 0
            heads = self._block_heads(symbol, opens) if blocks else self._pair_heads(symbol, opens, turn)
            turn += 1
            if heads.all() and not opens.all():
                continue
            parent = np.cumsum(heads) - 1 + offset + len(symbol)
            levels.append((symbol, sizes, firsts, lasts, np.full(len(symbol), -1) if opens.all() else parent, np.full(len(symbol), blocks)))
            if opens.all():
                break
            first = np.flatnonzero(heads)
            last = np.append(first[1:], len(symbol)) - 1
            merged = last > first
            # A block is named by its symbol and length, a pair by its two symbols.
            second = last - first if blocks else symbol[last]
            key = symbol[first[merged]] * (int(second.max()) + 1) + second[merged]
            kinds, name = np.unique(key, return_inverse=True)
            sizes = np.add.reduceat(sizes, first)
            symbol, opens = symbol[first], opens[first]
            symbol[merged] = names + name
            names += len(kinds)
            firsts, lasts = first + offset, last + offset
            offset += len(heads)
        columns = [np.concatenate(column) for column in zip(*levels, strict=True)]
        self.symbol, self.size, self.first, self.last, self.parent, self.in_block = columns

    @staticmethod
    def _block_heads(symbol: np.ndarray, opens: np.ndarray) -> np.ndarray:
        heads = opens.copy()
        heads[1:] |= symbol[1:] != symbol[:-1]
        return heads

    @staticmethod
    def _pair_heads(symbol: np.ndarray, opens: np.ndarray, turn: int) -> np.ndarray:
        """Marks all but second members of pairs; a pair is a left symbol before a right one, and each round deals anew."""
        mixed = symbol.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn * 0x632BE59BD9B4E019 % (1 << 64))
        left = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63)).astype(bool)
        heads = np.ones(len(symbol), bool)
        heads[1:] = ~(left[:-1] & ~left[1:] & ~opens[1:])
        return heads

    def common(self, here: np.ndarray, there: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
        """How many words from ``here`` on equal those from ``there`` on, ``most`` at most; backwards if ``step`` is -1.

        ``most`` ends where the sequence does.  Each comparison climbs while both
        places begin a node of the next level, and goes down where symbols differ.
        """
        near, far = (self.first, self.last) if step > 0 else (self.last, self.first)
        found = np.zeros(len(here), np.int64)
        who = np.flatnonzero(most > 0)
        u, v, rising = here[who], there[who], np.ones(len(who), bool)
        while len(who):
            same = self.symbol[u] == self.symbol[v]
            ahead = np.minimum(np.abs(far[self.parent[u]] - u), np.abs(far[self.parent[v]] - v)) + 1
            count = np.where(same, np.where(self.in_block[u], ahead, 1), 0)
            found[who] += count * self.size[u]
            ended = (found[who] >= most[who]) | (~same & (near[u] < 0))
            u, v = np.where(same, u + step * count, near[u]), np.where(same, v + step * count, near[v])
            going = ~ended
            who, u, v, rising = who[going], u[going], v[going], rising[going] & same[going]
            over, under = self.parent[u], self.parent[v]
            climb = rising & (over >= 0) & (under >= 0) & (near[over] == u) & (near[under] == v)
            u, v = np.where(climb, over, u), np.where(climb, under, v)
        return found


def find_runs(words: np.ndarray, lengths: np.ndarray, least: int) -> np.ndarray:
    """The runs in sequences of words that lie one after another: rows of first word, end and period, sorted.

    A run of period p is a longest stretch in which words p apart are equal, at
    least ``least`` and 2p words long, with p its smallest period.  Such a stretch
    has p matches in a row, ``least - p`` if that is more.  So a grid with this
    step meets each run, and the matches found on it are extended both ways.
    """
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)
    starts = ends - lengths
    # Longest first, so that the sequences long enough for a period come before all others.
    sorted_ends = np.cumsum(lengths[order])
    place = np.repeat(starts[order] - (sorted_ends - lengths[order]), lengths[order]) + np.arange(len(words))
    words, sequence = words[place], np.repeat(np.arange(len(order)), lengths[order])
    sorted_starts = sorted_ends - lengths[order]
    opens = np.zeros(len(words), bool)
    opens[sorted_starts[lengths[order] > 0]] = True
    found, waiting, held = [np.empty((0, 3), np.int64)], [], 0
    grammar = None

    def extend() -> np.ndarray:
        here = np.concatenate([at for at, _ in waiting])
        period = np.concatenate([np.full(len(at), p) for at, p in waiting])
        there, of = here + period, sequence[here]
        end = there + grammar.common(here, there, sorted_ends[of] - there)
        start = here - grammar.common(here - 1, there - 1, here - sorted_starts[of], -1)
        runs = np.stack([start, end, period], 1)[end - start >= np.maximum(least, 2 * period)]
        return _smallest_periods(runs)

    longest = int(lengths.max(initial=0))
    enough = np.searchsorted(-lengths[order], -np.arange(longest + 2), side="right")
    for period in range(1, longest // 2 + 1):
        sequences = enough[max(least, 2 * period)] if max(least, 2 * period) <= longest else 0
        if not sequences:
            break
        upto, grid = sorted_ends[sequences - 1], max(period, least - period)
        at = np.flatnonzero(words[: upto - period : grid] == words[period:upto:grid]) * grid
        at = at[sequence[at] == sequence[at + period]]
        if len(at):
            waiting.append((at, period))
            held += len(at)
        if held >= PAIRS_AT_ONCE:
            grammar = grammar or Grammar(words, opens)
            found.append(extend())
            waiting, held = [], 0
    if held:
        grammar = grammar or Grammar(words, opens)
        found.append(extend())
    runs = _smallest_periods(np.concatenate(found))
    back = place[runs[:, 0]] - runs[:, 0]
    runs[:, :2] += back[:, None]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each stretch; its other periods are multiples of the smallest."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of each row of ``docs`` (``doc_id``, ``text``), and its text without their repeats.

    Returns ``doc_id``, ``runs`` and ``collapsed``.  A run is a stretch of at least
    ``least`` words that goes through the same words twice or more, up to part of a
    further time, and that no neighbouring word continues.  ``runs`` lists them by
    ``start`` (number of the first word, from 0), then ``period`` (words until the
    repeat), with their ``length`` in words.  ``collapsed`` keeps the words outside
    of runs and the first period of each run, unless another run drops them, joined by a space.

    Words are separated by ASCII white space and compared exactly, over whole
    texts.  Rows are independent: there is no shuffle, and repeated ids do no harm.
    A NULL text is empty; it has no runs and an empty ``collapsed``.  A task holds
    about 150 bytes for each word of its longest text.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, BYTES_AT_ONCE):
            words, text_of = split_words(batch.column("text"))
            bounds = np.searchsorted(text_of, np.arange(batch.num_rows + 1))
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), np.diff(bounds), least)
            start, end, period = runs.T
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, end, -1)
            kept = np.cumsum(depth)[:-1] == 0
            kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
            kept_words = pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(kept)))
            spans = pa.StructArray.from_arrays(
                [pa.array(start - bounds[text_of[start]]), pa.array(end - start), pa.array(period)], ["start", "length", "period"]
            )
            run_bounds = np.searchsorted(start, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(run_bounds, pa.int32()), spans), pc.binary_join(kept_words, " ")],
                names=["doc_id", "runs", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
