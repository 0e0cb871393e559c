"""Passages of benchmark items in documents."""

from __future__ import annotations

from collections import ChainMap, Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import each_word_hashes, mix, window_hashes, without

BITS, BLOCKS = 256, 16
BLOCK_BITS = BITS // BLOCKS
# The vote for each value of a byte.
VOTES = np.array([NormalDist().inv_cdf((value + 0.5) / 256) for value in range(256)], np.float32)


def simhash(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """256-bit SimHash as 16 numbers of 16 bits.

    Votes are normally distributed: with votes of one size, a single heavy
    shingle would turn more bits than the angle between two texts tells.
    """
    votes = VOTES[mix(shingles[:, None] + np.arange(1, BITS // 8 + 1, dtype=np.uint64)).view(np.uint8)]
    return np.packbits(weights.astype(np.float32) @ votes > 0).view(np.uint16)


def fingerprint(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SimHash of a bag of shingles, each of which votes with the root of its total weight.

    With roots, bags of a weighted Jaccard similarity s have a cosine of at least
    2s / (1 + s), whatever the weights, so one radius fits all benchmarks.
    """
    distinct, first, copies = np.unique(shingles, return_index=True, return_counts=True)
    return simhash(distinct, np.sqrt(weights[first] * copies))


def item_words(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    return each_word_hashes((t or "").encode("utf-8", "surrogatepass").lower() for t in texts)


def similarity(one: Counter, other: Counter, weight: Mapping[int, float]) -> float:
    """Weighted Jaccard similarity of two bags of shingles; shingles without a weight count 1."""
    shared = sum(weight.get(s, 1.0) * n for s, n in (one & other).items())
    return shared / sum(weight.get(s, 1.0) * n for s, n in (one | other).items())


class BenchmarkIndex:
    """SimHash fingerprints of benchmark items, found by blocks of their bits.

    A shingle that several items share weighs less, so that a common phrase
    does not make a match.  Two fingerprints within ``radius`` bits differ by at
    most ``radius / 16`` bits in one of the 16 blocks.  A lookup tries all such
    values of every block, so it finds all items within the radius.

    If ``items`` are a part of a benchmark, ``shared`` has the sorted shingles
    that several items of the whole benchmark hold, and by how many.
    """

    def __init__(
        self, items: list[tuple[int, str]], words: int = 5, threshold: float = 0.8, radius: int = 63,
        shared: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self.words, self.threshold, self.radius = words, threshold, radius
        hashed = zip((i for i, _ in items), item_words(t for _, t in items))
        kept = [(i, w) for i, w in hashed if len(w)]
        self.ids = [i for i, _ in kept]
        self.lengths = np.array([len(w) for _, w in kept], int)
        bags = [window_hashes(w, min(words, len(w))) for _, w in kept]
        holders = Counter(int(s) for bag in bags for s in set(bag.tolist()))
        self.shared = shared
        if shared is not None:
            holders = dict(zip(holders, self._holders(np.array(list(holders), np.uint64)).tolist(), strict=True))
        self.weight = {s: 1 / n for s, n in holders.items()}
        self.shingles = np.array(sorted(self.weight), np.uint64)
        self.weights = np.array([self.weight[int(s)] for s in self.shingles])
        self.bags = [Counter(bag.tolist()) for bag in bags]
        self.prints = np.array([fingerprint(b, self._weigh(b)[1]) for b in bags], np.uint16).reshape(-1, BLOCKS)
        # The least weight that a matching window of each length shares with an item.
        totals = np.array([self._weigh(b)[1].sum() for b in bags])
        self.least = {int(n): threshold * totals[self.lengths == n].min() for n in np.unique(self.lengths)}
        self.of_length = {
            n: np.isin(self.shingles, np.concatenate([b for b, k in zip(bags, self.lengths, strict=True) if k == n]))
            for n in self.least
        }
        # The items in the order of each block of their fingerprints, and all ways in which a block may differ.
        self.order = self.prints.argsort(0)
        self.blocks = np.take_along_axis(self.prints, self.order, 0)
        flips = (c for k in range(radius // BLOCKS + 1) for c in combinations(range(BLOCK_BITS), k))
        self.flips = np.array([sum(1 << bit for bit in c) for c in flips], np.uint16)

    def _holders(self, found: np.ndarray) -> np.ndarray:
        """How many items of the whole benchmark hold each shingle, 1 for those of none."""
        shingles, holders = self.shared
        if not len(shingles):
            return np.ones(len(found), int)
        place = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
        return np.where(shingles[place] == found, holders[place], 1)

    def _weigh(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each shingle among those of the items, -1 for others, and its weight."""
        place = np.minimum(np.searchsorted(self.shingles, found), len(self.shingles) - 1)
        known = self.shingles[place] == found
        others = 1.0 if self.shared is None else 1 / self._holders(found)
        return np.where(known, place, -1), np.where(known, self.weights[place], others)

    def within_radius(self, fingerprint: np.ndarray) -> np.ndarray:
        """Items whose fingerprints differ in at most ``radius`` bits."""
        candidates = [np.array([], int)]
        for block in range(BLOCKS):
            values = fingerprint[block] ^ self.flips
            first = np.searchsorted(self.blocks[:, block], values, "left")
            last = np.searchsorted(self.blocks[:, block], values, "right")
            candidates += [self.order[first[k] : last[k], block] for k in np.flatnonzero(first < last)]
        found = np.unique(np.concatenate(candidates))
        return found[np.bitwise_count(self.prints[found] ^ fingerprint).sum(1) <= self.radius]

    def matches(self, words: np.ndarray) -> list[tuple[int, float, int, int]]:
        """(item id, similarity, first word, number of words) of the best passage for each item found in a text."""
        best: dict[int, tuple[float, int, int]] = {}
        for size in {min(self.words, n) for n in self.least}:
            found = window_hashes(words, size)
            if not len(found):
                continue
            place, weights = self._weigh(found)
            if (place < 0).all():
                continue
            known = weights[place >= 0].sum()
            for length, least in self.least.items():
                if min(self.words, length) != size or known < least - 1e-9:
                    continue
                count = min(length - size + 1, len(found))  # a shorter text is one window
                # Only a window with enough shingles of items of its length can match one.
                held = (place >= 0) & self.of_length[length][place]
                shared = np.concatenate([[0.0], np.cumsum(np.where(held, weights, 0.0))])
                for start in np.flatnonzero(shared[count:] - shared[:-count] >= least - 1e-9):
                    window = slice(start, start + count)
                    self._verify(found[window], weights[window], int(start), length, best)
        return [(self.ids[i], *m) for i, m in sorted(best.items())]

    def _verify(self, shingles, weights, start, length, best) -> None:
        items = self.within_radius(fingerprint(shingles, weights))
        items = items[self.lengths[items] == length]
        bag = Counter(shingles.tolist()) if len(items) else None
        weight = self.weight
        if self.shared is not None and len(items):
            weight = ChainMap(dict(zip(shingles.tolist(), weights.tolist(), strict=True)), self.weight)
        for item in items.tolist():
            value = similarity(self.bags[item], bag, weight)
            if value >= self.threshold and value > best.get(item, (0.0,))[0]:
                best[item] = (value, start, len(shingles) + min(self.words, length) - 1)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", words: int = 5, threshold: float = 0.8, items_per_part: int = 5_000
) -> DataFrame:
    """Adds ``passages``: the benchmark items (``item_id``, ``text``) that each document repeats.

    Every window of a document that is as long as an item, or the whole document
    if it is shorter, is compared with the item by SimHash and then exactly, by
    the weighted similarity of their shingles of ``words`` words, A-Z in lower case.  ``passages`` is an array of
    ``item_id``, ``similarity``, ``first_word`` and ``words``, with the best
    window for each item of at least ``threshold``; it is empty for clean, empty and NULL texts.

    The benchmark is sent to the tasks in parts of ``items_per_part`` items, one
    pass over the texts for each part.  Shingles that several items share are
    counted over the whole benchmark and sent with every part, so the parts do not
    change the result.  Items without words match nothing.  A column called ``passages`` is replaced.
    """
    parts = max(1, -(-benchmark.count() // items_per_part))
    numbered = benchmark.select(F.col("item_id").cast("bigint"), F.col("text"))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    shared = _shared_shingles(numbered, words) if parts > 1 else None
    found = [
        _matches_of(BenchmarkIndex([tuple(row) for row in numbered.where(part == k).collect()], words, threshold, shared=shared), text)
        for k in range(parts)
    ]
    return without(docs, "passages").withColumn("passages", F.concat(*found))


def _shared_shingles(benchmark: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted shingles that several items hold, and by how many."""

    @F.pandas_udf("array<bigint>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(window_hashes(w, max(1, min(words, len(w))))).view(np.int64) for w in item_words(texts)])

    counted = benchmark.select(F.explode(shingles("text")).alias("shingle")).groupBy("shingle").count().where("count > 1").toPandas()
    found = counted["shingle"].to_numpy(np.int64).view(np.uint64)
    order = found.argsort()
    return found[order], counted["count"].to_numpy(np.int64)[order]


def _matches_of(index: BenchmarkIndex, text: str) -> Column:
    fields = ["item_id", "similarity", "first_word", "words"]

    @F.pandas_udf("item_id array<bigint>, similarity array<double>, first_word array<int>, words array<int>")
    def search(texts: pd.Series) -> pd.DataFrame:
        lowered = ((t or "").encode("utf-8", "surrogatepass").lower() for t in texts)
        found = [index.matches(words) if index.ids else [] for words in each_word_hashes(lowered)]
        return pd.DataFrame([[[m[k] for m in row] for k in range(4)] for row in found], columns=fields)

    made = search(F.col(text))
    return F.arrays_zip(*[made[f].alias(f) for f in fields])
