"""Words and row identities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that a task turns into Python objects at a time.
TEXTS_AT_ONCE = 500

# A word is a maximal run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of all columns of a row; only equal rows are expected to share it.

    Map columns have no hash in Spark and are left out.
    """
    return F.xxhash64(*[f"`{name}`" for name, kind in df.dtypes if "map<" not in kind])


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])


def slices(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, without copying them, to bound the memory of a task."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def portions(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``text`` at most, or of one row with a longer text."""
    for batch in batches:
        held = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = held[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(held, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and for each the number of its text; NULL has none."""
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    text_of = np.repeat(np.arange(len(pieces)), pc.list_value_length(pieces).to_numpy())
    words = pieces.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), text_of[filled.to_numpy(zero_copy_only=False)]


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, so that every bit depends on all bits."""
    for factor, shift in ((0xBF58476D1CE4E5B9, 30), (0x94D049BB133111EB, 27)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def each_word_hashes(texts: Iterable[str | bytes | None], chunk_bytes: int = 1 << 19) -> Iterator[np.ndarray]:
    """For each text the 64-bit hashes of its words, in order; equal words have equal hashes everywhere.

    Short texts are hashed together, ``chunk_bytes`` at a time.
    """
    waiting, held = [], 0
    for text in texts:
        data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
        waiting.append(data)
        held += len(data)
        if held >= chunk_bytes:
            yield from _hashed(waiting)
            waiting, held = [], 0
    yield from _hashed(waiting)


def _hashed(texts: list[bytes]) -> Iterator[np.ndarray]:
    if not texts:
        return
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    blank = _SPACE[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    hashes = np.array([], np.uint64)
    if len(starts):
        # Bytes count by their place within the word; white space counts nothing.
        place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
        place[blank[starts[0] :]] = 0
        weights = _powers(0x9E3779B97F4A7C15, int(place.max()) + 1)
        values = _BYTE_VALUES[data[starts[0] :]] * weights[place]
        values[blank[starts[0] :]] = 0
        hashes = mix(np.add.reduceat(values, starts - starts[0]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))


def word_hashes(text: str | bytes | None) -> np.ndarray:
    return next(each_word_hashes([text]))


def window_hashes(words: np.ndarray, length: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """64-bit hash of each run of ``length`` consecutive words; empty if there are fewer words.

    Hashes with another odd ``base`` are independent of these, so two together tell 128 bits apart.
    """
    count = len(words) - length + 1
    if count < 1:
        return np.array([], np.uint64)
    hashes = np.zeros(count, np.uint64)
    for offset in range(length):
        hashes = hashes * np.uint64(base) + words[offset : offset + count]
    return mix(hashes)
