"""Document fingerprints from terms of medium frequency (I-Match with randomised lexicons)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import each_word_hashes, mix, word_hashes

SUBSETS = 32
LEVELS = 5
COMPARED = 24


def terms(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct lower-cased words of a text."""
    return np.unique(word_hashes((text or "").lower()))


def build_lexicon(docs: DataFrame, text: str = "text", rarest: float = 0.001, commonest: float = 0.3) -> np.ndarray:
    """Sorted hashes of the terms that between ``rarest`` and ``commonest`` of all documents contain.

    Every document counts.  The lexicon is bounded: terms in at least a share
    ``rarest`` of the documents number at most the mean count of distinct terms
    per document divided by ``rarest``, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowered = ((t.as_py() or "").lower() for t in batch.column(0))
            found = [np.unique(words) for words in each_word_hashes(lowered)]
            term, documents = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(term.view(np.int64)), pa.array(documents.astype(np.int32))], names=["term", "documents"]
            )

    total = docs.count()
    counted = docs.select(text).mapInArrow(count, "term long, documents int")
    band = counted.groupBy("term").agg(F.sum("documents").alias("documents")).where(
        F.col("documents").between(rarest * total, commonest * total)
    )
    return np.sort(band.select("term").toPandas()["term"].to_numpy(dtype=np.int64).view(np.uint64))


def fingerprint(found: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Hashes of the lexicon terms of a document within ``LEVELS * SUBSETS`` randomised lexicons.

    At the densest level every lexicon term belongs to one of ``SUBSETS``
    lexicons; each further level keeps a quarter of the terms.  So documents of
    any length have lexicons in which they hold one or two terms: a hash then
    survives an edit elsewhere in the text.  0 marks a lexicon without terms in
    the document.  A document without lexicon terms is described by all of its terms.
    """
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, found), len(lexicon) - 1)] == found
        found = found[known] if known.any() else found
    spread = mix(found)
    level = np.zeros(len(spread), int)
    for k in range(1, LEVELS):
        level += (spread >> np.uint64(4)) & np.uint64((1 << (2 * k)) - 1) == 0
    cells = np.zeros((LEVELS, SUBSETS), np.uint64)
    np.bitwise_xor.at(cells, (level, (spread & np.uint64(SUBSETS - 1)).astype(int)), mix(spread))
    # A term of a sparse level also belongs to all denser ones; sparse levels come first.
    nested = np.bitwise_xor.accumulate(cells[::-1], axis=0)
    return np.where(nested == 0, 0, 1 + nested % np.uint64(0xFFFF)).astype(">u2").ravel()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal hashes among the ``COMPARED`` sparsest lexicons with terms in either document; 0 to 1."""
    used = np.flatnonzero((one != 0) | (other != 0))[:COMPARED]
    return float((one[used] == other[used]).mean()) if len(used) else 1.0


def as_text(hashes: np.ndarray) -> str:
    return hashes.tobytes().hex()
