"""Merchant names a few letters apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.plans.materialize import materialize

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def shortened_hashes(name: str, most: int) -> np.ndarray:
    """Hashes of all texts that are left of a name without ``most`` characters or fewer.

    The hash adds characters times powers of a base, so a part that moves to the
    left is its sum times the inverse of the base, and no text is built.
    """
    letters = np.frombuffer(name.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.full(len(letters), BASE, np.uint64)
    powers[:1] = 1
    sums = np.zeros(len(letters) + 1, np.uint64)
    sums[1:] = np.cumsum(letters * np.multiply.accumulate(powers))
    back, twice_back = np.uint64(INVERSE), np.uint64(INVERSE * INVERSE % (1 << 64))
    found = [sums[-1:]]
    if most >= 1:
        found.append(sums[:-1] + back * (sums[-1] - sums[1:]))
    if most >= 2:
        one, two = np.triu_indices(len(letters), 1)
        found.append(sums[one] + back * (sums[two] - sums[one + 1]) + twice_back * (sums[-1] - sums[two + 1]))
    return np.unique(np.concatenate(found)).view(np.int64)


def similar_names(merchants: DataFrame, most: int = 2, letters_per_edit: int = 5) -> DataFrame:
    """Pairs of ``merchant_name`` that differ by at most ``most`` letters (2 or fewer) put in, left out or replaced.

    A pair may also differ by one letter for each ``letters_per_edit`` of the longer
    name at most.  The name with fewer ``transactions`` is the ``misspelling``.

    Two such names have a common rest after losing that many letters each.  So
    they meet where hashes of their rests are equal, and only names that meet are
    compared.  Common words such as legal forms bring no names together.  A name
    of n letters has about n * n / 2 rests.
    """

    def rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, name in zip(batch.column("number"), batch.column("merchant_name").to_pylist(), strict=True):
                # The other name may be longer by as many letters as are allowed.
                allowed = min(most, (len(name) + most) // letters_per_edit)
                if allowed:
                    hashes = shortened_hashes(name, allowed)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.repeat(number, len(hashes))], names=["rest", "number"])

    # Names may be long, so numbers stand for them until they meet.
    numbered = merchants.where("merchant_name IS NOT NULL").select(
        F.monotonically_increasing_id().alias("number"), "merchant_name", "transactions"
    )
    names = materialize(numbered, "merchant-names")
    keyed = materialize(names.select("number", "merchant_name").mapInArrow(rests, "rest long, number long"), "name-rests")
    shared = materialize(keyed.groupBy("rest").count().where("count > 1").select("rest"), "shared-rests")
    meeting = materialize(keyed.join(shared, "rest"), "meeting-names")
    pairs = meeting.join(meeting.select("rest", F.col("number").alias("second")), "rest").where("number < second")
    compared = pairs.select("number", "second").distinct().join(
        names.select("number", F.col("merchant_name").alias("name"), F.col("transactions").alias("n")), "number"
    ).join(names.select(F.col("number").alias("second"), F.col("merchant_name").alias("other"), F.col("transactions").alias("m")), "second")
    longer = F.greatest(F.char_length("name"), F.char_length("other"))
    distance = F.levenshtein("name", "other", most)
    near = compared.withColumn("distance", distance).where((F.col("distance") > 0) & (F.col("distance") * letters_per_edit <= longer))
    # With equal numbers the greater name counts as misspelt.
    first = (F.col("n") < F.col("m")) | ((F.col("n") == F.col("m")) & (F.col("name") > F.col("other")))
    return near.select(
        F.when(first, F.col("name")).otherwise(F.col("other")).alias("misspelling"),
        F.when(first, F.col("other")).otherwise(F.col("name")).alias("merchant_name"),
        "distance",
        F.least("n", "m").alias("misspelling_transactions"), F.greatest("n", "m").alias("merchant_transactions"),
    )
