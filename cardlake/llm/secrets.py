"""Credentials in documents, told from copied examples by who holds them."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.plans.materialize import materialize

ASSIGNMENT = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_DIGITS = re.compile(r"[0-9a-f]{16,}")
RANDOM_LOOKING = re.compile(r"[A-Za-z0-9+/_-]{20,}")
MIN_ASSIGNED = 12
MIN_BITS_PER_CHARACTER = 3.5

# Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "live")


def _bits_per_character(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of all spans that may be credentials, in code points.

    Assigned values, access keys and long hex numbers are found per kind,
    leftmost first and without overlaps.  Other random-looking strings with
    letters and digits are candidates of the last kind if no span covers them.
    """
    found = []
    if ":" in text or "=" in text:
        found += [
            (m.start(), 0, m.end(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED
        ]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX_DIGITS.finditer(text)]
    known = sorted((start, end) for start, _, end, _ in found)
    # Both lists are in order, so one walk along them finds what is covered.
    passed, covered_to = 0, 0
    for m in RANDOM_LOOKING.finditer(text):
        value = m[0]
        while passed < len(known) and known[passed][0] < m.end():
            covered_to = max(covered_to, known[passed][1])
            passed += 1
        if (
            covered_to <= m.start()
            and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
            and _bits_per_character(value) >= MIN_BITS_PER_CHARACTER
        ):
            found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def _candidates(texts: pd.Series) -> pd.DataFrame:
    """Candidates of each text as parallel lists, with the hashes of the values instead of the values."""
    rows = []
    for text in texts:
        found = find_candidates(text or "")
        hashes = [
            int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "big", signed=True) for *_, v in found
        ]
        rows.append(([s for s, *_ in found], [k for _, k, *_ in found], [e for _, _, e, _ in found], hashes))
    return pd.DataFrame(rows, columns=["starts", "kinds", "ends", "hashes"])


def scan_secrets(
    docs: DataFrame, text: str = "text", owner: str = "owner", repository: str = "repository", example_owners: int = 3
) -> DataFrame:
    """Adds ``secrets``: the credentials of each document, with who else holds them.

    Every candidate value is hashed, and the hashes are counted over the whole
    corpus by distinct owners and repositories.  A value that
    ``example_owners`` or more owners hold is an example that people copy; one
    that stays with its owner looks live.  Spans of the known formats are
    reported either way; random-looking strings only if they look live.

    ``secrets`` is an array of ``start``, ``kind`` (see ``KINDS``), ``end``,
    ``owners``, ``repositories`` and ``live``, sorted by start and kind, empty
    for NULL and for texts without credentials.  Values themselves leave their
    task only as hashes.  A NULL owner or repository counts as one of its own.
    Rows are told apart by position, so repeated rows and ids are fine.  A
    column called ``secrets`` is replaced; the text column is left out.
    """
    candidates = F.pandas_udf(_candidates, "starts array<int>, kinds array<int>, ends array<int>, hashes array<bigint>")
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "secrets")]
    found = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*[f"`{c}`" for c in kept]).alias("doc"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
            candidates(F.col(text)).alias("found"),
        ).select(
            "row", "doc", "owner", "repository",
            F.arrays_zip(*[F.col(f"found.{c}").alias(c) for c in ("starts", "kinds", "ends", "hashes")]).alias("found"),
        ),
        "secret-candidates",
    )
    spans = found.select("row", "owner", "repository", F.inline("found"))
    # Written first: Spark cannot split a value that very many texts hold in a join with an aggregate on values.
    holders = materialize(
        spans.select("hashes", "owner", "repository").distinct().groupBy("hashes")
        .agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
        .withColumnRenamed("hashes", "held"),
        "secret-holders",
    )
    live = F.col("owners") < example_owners
    kind = F.get(F.array(*[F.lit(k) for k in KINDS]), F.col("kinds"))
    reported = (
        spans.join(holders, F.col("hashes") == F.col("held"))
        .where(live | (F.col("kinds") < len(KINDS) - 1))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct(
            F.col("starts").alias("start"), F.col("kinds").alias("order"), kind.alias("kind"), F.col("ends").alias("end"),
            "owners", "repositories", live.alias("live"),
        ))).alias("secrets"))
        .withColumnRenamed("row", "of_row")
    )
    none = F.array().cast(reported.schema["secrets"].dataType)
    return found.join(reported, F.col("row") == F.col("of_row"), "left").select(
        "doc.*", F.coalesce("secrets", none).alias("secrets")
    )
