"""The strict parsers agree with a plain-Python statement of the same rules on random text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardlake.functions.parse import strict_double, strict_int

TEXT = st.text(alphabet="0123456789+-.eE, naNx", min_size=0, max_size=12)
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_int(text):
    if not INT_RE.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def expected_double(text):
    if text == "NaN":
        return "NaN"
    if not DEC_RE.fullmatch(text):
        return None
    return float(text)


def _same(got, want):
    if want == "NaN":
        return isinstance(got, float) and math.isnan(got)
    if isinstance(want, float) and isinstance(got, float):
        return got == want or (math.isinf(want) and math.isinf(got))
    return got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_parsers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(strict_int(F.col("v")).alias("i"), strict_double(F.col("v")).alias("d")).collect()
    for text, row in zip(values, rows):
        assert row.i == expected_int(text), text
        assert _same(row.d, expected_double(text)), text
