"""Composed Unicode form, so that one text written in two ways compares equal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def composed(text: Column) -> Column:
    """``text`` in NFC; NULL stays NULL.  Spark has no such function, so apply it to distinct values."""

    def normalise(values: pd.Series) -> pd.Series:
        return values.map(lambda v: v if v is None else unicodedata.normalize("NFC", v))

    return F.pandas_udf(normalise, "string")(text)
