"""Column layouts of the export feeds, the curated dataset and the schema contract."""

from __future__ import annotations

from pyspark.sql import types as T

TS = "trans_date_trans_time"
DATE_PART = "trans_date"
TIME_PART = "trans_time"
RESTATED_AT = "restated_at"

# Daily export: 26 text columns in delivery order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "ssn", "cc_num", "first", "last", "gender", "street", "city", "state", "zip",
    "lat", "long", "city_pop", "job", "dob", "acct_num", "profile", "trans_num",
    "trans_date", "trans_time", "unix_time", "category", "amt", "is_fraud",
    "merchant", "merch_lat", "merch_long",
)
# Second feed: date and time arrive already merged into one text column.
MERGED_EXPORT_COLUMNS: tuple[str, ...] = tuple(
    TS if c == DATE_PART else c for c in EXPORT_COLUMNS if c != TIME_PART
)
# Corrections feed: the daily export plus the time the row was re-sent.
RESTATED_COLUMNS: tuple[str, ...] = EXPORT_COLUMNS + (RESTATED_AT,)

# Numeric columns and their types; everything else stays text.
NUMERIC_TYPES: dict[str, str] = {
    "zip": "int",
    "lat": "double",
    "long": "double",
    "city_pop": "int",
    "unix_time": "int",
    "amt": "double",
    "is_fraud": "int",
    "merch_lat": "double",
    "merch_long": "double",
}

TIME_FEATURES: tuple[str, ...] = ("hour_of_day", "day_of_week", "transaction_period")
INTERNAL_COLUMNS: tuple[str, ...] = ("profile", "acct_num", "time_diff")
FLAG_COLUMNS: tuple[str, ...] = (
    "possible_fraud_high_value",
    "possible_fraud_fast_transactions",
    "possible_fraud_multi_state",
)

# Typed rows after the time merge: export order with the timestamp in place of date and time.
TYPED_COLUMNS: tuple[str, ...] = MERGED_EXPORT_COLUMNS
# Published dataset: typed columns without internal ones, plus the time features.
CURATED_COLUMNS: tuple[str, ...] = tuple(
    c for c in TYPED_COLUMNS if c not in INTERNAL_COLUMNS
) + TIME_FEATURES


def _spark_type(name: str) -> T.DataType:
    if name == TS:
        return T.TimestampType()
    if name == "hour_of_day":
        return T.IntegerType()
    kind = NUMERIC_TYPES.get(name)
    if kind == "int":
        return T.IntegerType()
    if kind == "double":
        return T.DoubleType()
    return T.StringType()


def text_schema(columns: tuple[str, ...] = EXPORT_COLUMNS) -> T.StructType:
    """All-text schema, as a delimited export delivers it."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def curated_schema(extra_flags: bool = False) -> T.StructType:
    """Schema of the published dataset, used to read it back without inference."""
    cols = CURATED_COLUMNS + (FLAG_COLUMNS if extra_flags else ())
    fields = [
        T.StructField(c, T.IntegerType() if c in FLAG_COLUMNS else _spark_type(c), True)
        for c in cols
    ]
    return T.StructType(fields)


# Declared types of the validation rules: column -> 'string' | 'integer' | 'double' | 'timestamp'.
DECLARED_TYPES: dict[str, str] = {
    **{c: "string" for c in (
        "ssn", "cc_num", "first", "last", "gender", "street", "city", "state", "job",
        "category", "merchant", "transaction_period", "day_of_week",
    )},
    **{c: "integer" for c in (
        "zip", "city_pop", "unix_time", "is_fraud", "hour_of_day",
        "possible_fraud_high_value", "possible_fraud_fast_transactions",
    )},
    **{c: "double" for c in ("lat", "long", "amt", "merch_lat", "merch_long")},
    TS: "timestamp",
}

# Schema contract of the published feed: (field, type, nullable, format).
CONTRACT_FIELDS: tuple[tuple[str, str, bool, str | None], ...] = (
    ("ssn", "string", True, None),
    ("cc_num", "string", False, None),
    ("first", "string", True, None),
    ("last", "string", True, None),
    ("gender", "string", True, None),
    ("street", "string", True, None),
    ("city", "string", True, None),
    ("state", "string", True, None),
    ("zip", "integer", True, None),
    ("lat", "double", True, None),
    ("long", "double", True, None),
    ("city_pop", "integer", True, None),
    ("job", "string", True, None),
    ("dob", "string", True, "yyyy-MM-dd"),
    ("acct_num", "string", True, None),
    ("profile", "string", True, None),
    ("trans_num", "string", False, None),
    (TS, "timestamp", False, "yyyy-MM-dd HH:mm:ss"),
    ("unix_time", "integer", False, None),
    ("category", "string", True, None),
    ("amt", "double", False, None),
    ("is_fraud", "integer", False, None),
    ("merchant", "string", True, None),
    ("merch_lat", "double", True, None),
    ("merch_long", "double", True, None),
    ("day_of_week", "string", True, None),
    ("hour_of_day", "integer", True, None),
    ("transaction_period", "string", True, None),
    ("possible_fraud_high_value", "integer", True, None),
    ("possible_fraud_fast_transactions", "integer", True, None),
)
