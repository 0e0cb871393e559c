"""Data-quality reports over raw export text.

Reports are aggregates: every column's figures come from one pass with
partial aggregation, then are unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parse import parses_as, strict_date
from cardlake.schema import CONTRACT_FIELDS, DECLARED_TYPES, TS


def _unpivot_struct_rows(df: DataFrame, structs: list) -> DataFrame:
    """One aggregate row of structs -> one row per struct."""
    return df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def type_check_aggregates(raw: DataFrame, declared: Mapping[str, str] = DECLARED_TYPES) -> list:
    """Aggregates ``nn_<c>`` (non-NULL values) and ``bad_<c>`` (values failing their declared type)."""
    aggs = []
    for c in [c for c in declared if c in raw.columns]:
        col = F.col(c)
        aggs.append(F.count(col).alias(f"nn_{c}"))
        aggs.append(F.count_if(col.isNotNull() & ~parses_as(col, declared[c])).alias(f"bad_{c}"))
    return aggs


def type_report_rows(values: Mapping[str, int], declared: Mapping[str, str] = DECLARED_TYPES) -> list[tuple]:
    """(column, expected_type, non_null, failed) from the values of :func:`type_check_aggregates`."""
    return [
        (c, declared[c], int(values[f"nn_{c}"]), int(values[f"bad_{c}"]))
        for c in declared if f"nn_{c}" in values
    ]


def validate_column_types(raw: DataFrame, declared: Mapping[str, str] = DECLARED_TYPES) -> DataFrame:
    """Per declared column present: expected_type, non-NULL values and values that fail to convert."""
    present = [c for c in declared if c in raw.columns]
    totals = raw.agg(*type_check_aggregates(raw, declared))
    structs = [
        F.struct(
            F.lit(c).alias("column"), F.lit(declared[c]).alias("expected_type"),
            F.col(f"nn_{c}").alias("non_null"), F.col(f"bad_{c}").alias("failed"),
        )
        for c in present
    ]
    return _unpivot_struct_rows(totals, structs)


def validate_schema_contract(
    raw: DataFrame, fields: Sequence[tuple[str, str, bool, str | None]] = CONTRACT_FIELDS
) -> DataFrame:
    """Per contract field: present, NULL violations (non-nullable fields) and format violations."""
    aggs = []
    for name, kind, nullable, fmt in fields:
        if name not in raw.columns:
            continue
        col = F.col(name)
        nulls = F.lit(0).cast("bigint") if nullable else F.count_if(col.isNull())
        if kind == "string" and fmt == "yyyy-MM-dd":
            bad = col.isNotNull() & strict_date(col).isNull()
        else:
            bad = col.isNotNull() & ~parses_as(col, kind)
        aggs.append(nulls.alias(f"null_{name}"))
        aggs.append(F.count_if(bad).alias(f"fmt_{name}"))
    totals = raw.agg(*aggs) if aggs else raw.sparkSession.range(1)
    structs = []
    for name, _, _, _ in fields:
        if name in raw.columns:
            structs.append(F.struct(
                F.lit(name).alias("field"), F.lit(True).alias("present"),
                F.col(f"null_{name}").cast("bigint").alias("null_violations"),
                F.col(f"fmt_{name}").cast("bigint").alias("format_violations"),
            ))
        else:
            structs.append(F.struct(
                F.lit(name).alias("field"), F.lit(False).alias("present"),
                F.lit(0).cast("bigint").alias("null_violations"),
                F.lit(0).cast("bigint").alias("format_violations"),
            ))
    return _unpivot_struct_rows(totals, structs)


def column_null_profile(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, NULLs, blank values and exact distinct non-NULL values.

    Values are unpivoted to (column, value) and counted per pair with a partial
    aggregate, so the exact distinct counts of all columns share one shuffle.
    """
    columns = list(columns or raw.columns)
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_p")).select("_p.*")
    per_value = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    blank = F.col("value").rlike(r"^\s*$")
    return per_value.groupBy("column").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("_n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    ).select("column", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
             F.col("blanks").cast("bigint"), "distinct_values")


def duplicate_audit(raw: DataFrame, key: str = "trans_num") -> DataFrame:
    """Keys delivered more than once: copies, and distinct versions among them.

    Rows are first counted per exact row (NULL equal to NULL), then per key.
    """
    versions = raw.where(F.col(key).isNotNull()).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions")
    ).where(F.col("copies") >= 2)


def export_in_merged_layout(export: DataFrame) -> DataFrame:
    """The daily export's text with date and time joined as the merged feed delivers them."""
    ts_text = F.concat(F.col("trans_date"), F.lit(" "), F.col("trans_time"))
    cols = []
    for c in export.columns:
        if c == "trans_date":
            cols.append(ts_text.alias(TS))
        elif c != "trans_time":
            cols.append(F.col(c))
    return export.select(*cols)


def cross_feed_conflicts(export: DataFrame, merged: DataFrame, key: str = "trans_num") -> DataFrame:
    """Keys delivered by both feeds: row counts per feed and whether all rows agree exactly."""
    a = export_in_merged_layout(export)
    columns = [c for c in merged.columns]
    both = a.select(*columns, F.lit(1).alias("_src")).unionByName(
        merged.select(*columns, F.lit(2).alias("_src"))
    ).where(F.col(key).isNotNull())
    per_version = both.groupBy(*columns).agg(
        F.count_if(F.col("_src") == 1).alias("_a"), F.count_if(F.col("_src") == 2).alias("_b")
    )
    return per_version.groupBy(key).agg(
        F.sum("_a").cast("bigint").alias("rows_export"),
        F.sum("_b").cast("bigint").alias("rows_merged"),
        (F.count(F.lit(1)) == 1).alias("agree"),
    ).where((F.col("rows_export") > 0) & (F.col("rows_merged") > 0))


