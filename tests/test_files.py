import glob
import os

import pytest
from pyspark.sql import functions as F

from cardlake.plans.curation import run_curation
from cardlake.schema import CURATED_COLUMNS, EXPORT_COLUMNS
from cardlake.settings import JobSettings
from cardlake.sources.curated import scan_parquet_partitioned, sink_parquet_partitioned
from cardlake.sources.exports import scan_csv_delimited, scan_csv_directory

HEADER = "|".join(EXPORT_COLUMNS)


def _line(**values):
    return "|".join(values.get(c, "") for c in EXPORT_COLUMNS)


def _row(i, **over):
    # Cardholder details, card and transaction numbers are made up for the test.
    base = dict(ssn="900-00-0000", cc_num=f"4{i % 3:015d}", first="Zé", city="São Paulo", state="SP", zip="01234",
                lat="-23.5", long="-46.6", city_pop="1000", trans_num=f"{i:032x}", trans_date="2026-01-02",
                trans_time=f"{i % 24:02d}:00:00", unix_time="1767312000", category="pharmacy", amt=f"{10 + i}.5",
                is_fraud="1" if i % 5 == 0 else "0", merchant="Loja Ação", merch_lat="-23.6", merch_long="-46.7",
                acct_num="000000000001", profile="p.json")
    base.update(over)
    return _line(**base)


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_directory_reads_every_csv_and_ignores_others(spark, scratch):
    _write(os.path.join(scratch, "a.csv"), [HEADER, _row(1), _row(2)])
    _write(os.path.join(scratch, "b.csv"), [HEADER, _row(3), _row(3)])
    _write(os.path.join(scratch, "notes.txt"), [HEADER, _row(4)])
    df = scan_csv_directory(spark, scratch)
    assert df.columns == list(EXPORT_COLUMNS)
    assert df.count() == 4
    assert df.where(F.col("first") == "Zé").count() == 4


def test_directory_without_csv_fails(spark, scratch):
    _write(os.path.join(scratch, "notes.txt"), [HEADER, _row(4)])
    with pytest.raises(FileNotFoundError):
        scan_csv_directory(spark, scratch)


def test_reordered_header_fails(spark, scratch):
    _write(os.path.join(scratch, "a.csv"), [HEADER, _row(1)])
    swapped = list(EXPORT_COLUMNS)
    swapped[0], swapped[1] = swapped[1], swapped[0]
    _write(os.path.join(scratch, "b.csv"), ["|".join(swapped), _row(2)])
    with pytest.raises(Exception):
        scan_csv_directory(spark, scratch).collect()


def test_fields_empty_quoted_short_and_long(spark, scratch):
    path = os.path.join(scratch, "one.csv")
    short = "|".join(["x"] * 5)
    long = "|".join(["y"] * (len(EXPORT_COLUMNS) + 2))
    quoted = '""|' + "|".join(["q"] * (len(EXPORT_COLUMNS) - 1))
    _write(path, [HEADER, _row(1, merchant=""), quoted, short, long])
    rows = scan_csv_delimited(spark, path).collect()
    assert len(rows) == 4
    assert rows[0].merchant is None and rows[1].ssn is None
    assert rows[2].ssn == "x" and rows[2].merch_long is None
    assert rows[3].merch_long == "y"


def test_job_from_csv_to_partitioned_parquet(spark, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    rows = [_row(i) for i in range(30)] + [_row(30, category=""), _row(31, cc_num=""), _row(32, amt="n/a")]
    _write(os.path.join(raw, "export.csv"), [HEADER] + rows)
    out = os.path.join(scratch, "curated")
    run = run_curation(spark, JobSettings(raw_path=raw, output_path=out))
    # An empty field reads as NULL, so the empty card number is dropped too.
    assert run.audits["null_drop"]["rows_dropped"] == 2
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "category=*")))
    assert folders == ["category=desconhecido", "category=pharmacy"]
    assert all(f.endswith(".snappy.parquet") for f in glob.glob(os.path.join(out, "*", "*.parquet")))
    curated = scan_parquet_partitioned(spark, out)
    assert curated.columns == list(CURATED_COLUMNS)
    assert curated.count() == 31


def test_overwrite_replaces_whole_dataset_and_keeps_text_keys(spark, scratch):
    out = os.path.join(scratch, "ds")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "category string, v int")
    sink_parquet_partitioned(first, out)
    second = spark.createDataFrame([("01", 3), (None, 4), ("", 5)], "category string, v int")
    sink_parquet_partitioned(second, out, compression="zstd")
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "category=*")))
    assert folders == ["category=01", "category=desconhecido"]
    assert all(".zstd." in f for f in glob.glob(os.path.join(out, "*", "*.parquet")))
    back = spark.read.schema("v int, category string").parquet(out)
    assert sorted((r.category, r.v) for r in back.collect()) == [("01", 3), ("desconhecido", 4), ("desconhecido", 5)]


def test_missing_dataset_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        scan_parquet_partitioned(spark, os.path.join(scratch, "absent"))
