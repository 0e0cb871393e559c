import datetime

from pyspark.sql import functions as F

from cardlake.functions.parse import strict_date, strict_double, strict_int, strict_timestamp
from cardlake.functions.rates import fraud_rate_pct, round2
from cardlake.functions.timeparts import period_of_hour, utc_hour, utc_weekday


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_text(spark):
    got = _one_column(spark, ["x", "1.5", "2147483648", "01234", "-7", "+3", None, " 12", "1.0"], strict_int)
    assert got == [None, None, None, 1234, -7, 3, None, None, None]


def test_decimal_text(spark):
    got = _one_column(spark, ["1,234.56", "n/a", "NaN", "-12.5", "1e3", ".5", "7.", None, "abc"], strict_double)
    assert got[0] is None and got[1] is None
    assert got[2] != got[2]  # NaN
    assert got[3:8] == [-12.5, 1000.0, 0.5, 7.0, None]
    assert got[8] is None


def test_timestamp_text_is_strict_utc(spark):
    values = ["2026-01-05 13:04:05", "2026-02-30 10:00:00", "2026-3-07 10:00:00", "2026-03-07 24:00:00",
              "2026-03-07T10:00:00", "2026-03-07 10:00:60", "2020-1-1 3:04:05", None]
    got = _one_column(spark, values, strict_timestamp)
    assert got[0] == datetime.datetime(2026, 1, 5, 13, 4, 5)
    assert got[1:] == [None] * 7


def test_timestamp_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2026-01-05 23:30:00",)], "v string")
    expr = [strict_timestamp(F.col("v")).alias("ts")]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = df.select(*expr).select(
            F.unix_seconds("ts").alias("s"), utc_hour(F.col("ts")).alias("h"), utc_weekday(F.col("ts")).alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.s == int(datetime.datetime(2026, 1, 5, 23, 30, tzinfo=datetime.timezone.utc).timestamp())
    assert (row.h, row.d) == (23, "Mon")


def test_period_boundaries(spark):
    hours = [0, 5, 6, 11, 12, 17, 18, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(period_of_hour(F.col("h"))).collect()]
    assert got == ["Madrugada", "Madrugada", "Manhã", "Manhã", "Tarde", "Tarde", "Noite", "Noite", "Noite"]


def test_rounding_half_even_and_rate(spark):
    df = spark.createDataFrame([(1, 32), (0, 0), (1, 8)], "f long, t long")
    got = [r[0] for r in df.select(fraud_rate_pct(F.col("f"), F.col("t"))).collect()]
    assert got == [3.12, None, 12.5]
    halves = spark.createDataFrame([(0.125,), (0.135,), (2.5,)], "x double")
    assert [r[0] for r in halves.select(round2(F.col("x"))).collect()] == [0.12, 0.14, 2.5]


def test_text_after_a_final_line_break_is_junk(spark):
    df = spark.createDataFrame([("12\n", "1.5\n", "2026-01-02 03:04:05\n", "2026-01-02\n")], "i string, d string, t string, y string")
    row = df.select(strict_int(F.col("i")), strict_double(F.col("d")), strict_timestamp(F.col("t")), strict_date(F.col("y"))).first()
    assert tuple(row) == (None, None, None, None)
