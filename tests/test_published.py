"""The published dataset is written again exactly when the landed files change."""

from cardlake.plans import directories, tables
from cardlake.plans.queries import fraud_summary
from tests.helpers import export_rows


def rows(spark, count):
    # Cards are made up for the test.
    return export_rows(spark, [dict(cc_num=f"c{i}", amt="1.0", is_fraud="0", category="fuel", trans_num=str(i)) for i in range(count)])


def test_metrics_list_files_and_notice_changes(spark, scratch, monkeypatch):
    written = []
    run = tables.run_curation
    monkeypatch.setattr(tables, "run_curation", lambda *args: (written.append(1), run(*args)))
    rows(spark, 3).write.parquet(f"{scratch}/txn_export.parquet")
    assert [fraud_summary(spark, scratch).first().total_transactions for _ in range(2)] == [3, 3]
    assert len(written) == 1
    rows(spark, 4).write.mode("append").parquet(f"{scratch}/txn_export.parquet")
    assert fraud_summary(spark, scratch).first().total_transactions == 7
    assert len(written) == 2
    plan = tables.landed_files(spark, scratch, "txn_export")._jdf.queryExecution().executedPlan().toString()
    assert "FileScan binaryFile [path" in plan and "content" not in plan.split("ReadSchema")[1] and "parquet [" not in plan


def test_cardholders_with_negative_zip(spark):
    found = directories.cardholder_master(spark.createDataFrame(
        [("c", -5), ("c", -5), ("c", 7), ("d", 7), ("d", 12), ("e", None), ("f", -2147483648), ("g", 2147483647)], "cc_num string, zip int"
    ).selectExpr("*", *[f"CAST(NULL AS STRING) AS {c}" for c in directories.CARDHOLDER_COLUMNS if c != "zip"]))
    assert {r.cc_num: r.zip for r in found.collect()} == {"c": -5, "d": 7, "e": None, "f": -2147483648, "g": 2147483647}
