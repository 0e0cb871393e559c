"""Invariants across queries, independence from partitioning, and plan shape."""

import contextlib
import io

from pyspark.sql import functions as F

from cardlake.plans import metrics, queries
from cardlake.plans.curation import curate
from cardlake.plans.quarantine import quarantine_rejected_rows
from cardlake.plans.tables import EXPORT, read_table
from cardlake.settings import QualityRules
from tests.helpers import as_bag


def test_kept_plus_quarantined_equals_input(spark, small_tables):
    raw = read_table(spark, small_tables, EXPORT)
    kept = curate(raw).count()
    rejected = quarantine_rejected_rows(raw)
    reasons = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert kept + sum(reasons.values()) == raw.count()
    assert set(reasons) <= {"critical_null", "outlier"}


def test_group_counts_sum_to_summary(spark, small_tables):
    summary = queries.fraud_summary(spark, small_tables).first()
    by_category = queries.fraud_by_category(spark, small_tables).agg(F.sum("total_fraud")).first()[0]
    by_period = queries.fraud_by_period(spark, small_tables).agg(F.sum("total_fraud")).first()[0]
    cube_total = queries.fraud_rate_cube(spark, small_tables).where("level = 3").first()
    assert summary.total_fraud == by_category == by_period == cube_total.total_fraud
    assert cube_total.total_transactions == summary.total_transactions


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    raw = read_table(spark, small_tables, EXPORT)
    one = curate(raw.coalesce(1))
    many = curate(raw.repartition(7))
    assert as_bag(metrics.fraud_summary(one).collect()) == as_bag(metrics.fraud_summary(many).collect())
    assert as_bag(one.collect()) == as_bag(many.collect())


def test_all_rules_stages_reconcile(spark, small_tables):
    stages = {r.stage: (r.rows_in, r.rows_out) for r in queries.stage_row_counts(spark, small_tables).collect()}
    assert stages["read"][0] == stages["read"][1] == read_table(spark, small_tables, EXPORT).count()
    order = ["read", "critical_null", "deduplicate", "outlier"]
    for before, after in zip(order, order[1:]):
        assert stages[before][1] == stages[after][0]
    assert stages["outlier"][1] == queries.curate_transactions_all_rules(spark, small_tables).count()


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_curation_runs_without_python_evaluation(spark, small_tables):
    plan = _plan(curate(read_table(spark, small_tables, EXPORT), QualityRules()))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" in plan


def test_metric_scans_prune_columns_and_partitions(spark, small_tables):
    summary_plan = _plan(queries.fraud_summary(spark, small_tables))
    assert "ReadSchema: struct<amt:double,is_fraud:int>" in summary_plan.replace(" ", "").replace("ReadSchema:", "ReadSchema: ")
    drill = _plan(queries.category_fraud_drilldown(spark, small_tables))
    assert "PartitionFilters: [isnotnull(category" in drill and "online_retail" in drill


def test_quarantine_orders_only_rows_of_repeated_transactions(spark, small_tables):
    plan = _plan(quarantine_rejected_rows(read_table(spark, small_tables, EXPORT), deduplicated=True))
    assert "LeftSemi" in plan[plan.index("Window"):]
    assert "LeftAnti" in plan
