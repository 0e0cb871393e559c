"""Shared transactions: tokens, hidden combinations, and a key that leaves no trace."""

import base64
import glob
import os
import subprocess
import sys
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardlake.plans.queries import publish_pseudonymised_transactions
from cardlake.plans.sharing import pseudonymised_transactions
from cardlake.plans.tables import curated
from tests.helpers import as_bag

KEY = b"made up for the tests"


def test_equals_a_direct_count_of_cards(spark, small_tables):
    rows = curated(spark, small_tables).collect()

    def traits(r):
        born = r.dob and len(r.dob) == 10 and r.dob[4] == r.dob[7] == "-" and int(r.dob[:4])
        return (r.gender and r.gender.upper(), born // 10 * 10 if born else None, r.state)

    cards = defaultdict(set)
    for r in rows:
        cards[traits(r)].add(r.cc_num)
    shared = publish_pseudonymised_transactions(spark, small_tables, KEY).toPandas().astype(object)
    shared = shared.where(shared.notna(), None)
    want = [
        (*(traits(r) if len(cards[traits(r)]) >= 5 else (None,) * 3), r.trans_date_trans_time and r.trans_date_trans_time.date(),
         r.hour_of_day, r.category, r.merchant, r.amt, r.is_fraud) for r in rows
    ]
    assert as_bag(shared.drop(columns="card_token").itertuples(index=False)) == as_bag(want)
    assert shared.card_token.nunique() == len({r.cc_num for r in rows}) and shared.card_token.notna().all()


def test_tokens_follow_card_and_key(spark, small_tables):
    rows = curated(spark, small_tables).limit(50)
    rows = rows.unionByName(rows.limit(1).withColumn("cc_num", F.lit(None).cast("string")))

    def tokens(key):
        return [r.card_token for r in pseudonymised_transactions(rows.coalesce(1), key).select("card_token").collect()]

    assert set(tokens(KEY)) == set(tokens(KEY)) and not set(tokens(KEY)) & set(tokens(b"another"))
    assert None not in tokens(KEY)


@pytest.mark.parametrize("key", [None, b""])
def test_refuses_to_run_without_a_key(spark, small_tables, key):
    with pytest.raises(ValueError, match="key"):
        pseudonymised_transactions(curated(spark, small_tables), key)


JOB = """
import sys
from pyspark.sql import SparkSession
from cardlake.plans.queries import publish_pseudonymised_transactions

tables, folder, key = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", folder + "/shared")
    .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", "file://" + folder + "/log").config("spark.eventLog.compress", "false")
    .config("spark.sql.shuffle.partitions", "2").getOrCreate()
)
rows = publish_pseudonymised_transactions(spark, tables, key.encode())
rows.explain("extended")
print(rows.count())
"""


def test_key_is_in_no_plan_log_or_file(small_tables, scratch):
    os.mkdir(f"{scratch}/log")
    root = os.path.join(os.path.dirname(__file__), "..")
    run = subprocess.run(
        [sys.executable, "-c", JOB, small_tables, scratch, KEY.decode()],
        capture_output=True, check=True, timeout=300, env={**os.environ, "PYTHONPATH": root}, cwd=scratch,
    )
    written = {"output": run.stdout, "messages": run.stderr}
    for path in glob.glob(f"{scratch}/**/*", recursive=True):
        if os.path.isfile(path):
            with open(path, "rb") as file:
                written[path] = file.read()
    assert any(b"SparkListenerSQLExecutionStart" in content and b"token" in content for content in written.values())
    for form in (KEY, KEY.hex().encode(), KEY.hex().upper().encode(), base64.b64encode(KEY)[:-4]):
        assert [name for name, content in written.items() if form in content] == []
