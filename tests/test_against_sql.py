"""Each query over the sf0.001 tables equals the DuckDB statement that states its result."""

import os

import duckdb
import pytest

from cardlake.plans import queries, sql


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("txn_export", "txn_export_merged", "txn_restated"):
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def duck(small_tables):
    return _duck(small_tables)


@pytest.fixture(scope="module")
def odd_tables(data_root):
    """A small copy of the tables with extra NULLs, repeated rows and repeated keys, when present."""
    folder = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(folder, "txn_export.parquet")):
        pytest.skip("no odd tables next to the scale factors")
    return folder


def test_breakdown_order_is_part_of_the_answer(spark, small_tables, duck):
    got = [tuple(r) for r in queries.fraud_by_category(spark, small_tables).collect()]
    want = [tuple(r) for r in duck.execute(sql.FRAUD_BY_CATEGORY_SQL).fetchall()]
    assert got == want
