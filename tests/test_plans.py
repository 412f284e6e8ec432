"""Physical plans: filters reach the scan, scans read only needed columns, no Python runs
per row, and availability never needs a broadcast of completed claims."""

import os

import pytest
from gleaner.operators import availability as V
from gleaner.operators import integrity as I
from gleaner.operators import scorecards as S
from gleaner.tables import load_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("fn", [
    
    V.available_quantity_per_location, S.receiver_scorecard,
    I.integrity_report, I.claim_key_check,
])
def test_no_python_in_plans(spark, root, fn):
    text = plan(fn(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_batch_key_check_does_not_shuffle_the_stored_table(spark, root):
    text = plan(I.claim_key_check(spark, root))
    stored_scan = "FileScan parquet [claim_id#"
    # the stored claims (a bigint column, read with an IsNotNull filter) feed a
    # broadcast semi join directly, with no exchange in between
    lines = text.splitlines()
    idx = [i for i, line in enumerate(lines) if stored_scan in line and "isnotnull(claim_id" in line]
    assert idx
    above = lines[idx[0] - 1]
    assert "Exchange" not in above
    assert any("BroadcastHashJoin" in line and "LeftSemi" in line for line in lines[:idx[0]])


def test_building_the_orphan_query_starts_no_job(spark, root):
    tables = load_tables(spark, root)
    assert tables.claims.columns and tables.food_listings.columns  # opens both tables
    spark.sparkContext.setJobGroup("orphans-are-lazy", "building the query")
    I.claim_listing_orphans(spark, tables)
    assert not list(spark.sparkContext.statusTracker().getJobIdsForGroup("orphans-are-lazy"))
