"""Key and reference checks on frames of any shape, against brute-force counts."""

import os

from pyspark.sql import functions as F

from gleaner.operators import integrity
from gleaner.operators.integrity import check_primary_key, orphans


def test_composite_key_on_lineitem(spark, data_dir):
    li = spark.read.parquet(os.path.join(data_dir, "sf0.01", "lineitem.parquet"))
    keys = ["l_orderkey", "l_linenumber"]
    report = check_primary_key(li, keys)
    repeated = report.where(F.col("reason") == "repeated")
    brute = li.groupBy(*keys).count().where(F.col("count") >= 2)
    assert repeated.count() == brute.count()
    assert repeated.agg(F.sum("row_count")).first()[0] == brute.agg(F.sum("count")).first()[0]
    distinct = li.select(*keys).distinct().count()
    single = li.groupBy(*keys).count().where(F.col("count") == 1).count()
    assert repeated.count() + single == distinct
    assert report.where(F.col("reason") == "null").count() == 0


def test_stored_and_null_keys(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 1), (None, 5)], "a bigint, b bigint")
    existing = spark.createDataFrame([(3, 1), (3, 1), (9, 9)], "a bigint, b bigint")
    got = {tuple(r) for r in check_primary_key(df, ["a", "b"], existing).collect()}
    assert got == {(1, 1, 2, "repeated"), (3, 1, 1, "stored"), (None, None, 2, "null")}


def test_orders_without_lineitems(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    orders = spark.read.parquet(os.path.join(root, "orders.parquet"))
    li = spark.read.parquet(os.path.join(root, "lineitem.parquet"))
    got = orphans(orders, "o_orderkey", li, "l_orderkey")
    brute = orders.join(li, orders.o_orderkey == li.l_orderkey, "left_anti")
    assert got.count() == brute.count()
    assert got.columns == orders.columns
    small = orphans(orders, "o_orderkey", li, "l_orderkey", small_child=True)
    assert sorted(r[0] for r in small.select("o_orderkey").collect()) == sorted(
        r[0] for r in got.select("o_orderkey").collect())


def test_orphan_count_matches_rows(spark, data_dir):
    from gleaner.operators.integrity import orphan_count
    from gleaner.tables import load_tables

    t = load_tables(spark, os.path.join(data_dir, "odd"))
    for child, col, parent, pcol in [(t.claims, "receiver_id", t.receivers, "receiver_id"),
                                     (t.food_listings, "provider_id", t.providers, "provider_id")]:
        expected = orphans(child, col, parent, pcol).count()
        assert orphan_count(child, col, parent, pcol).first()["n"] == expected
        assert orphan_count(child, col, parent, pcol, small_child=True).first()["n"] == expected


def test_orphan_rows_without_broadcasts(spark, data_dir):
    from gleaner.tables import load_tables

    t = load_tables(spark, os.path.join(data_dir, "odd"))
    want = sorted(map(tuple, orphans(t.claims, "food_id", t.food_listings, "food_id").collect()), key=str)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for small in (False, True):
            got = orphans(t.claims, "food_id", t.food_listings, "food_id", small_child=small).collect()
            assert sorted(map(tuple, got), key=str) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_keys_of_a_large_table_are_joined_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(integrity, "KEYS_PER_TASK", 1000)
    stored, keys = spark.range(20_000).toDF("k"), spark.range(0, 40_000, 2).toDF("k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = integrity.keys_found_in(keys, "k", stored, "k", stored.count())
        parts = [r["n"] for r in found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(parts) == 10_000 and max(parts) <= 1000


def test_keys_of_a_large_upload_are_hashed_not_sorted(spark, monkeypatch):
    monkeypatch.setattr(integrity, "KEYS_TO_HASH", 1000)
    parents, child = spark.range(20_000).toDF("k"), spark.range(0, 40_000, 2).toDF("ref")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        n = integrity.orphan_count(
            child, "ref", parents, "k", small_child=True, parent_rows=parents.count(), child_rows=child.count()
        )
        plan = n._jdf.queryExecution().executedPlan().toString()
        assert n.first()["n"] == 10_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_keys_over_the_broadcast_limit_of_the_session_are_hashed(spark):
    parents, child = spark.range(20_000).toDF("k"), spark.range(0, 40_000, 2).toDF("ref")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        n = integrity.orphan_count(
            child, "ref", parents, "k", small_child=True, parent_rows=parents.count(), child_rows=child.count()
        )
        assert n.first()["n"] == 10_000
        plan = n._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
