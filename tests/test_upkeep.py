"""Cleaned tables keep every rule, and merged uploads add or replace each sound row once."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from gleaner.operators.integrity import integrity_report
from gleaner.plans.upkeep import clean_stored_tables, merge_batches, merge_upload_batches
from gleaner.schemas import MANIFEST
from gleaner.sources.store import TableStore


def test_cleaned_tables_have_no_violation(spark, data_dir, scratch):
    target = f"{scratch}/clean-{uuid.uuid4().hex}"
    report = clean_stored_tables(spark, os.path.join(data_dir, "odd"), target).collect()
    assert [r.Table for r in report] == [s.name for s in MANIFEST]
    assert all(r.RowsRead == r.RowsKept + r.RowsQuarantined + r.RowsSuperseded for r in report)
    assert sum(r.RowsQuarantined for r in report) and sum(r.RowsSuperseded for r in report)
    assert not any(r[-1] for r in integrity_report(spark, target).collect())
    again = clean_stored_tables(spark, target).collect()
    assert [r.RowsRead for r in again] == [r.RowsKept for r in again] == [r.RowsKept for r in report]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge(spark, data_dir, scratch, folder):
    source, target = os.path.join(data_dir, folder), f"{scratch}/merge-{uuid.uuid4().hex}"
    merged = merge_upload_batches(spark, source, target).collect()
    store = TableStore(spark, target)
    batches = {s.name: spark.read.parquet(f"{source}/{s.name}_csv.parquet") for s in MANIFEST}
    refused = store.read("claims_refused")
    assert refused.where(F.size("errors") == 0).count() == 0
    accepted = batches["claims"].count() - refused.count()
    before = spark.read.parquet(f"{source}/claims.parquet")
    bad = {r[0] for r in refused.select("claim_id").collect()}
    counts = {}
    for r in merged:
        counts[r.claim_id] = counts.get(r.claim_id, 0) + 1
    keys = {int(r[0]) for r in batches["claims"].select(F.expr("try_cast(trim(claim_id) AS double)")).collect() if r[0] is not None}
    sound = keys - bad
    assert len(sound) == accepted and all(counts[k] == 1 for k in sound)
    old = [r for r in before.collect() if r.claim_id not in sound]
    assert len(merged) == len(old) + accepted
    merge_batches(store, batches)
    assert sorted(store.read("claims").collect(), key=str) == sorted(merged, key=str)
