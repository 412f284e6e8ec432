"""Table store, checked appends, the two loaders, and CSV round trips."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from gleaner.plans.loading import (
    BatchRejected,
    LoadStopped,
    append_table,
    create_tables,
    load_declared_dataset,
    load_inferred_dataset,
    read_table,
    replace_table,
)
from gleaner.schemas import CLAIMS, MANIFEST, PROVIDERS
from gleaner.sources.csv import read_csv, read_csv_inferred, write_csv
from gleaner.sources.store import TableStore

from .fixture import fixture_tables


@pytest.fixture
def store(spark, scratch):
    return TableStore(spark, os.path.join(scratch, f"store-{uuid.uuid4().hex}"))


def ids(df, key):
    return sorted(r[0] for r in df.select(key).collect())


def test_create_keeps_existing_rows(spark, store):
    assert create_tables(store) == [s.name for s in MANIFEST]
    t = fixture_tables(spark)
    store.append("providers", t.providers)
    assert create_tables(store) == []
    assert ids(store.read("providers"), "provider_id") == [1, 2, 3, 4]
    assert store.read("claims").count() == 0
    assert store.read("claims").schema == CLAIMS.schema


def test_append_twice_rejects_second(spark, store):
    t = fixture_tables(spark)
    create_tables(store)
    for name in ("providers", "receivers"):
        store.append(name, t.get(name))
    listings = t.food_listings.where(F.col("food_id") != 14)
    assert append_table(store, "food_listings", listings) == 4
    claims = t.claims.where(F.col("claim_id") != 105)
    assert append_table(store, "claims", claims.select(*reversed(claims.columns))) == 7
    with pytest.raises(BatchRejected, match="already stored"):
        append_table(store, "claims", claims)
    assert store.read("claims").count() == 7
    with pytest.raises(BatchRejected, match="no food_listings row"):
        append_table(store, "claims", t.claims.where(F.col("claim_id") == 105))
    assert read_table(spark, store.root, "claims").count() == 7


def test_append_rejects_repeated_and_null_keys(spark, store):
    create_tables(store)
    t = fixture_tables(spark)
    doubled = t.providers.unionByName(t.providers.limit(1))
    with pytest.raises(BatchRejected, match="repeated"):
        append_table(store, "providers", doubled)
    nulls = t.providers.withColumn("provider_id", F.lit(None).cast("bigint"))
    with pytest.raises(BatchRejected, match="NULL"):
        append_table(store, "providers", nulls)
    assert store.read("providers").count() == 0


def test_replace_changes_schema_and_repeats(spark, store):
    t = fixture_tables(spark)
    replace_table(store, "providers", t.providers)
    text = spark.createDataFrame([("x", "y")], "a string, b string")
    assert replace_table(store, "providers", text) == 1
    assert replace_table(store, "providers", text) == 1
    back = store.read("providers")
    assert back.columns == ["a", "b"] and back.count() == 1


def _csv_files(spark, folder, skip=()):
    # made-up donors, recipients and food offers for the test
    t = fixture_tables(spark)
    paths = {}
    frames = {
        "providers": t.providers,
        "receivers": t.receivers,
        "food_listings": t.food_listings.where(F.col("food_id") != 14),
        "claims": t.claims.where(F.col("claim_id") != 105),
    }
    for name, df in frames.items():
        path = os.path.join(folder, f"{name}_data.csv")
        if name not in skip:
            write_csv(df.select(*[F.col(c).cast("string") for c in df.columns]), path)
        paths[name] = path
    return paths


def test_declared_load_continues_after_missing_file(spark, store, scratch):
    files = _csv_files(spark, os.path.join(scratch, f"csv-{uuid.uuid4().hex}"), skip=("receivers",))
    report = {r["Table"]: r for r in load_declared_dataset(spark, store, files).collect()}
    assert report["providers"]["Status"] == "loaded" and report["providers"]["Rows"] == 4
    assert report["receivers"]["Status"] == "missing"
    assert report["food_listings"]["Status"] == "loaded"
    assert report["claims"]["Status"] == "rejected"
    assert "receiver_id" in report["claims"]["Error"]
    assert store.read("claims").count() == 0


def test_declared_load_stops_at_first_failure(spark, store, scratch):
    files = _csv_files(spark, os.path.join(scratch, f"csv-{uuid.uuid4().hex}"), skip=("receivers",))
    with pytest.raises(LoadStopped) as stopped:
        load_declared_dataset(spark, store, files, on_error="stop")
    report = [(r["Table"], r["Status"]) for r in stopped.value.report.collect()]
    assert report == [("providers", "loaded"), ("receivers", "missing")]
    assert store.read("providers").count() == 4
    assert store.read("food_listings").count() == 0


def test_declared_load_rerun_is_rejected_and_unchanged(spark, store, scratch):
    files = _csv_files(spark, os.path.join(scratch, f"csv-{uuid.uuid4().hex}"))
    first = [r["Status"] for r in load_declared_dataset(spark, store, files).collect()]
    assert first == ["loaded"] * 4
    second = [r["Status"] for r in load_declared_dataset(spark, store, files).collect()]
    assert second == ["rejected"] * 4
    assert store.read("claims").count() == 7


def test_stop_mid_write_then_restart(spark, store, scratch):
    files = _csv_files(spark, os.path.join(scratch, f"csv-{uuid.uuid4().hex}"))

    class Stop(Exception):
        pass

    def stop(table, step):
        if table == "food_listings" and step == "staged":
            raise Stop()

    with pytest.raises(Stop):
        load_declared_dataset(spark, store, files, progress=stop)
    assert store.read("food_listings").count() == 0
    report = [(r["Table"], r["Status"], r["Rows"]) for r in
              load_declared_dataset(spark, store, files).collect()]
    assert report == [("providers", "rejected", 0), ("receivers", "rejected", 0),
                      ("food_listings", "loaded", 4), ("claims", "loaded", 7)]
    assert store.read("providers").count() == 4


def test_inferred_load_replaces_with_inferred_types(spark, store, scratch):
    files = _csv_files(spark, os.path.join(scratch, f"csv-{uuid.uuid4().hex}"))
    report = load_inferred_dataset(spark, store, files).collect()
    assert [(r["Table"], r["Rows"]) for r in report] == [
        ("providers", 4), ("receivers", 4), ("food_listings", 4), ("claims", 7)]
    types = dict(store.read("food_listings").dtypes)
    assert types["food_id"] == "bigint" and types["quantity"] == "bigint"
    assert types["expiry_date"] == "string"
    again = load_inferred_dataset(spark, store, files).collect()
    assert [r["Rows"] for r in again] == [4, 4, 4, 7]


def test_infer_types(spark, scratch):
    df = spark.createDataFrame(
        [("1", "1.5", "x", None, "-2"), ("NA", "2", "3", None, "+4")],
        "a string, b string, c string, d string, e string")
    path = os.path.join(scratch, f"infer-{uuid.uuid4().hex}")
    write_csv(df, path)
    types = dict(read_csv_inferred(spark, path).dtypes)
    assert types == {"a": "bigint", "b": "double", "c": "string", "d": "bigint", "e": "bigint"}


def test_csv_round_trip_keeps_text(spark, scratch):
    # made-up provider rows, written with columns in reverse order
    rows = [
        ("1", "Acme", "Grocery", 'Unit 4, "Old Mill"\nBack door', "O'Fallon", "0123"),
        ("2", " Padded ", "NA", "", "Zürich", None),
    ]
    df = spark.createDataFrame(rows, PROVIDERS.text_schema)
    path = os.path.join(scratch, f"providers-{uuid.uuid4().hex}")
    write_csv(df.select(*reversed(df.columns)).coalesce(1), path)
    back = sorted(tuple(r) for r in read_csv(spark, path, PROVIDERS).collect())
    assert back == [
        ("1", "Acme", "Grocery", 'Unit 4, "Old Mill"\nBack door', "O'Fallon", "0123"),
        ("2", " Padded ", None, None, "Zürich", None),
    ]


def test_upload_paths():
    from gleaner.plans.loading import upload_paths

    paths = upload_paths("/uploads/day/")
    assert paths["claims"] == "/uploads/day/claims_data.csv"
    assert list(paths) == ["providers", "receivers", "food_listings", "claims"]
