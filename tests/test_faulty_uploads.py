"""Uploads and writes that go wrong leave every table whole. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from gleaner.plans.loading import BatchRejected, append_table, load_declared_dataset
from gleaner.schemas import CLAIMS, PROVIDERS
from gleaner.session import work_dir
from gleaner.sources.csv import read_csv
from gleaner.sources.files import finished_versions
from gleaner.sources.store import TableStore
from gleaner.streaming import ingest
from gleaner.tables import VERSION

HEAD = "provider_id,name,type,address,city,contact\n"


@pytest.fixture
def store(spark):
    return TableStore(spark, work_dir(spark, "faulty-uploads"))


def test_a_row_with_a_field_too_many_rejects_the_batch(spark, store, tmp_path):
    path = tmp_path / "providers.csv"
    path.write_text(HEAD + "1,Acme,Shop,1 Main St, Unit 4,Springfield,555\n2,Bell,Shop,2 Oak Ave\n")
    report = load_declared_dataset(spark, store, {"providers": str(path)})
    first = report.collect()[0]
    assert first["Status"] == "rejected" and "more fields" in first["Error"]
    path.write_text(HEAD + "2,Bell,Shop,2 Oak Ave\n")
    assert [tuple(r) for r in read_csv(spark, str(path), PROVIDERS).collect()] == [(("2"), "Bell", "Shop", "2 Oak Ave", None, None)]


@pytest.mark.parametrize("row, sound", [
    ("1,Acme,Shop,1 Main St, Unit 4,Springfield,", False),
    ("1,Acme,Shop,1 Main St,Springfield,555,", False),
    ("1,Acme,Shop,1 Main St,Springfield,555,,", False),
    ('1,Acme,Shop,"1 Main St, Unit 4",Springfield,', True),
    ('1,Acme,Shop,"1 Main ""St""\nUnit 4",Springfield,555', True),
    ("1,Acme", True),
    ('1,"Acme, Shop', False),
])
@pytest.mark.parametrize("end", ["", "\n"])
def test_no_value_is_shifted(spark, tmp_path, row, sound, end):
    path = tmp_path / "providers.csv"
    path.write_text(HEAD + row + end)
    if sound:
        assert read_csv(spark, str(path), PROVIDERS).collect()[0].provider_id == "1"
    else:
        with pytest.raises(Exception, match="more fields"):
            read_csv(spark, str(path), PROVIDERS).collect()


def test_files_of_a_folder_bind_by_name_or_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("claim_id,food_id\n1,10\n")
    (tmp_path / "b.csv").write_text("food_id,claim_id\n20,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path)).collect()


def test_an_unreadable_file_does_not_end_the_load(spark, store, tmp_path):
    (tmp_path / "providers.csv.gz").write_bytes(b"this is no archive")
    receivers = tmp_path / "receivers.csv"
    receivers.write_text("receiver_id,name,type,city,contact\n1,Hope,NGO,Austin,555\n")
    report = load_declared_dataset(spark, store, {"providers": str(tmp_path / "providers.csv.gz"), "receivers": str(receivers)})
    assert [r["Status"] for r in report.collect()][:2] == ["rejected", "loaded"]


def test_a_value_over_its_length_is_not_appended(spark, store):
    store.create(PROVIDERS)
    batch = spark.createDataFrame([(1, "x" * 300, None, None, None, None)], PROVIDERS.schema)
    with pytest.raises(BatchRejected, match="name"):
        append_table(store, "providers", batch)
    assert store.read("providers").count() == 0


def test_a_failed_replacement_leaves_the_table(spark, store):
    store.replace("providers", spark.range(5))
    with pytest.raises(Exception, match="made to fail"):
        store.replace("providers", spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")))
    assert store.read("providers").count() == 5
    store.replace("providers", spark.range(7))
    assert store.read("providers").count() == 7


def test_a_replacement_stopped_at_any_step_leaves_a_whole_table(spark, store):
    """A stop is made up by leaving out the last steps of writing a version."""
    store.replace("providers", spark.range(5))
    store.append("providers", spark.range(5, 8))
    (old,) = finished_versions(spark, store.path("providers"), VERSION)
    for steps in range(3):
        folder = f"{store.path('providers')}/{VERSION}{2 + steps:012d}-stopped"
        if steps:
            spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
        if steps == 2:
            store.replace("receivers", spark.range(1))
        assert store.read("providers").count() == 8 and store.exists("providers")
    assert finished_versions(spark, store.path("providers"), VERSION) == [old]
    store.replace("providers", store.read("providers").limit(2))
    store.append("providers", spark.range(1))
    assert store.read("providers").count() == 3


def test_streamed_row_with_surplus_fields_is_quarantined(spark, tmp_path):
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "a.csv").write_text(
        "claim_id,food_id,receiver_id,status,timestamp\n"
        "1,10,5,Completed,2025-01-01 10:00:00\n"
        "2,11,5,Pen,ding,2025-01-01 10:00:00\n"
        "3,12,5\n"
    )
    sink, bad = f"{tmp_path}/sink", f"{tmp_path}/bad"
    uploads = ingest.read_upload_stream(spark, f"{tmp_path}/incoming", CLAIMS, multiline=False)
    ingest.start_ingest(uploads, CLAIMS, sink, bad, f"{tmp_path}/ckpt").await_termination()
    assert sorted(r.claim_id for r in ingest.read_sink(spark, sink).collect()) == [1, 3]
    (row,) = spark.read.parquet(bad).collect()
    assert row.errors[-1] == "row has more fields than the header: 2,11,5,Pen,ding,2025-01-01 10:00:00"


def test_large_file_is_read_by_several_tasks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n" + "".join(f"{i},Bell\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        assert read_csv(spark, str(tmp_path), multiline=False).rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rows_of_a_file_can_be_counted(spark, tmp_path):
    path = tmp_path / "claims.csv"
    path.write_text("claim_id,food_id\n1,10\n2,20\n,\n")
    assert read_csv(spark, str(path)).count() == 3
    path.write_text("claim_id,food_id\n1,10\n2,20,30\n")
    with pytest.raises(Exception, match="row 2: 2,20,30"):
        read_csv(spark, str(path)).count()
