"""Streaming jobs: a stop and restart from the checkpoint loses and repeats nothing."""

import os
import time
import uuid

from pyspark.sql import functions as F
from gleaner.operators.conform import conform
from gleaner.schemas import CLAIMS
from gleaner.sources.csv import write_csv
from gleaner.streaming import ingest


def _stop_after_first(queries):
    deadline = time.time() + 60
    while time.time() < deadline and not all(q.recentProgress for q in queries):
        time.sleep(0.05)
    for q in queries:
        q.stop()


def test_ingest_csv_uploads_exactly_once(spark, data_dir, scratch):
    work = os.path.join(scratch, f"ingest-{uuid.uuid4().hex}")
    batch = spark.read.parquet(os.path.join(data_dir, "sf0.01", "claims_csv.parquet"))
    write_csv(batch.repartition(5), f"{work}/incoming")
    sink, bad, ckpt = f"{work}/sink", f"{work}/bad", f"{work}/ckpt"
    first = ingest.start_ingest(
        ingest.read_upload_stream(spark, f"{work}/incoming", CLAIMS, "csv", 1),
        CLAIMS, sink, bad, ckpt)
    _stop_after_first([first.clean, first.quarantine])
    second = ingest.start_ingest(
        ingest.read_upload_stream(spark, f"{work}/incoming", CLAIMS, "csv", 2),
        CLAIMS, sink, bad, ckpt)
    second.await_termination()
    expected = conform(batch, CLAIMS)
    clean = expected.where(F.size("errors") == 0).drop("errors")
    got = ingest.read_sink(spark, sink)
    assert got.count() == clean.count()
    assert got.exceptAll(clean).count() == 0 and clean.exceptAll(got).count() == 0
    assert spark.read.parquet(bad).count() + got.count() == batch.count()
