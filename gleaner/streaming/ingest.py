"""Ingest upload files as a stream: convert every row, keep clean rows, quarantine the rest.

New upload files dropped into a folder are picked up as they arrive. Each row is
converted exactly as :func:`~gleaner.operators.conform.conform` does; rows without
errors are appended to the sink table, rows with errors go to the quarantine with their
``errors`` list. Key and reference checks are not applied (repeated keys stay), since
they need the whole table; run :mod:`gleaner.operators.integrity` on the result.

Exactly once: both outputs are Spark file sinks with their own checkpoint. The file
source records which files each micro-batch took, and a file sink commits a batch by
writing its entry in the sink's ``_spark_metadata`` log, which readers of the sink
folder honour. A query stopped at any point, mid-batch included, and restarted from its
checkpoint neither loses nor repeats a row. Conversion is one projection, so the
stream carries no state and scales with the number of files per trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.conform import conform
from ..schemas import SPECS, TableSpec
from ..sources.csv import CSV_OPTIONS, RAW, surplus_fields

ROW_ERROR = "_row_error"


def read_upload_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    file_format: str = "csv",
    max_files_per_trigger: int | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Upload files in ``folder`` as a streaming frame of text columns.

    ``file_format`` is ``"csv"`` or ``"parquet"`` (text columns). CSV files have a header
    with the declared columns in their order; another header stops the stream, since values
    would land in the wrong columns. A row with surplus fields goes to the quarantine.
    ``multiline=False`` lets many tasks share a large file without quoted line breaks.
    """
    csv = file_format == "csv"
    schema = StructType([*spec.text_schema, *([StructField(RAW, StringType())] if csv else [])])
    reader = spark.readStream.schema(schema).format(file_format)
    if csv:
        reader = reader.options(**CSV_OPTIONS).options(
            multiLine=multiline, enforceSchema=False, columnNameOfCorruptRecord=RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.load(folder)
    if not csv:
        return rows
    message = F.concat(F.lit("row has more fields than the header: "), RAW)
    return rows.withColumn(ROW_ERROR, F.when(surplus_fields(len(spec.columns)), message)).drop(RAW)


@dataclass
class Ingestion:
    clean: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self) -> None:
        self.clean.awaitTermination()
        self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.clean.stop()
        self.quarantine.stop()


def start_ingest(
    uploads: DataFrame,
    spec: TableSpec | str,
    sink: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> Ingestion:
    """Start the two streaming writes of converted ``uploads`` (a streaming frame).

    ``checkpoint`` holds both queries' progress (``clean`` and ``quarantine``
    subfolders). With ``available_now`` the queries process what has arrived and stop;
    otherwise they keep running on ``processing_time`` triggers.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    converted = conform(uploads, spec, ROW_ERROR if ROW_ERROR in uploads.columns else None)
    trigger = {"availableNow": True} if available_now else {
        "processingTime": processing_time or "1 minute"}
    clean = (
        converted.where(F.size("errors") == 0).drop("errors")
        .writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", f"{checkpoint}/clean")
        .queryName(f"ingest_{spec.name}_clean")
        .trigger(**trigger).start()
    )
    bad = (
        converted.where(F.size("errors") > 0)
        .writeStream.format("parquet").option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .queryName(f"ingest_{spec.name}_quarantine")
        .trigger(**trigger).start()
    )
    return Ingestion(clean, bad)


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """The committed rows of a file sink (uncommitted files of a stopped batch excluded)."""
    return spark.read.parquet(path)
