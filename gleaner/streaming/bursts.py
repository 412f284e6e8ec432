"""Receivers that make many claims within an hour, flagged while claims arrive as a stream.

Windows of an hour start every ten minutes. A window is reported once, when no claim for it
can still arrive: claims may come up to :data:`LATE` after later ones. Until then its claims
wait in a table that each trigger writes anew, without those whose windows were all reported
before. So neither late claims nor a long backlog have to fit in memory.

Most receivers make few claims a day. Only days on which a receiver reaches the threshold are
looked at window by window. Claims are dealt by receiver and day, so a receiver with very many
of them is spread over all tasks.

A stream that has ended keeps its last windows open. To close them, let it end with one more row,
dated :func:`closing_time`. It needs a receiver and a claim id of any value, since rows without
them don't count; its own windows are never reported.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.files import path_exists
from ..sources.store import remove_written

LATE = timedelta(days=45)
WINDOW = timedelta(hours=1)
STEP = timedelta(minutes=10)
THRESHOLD = 3
BURSTS = "receiver_id bigint, WindowStart timestamp_ntz, NumberOfClaims bigint"

# Times are counted in steps of ten minutes since the start of 2000.
WAITING = "receiver_id bigint, claim_id bigint, step bigint"
STEPS_A_DAY = timedelta(days=1) // STEP
STEPS_A_WINDOW = WINDOW // STEP


def closing_time(latest: datetime) -> datetime:
    """When a row has to be dated to close all windows of claims up to ``latest``."""
    return latest + LATE + 2 * WINDOW


def _steps(claims: DataFrame) -> DataFrame:
    """The claims that count, each with the step in which it was made."""
    time = F.col("timestamp")
    days = F.datediff(time, F.lit("2000-01-01").cast("date")).cast("bigint")
    step = days * STEPS_A_DAY + F.hour(time) * 6 + F.floor(F.minute(time) / 10)
    return claims.select("receiver_id", "claim_id", step.alias("step")).dropna()


def _bursts(made: DataFrame, threshold: int, first: int | None = None, end: int | None = None) -> DataFrame:
    """The bursts in windows that start at step ``first`` or later and before ``end``."""
    day, step = F.col("day"), F.col("step")
    # a window that starts late in a day also holds claims of the next day's first hour
    days = F.array_distinct(F.array(*[F.floor((step - n) / STEPS_A_DAY) for n in (0, STEPS_A_WINDOW - 1)]))
    dealt = made.withColumn("day", F.explode(days))
    dealt = dealt.withColumn("claims", F.count("*").over(Window.partitionBy("receiver_id", "day")))
    earliest = F.greatest(step - (STEPS_A_WINDOW - 1), day * STEPS_A_DAY)
    latest = F.least(step, day * STEPS_A_DAY + STEPS_A_DAY - 1)
    windows = dealt.where(F.col("claims") >= threshold).select(
        "receiver_id", "claim_id", F.explode(F.sequence(earliest, latest)).alias("start")
    )
    if first is not None:
        windows = windows.where(F.col("start") >= first)
    if end is not None:
        windows = windows.where(F.col("start") < end)
    counts = windows.groupBy("receiver_id", "start").agg(F.count_distinct("claim_id").alias("NumberOfClaims"))
    start = F.expr("timestamp_ntz'2000-01-01 00:00:00' + make_dt_interval(0, 0, cast(start * 10 as int))")
    return counts.where(F.col("NumberOfClaims") >= threshold).select("receiver_id", start.alias("WindowStart"), "NumberOfClaims")


def claim_bursts(claims: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``receiver_id, WindowStart, NumberOfClaims`` of the windows in which a receiver made at
    least ``threshold`` different claims.

    Repeated rows count once; rows without a receiver, claim id or time don't count. For claims
    that arrive as a stream see :func:`stream_claim_bursts`.
    """
    return _bursts(_steps(claims), threshold)


def _open_from(made: DataFrame) -> int | None:
    """The first step whose window can still get claims, after those in ``made``."""
    latest = made.agg(F.max("step")).first()[0]
    return None if latest is None else latest - LATE // STEP - STEPS_A_WINDOW + 1


def stream_claim_bursts(
    claims: DataFrame, result: str, checkpoint: str, threshold: int = THRESHOLD,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Write each burst to the Parquet folder ``result`` once, also across restarts.

    A trigger that is replayed after a stop writes the same rows to the same place.
    """
    spark = claims.sparkSession
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        here, before = (f"{checkpoint}/open-windows/epoch={n}" for n in (epoch_id, epoch_id - 1))
        made, first = batch, None
        if epoch_id:
            waiting = spark.read.schema(WAITING).parquet(before)
            first = _open_from(waiting)
            made = made.unionByName(waiting)
        if first is not None:  # a claim's last window starts in its own step
            made = made.where(F.col("step") >= first)
        made.write.mode("overwrite").parquet(here)
        written.append(here)
        made = spark.read.schema(WAITING).parquet(here)
        end = _open_from(made)
        closed = made.where(F.lit(False) if end is None else F.col("step") < end + STEPS_A_WINDOW - 1)
        _bursts(closed, threshold, first, end).write.mode("overwrite").parquet(f"{result}/epoch={epoch_id}")
        while len(written) > 2:  # a replayed trigger needs the claims before its own
            remove_written(spark, written.pop(0))

    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}
    return (
        _steps(claims).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .queryName("claim_bursts").trigger(**trigger).start()
    )


def read_bursts(spark: SparkSession, result: str) -> DataFrame:
    """The bursts reported so far."""
    if not path_exists(spark, result):
        return spark.createDataFrame([], BURSTS)
    return spark.read.schema(BURSTS).option("recursiveFileLookup", "true").parquet(result)
