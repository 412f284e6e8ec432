"""Analyses kept up to date while claims arrive as a stream.

The stream counts claims per listing, receiver or status: each task of a micro-batch sums up
its own claims, so that only one small row per id and task is shuffled, however many claims a
hot id has, and is merged into the query's checkpointed state. The names are attached to the
counts when a result is published, by the same joins as in the batch analyses: repeated ids
multiply, and NULL or unknown ids drop.

No watermark is set: late rows, however old their timestamp, count like any other and
nothing is dropped by time. State is bounded by the number of ids, not of claims.

The available quantity is maintained incrementally instead (see
:func:`stream_available_quantity`): only first completions of a listing flow through.

Each trigger publishes the complete current result as a new version, which
:func:`read_result` finds once it is finished. Replaying a micro-batch after a restart
publishes the same content, so the result is exactly the aggregate of the rows read once each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.analyses import (
    claim_counts_by,
    claims_per_attribute,
    claims_per_receiver_name,
    completed_per_provider_name,
    status_shares,
)
from ..schemas import CLAIMS, COMPLETED
from ..sources.files import path_exists
from ..sources.store import VersionedResult, read_published, remove_written


def read_claims_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Claim files (Parquet, stored claims schema) arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(CLAIMS.schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _trigger(available_now: bool, processing_time: str | None) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}


def _publish(
    state: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    result: str,
    checkpoint: str,
    name: str,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    published = VersionedResult(state.sparkSession, result)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()  # a result that reads the counts twice must not update the state twice
        try:
            published.publish(finish(batch))
        finally:
            batch.unpersist()

    return (
        state.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**_trigger(available_now, processing_time))
        .start()
    )


def stream_claim_status_share(
    claims: DataFrame, result: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Each status's share of all claims read so far, in percent (``Status, Percentage``)."""
    state = claims.groupBy(F.col("status").alias("Status")).agg(F.count(F.lit(1)).alias("n"))
    return _publish(state, status_shares, result, checkpoint, "claim_status_share",
                    available_now, processing_time)


TOTALS = "new bigint, unkeyed bigint, q bigint, n bigint"


def stream_available_quantity(
    claims: DataFrame, listings: DataFrame, result: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
    totals: str | None = None,
) -> StreamingQuery:
    """Total available quantity against static ``listings`` as completions arrive.

    Incremental: a stateful de-duplication emits each completed food_id (NULL included)
    only the first time it is seen, so a trigger handles only new completions. Each
    trigger scans the listings for the rows those ids remove, adds them to the running
    total of the trigger before and writes the sum under ``totals/epoch=<id>`` (rewritten
    identically if the trigger is replayed). The published quantity is that of all
    listings minus this total, with the NOT IN rules of
    :mod:`gleaner.operators.availability`. State grows with distinct completed food_ids;
    nothing is re-emitted. A completion can only lower the quantity.
    """
    spark = claims.sparkSession
    totals = totals or f"{checkpoint}/available-totals"
    published = VersionedResult(spark, result)
    written: list[str] = []
    keyed = F.col("food_id").isNotNull()
    base = listings.agg(
        F.coalesce(F.sum(F.when(keyed, F.col("quantity"))), F.lit(0)).cast("bigint").alias("q"),
        F.count(F.when(keyed, F.col("quantity"))).alias("n"),
        F.coalesce(F.sum(F.when(~keyed, F.col("quantity"))), F.lit(0)).cast("bigint").alias("null_q"),
        F.count(F.when(~keyed, F.col("quantity"))).alias("null_n"),
    ).first()
    first_completions = (
        claims.where(F.col("status") == F.lit(COMPLETED)).select("food_id")
        .dropDuplicates(["food_id"])
    )

    def publish(total) -> None:
        published.publish(spark.createDataFrame([(total,)], "TotalAvailableQuantity bigint"))

    if not path_exists(spark, result):
        # before any claim arrives every listing is available
        n = base["n"] + base["null_n"]
        publish(base["q"] + base["null_q"] if n else None)

    def removed_by(ids: DataFrame) -> tuple[int, ...]:
        """Counts of the new ids, and quantity and rows of the listings they remove."""
        new = ids.agg(F.count(F.lit(1)).alias("new"), F.count_if(~keyed).alias("unkeyed"))
        gone = listings.join(ids.where(keyed), "food_id", "left_semi").agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("q"), F.count("quantity").alias("n")
        )
        return (*new.first(), *gone.first())

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            seen = removed_by(batch)
        finally:
            batch.unpersist()
        if epoch_id:
            before = spark.read.schema(TOTALS).parquet(f"{totals}/epoch={epoch_id - 1}").first()
            seen = tuple(a + b for a, b in zip(before, seen, strict=True))
        spark.createDataFrame([seen], TOTALS).write.mode("overwrite").parquet(f"{totals}/epoch={epoch_id}")
        written.append(f"{totals}/epoch={epoch_id}")
        while len(written) > 2:  # a replayed trigger needs the total before its own
            remove_written(spark, written.pop(0))
        new, unkeyed, q, n = seen
        if unkeyed:
            publish(None)
        elif not new:
            publish(base["q"] + base["null_q"] if base["n"] + base["null_n"] else None)
        else:
            publish(base["q"] - q if base["n"] - n else None)

    return (
        first_completions.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName("available_quantity")
        .trigger(**_trigger(available_now, processing_time))
        .start()
    )


def stream_completed_claims_per_provider(
    claims: DataFrame, listings: DataFrame, providers: DataFrame, result: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Completed claims per provider name (``Name, SuccessfulClaims``)."""
    state = claim_counts_by(claims.where(F.col("status") == F.lit(COMPLETED)), "food_id")
    return _publish(state, lambda counts: completed_per_provider_name(counts, listings, providers),
                    result, checkpoint, "completed_claims_per_provider", available_now, processing_time)


def stream_claims_per_receiver(
    claims: DataFrame, receivers: DataFrame, result: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Claims of any status per receiver name (``Name, TotalClaims``)."""
    return _publish(claim_counts_by(claims, "receiver_id"), lambda counts: claims_per_receiver_name(counts, receivers),
                    result, checkpoint, "claims_per_receiver", available_now, processing_time)


def stream_claims_per_meal_type(
    claims: DataFrame, listings: DataFrame, result: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Claims of any status per listing meal type (``Meal_Type, NumberOfClaims``)."""
    return _publish(claim_counts_by(claims, "food_id"),
                    lambda counts: claims_per_attribute(counts, listings, "meal_type", "Meal_Type"),
                    result, checkpoint, "claims_per_meal_type", available_now, processing_time)


def stream_claims_per_food_name(
    claims: DataFrame, listings: DataFrame, result: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Claims of any status per listing food name (``Food_Name, NumberOfClaims``)."""
    return _publish(claim_counts_by(claims, "food_id"),
                    lambda counts: claims_per_attribute(counts, listings, "food_name", "Food_Name"),
                    result, checkpoint, "claims_per_food_name", available_now, processing_time)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The latest published result of a running analysis."""
    return read_published(spark, path)
