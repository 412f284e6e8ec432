"""Listings that expired without any claim, reported while listings and claims both arrive.

Claims may come up to :data:`LATE_DAYS` days after later ones, so a listing is reported once
the latest claim is that much past its expiry date. Until then it waits in a table of open
listings, which each trigger writes anew: without the listings claimed in time and those
reported. Claims are not kept at all, since a listing comes no later than the claims on it.

To report the last listings of streams that have ended, let the claims end with one more row
dated :func:`closing_time`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import FOOD_LISTINGS
from ..sources.files import path_exists
from ..sources.store import remove_written

LATE_DAYS = 45


def closing_time(latest: datetime) -> datetime:
    """When a claim has to be dated to have everything reported that expired before the day
    of ``latest``."""
    return datetime(latest.year, latest.month, latest.day) + timedelta(days=LATE_DAYS)


def stream_unclaimed_listings(
    listings: DataFrame, claims: DataFrame, result: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Write every expired listing that nobody claimed in time to ``result``, once.

    A claim of any status counts if it was made before the end of the expiry date. Listings
    without an expiry date never expire; repeated listings are each reported. A trigger that
    is replayed after a stop writes the same rows to the same place.
    """
    spark = listings.sparkSession
    written: list[str] = []
    columns = FOOD_LISTINGS.column_names
    listed = listings.select("food_id", F.struct(*columns).alias("listing"), F.lit(None).cast("timestamp_ntz").alias("claimed"))
    events = listed.unionByName(claims.select("food_id", F.col("timestamp").alias("claimed")), allowMissingColumns=True)

    def write(batch: DataFrame, epoch_id: int) -> None:
        here, before = (f"{checkpoint}/open-listings/epoch={n}" for n in (epoch_id, epoch_id - 1))
        batch.persist()
        try:
            waiting = batch.where("listing.expiry_date is not null").select("listing.*")
            latest = batch.agg(F.max("claimed").alias("latest"))
            if epoch_id:
                waiting = waiting.unionByName(spark.read.schema(FOOD_LISTINGS.schema).parquet(f"{before}/rows"))
                latest = latest.unionByName(spark.read.schema("latest timestamp_ntz").parquet(f"{before}/latest"))
            latest = latest.agg(F.max("latest").alias("latest"))
            latest.write.mode("overwrite").parquet(f"{here}/latest")
            day = latest.select(F.to_date("latest")).first()[0]
            first_claims = batch.where("claimed is not null").groupBy("food_id").agg(F.min(F.to_date("claimed")).alias("claimed"))
            in_time = (waiting["food_id"] == first_claims["food_id"]) & (first_claims["claimed"] <= waiting["expiry_date"])
            unclaimed = waiting.join(first_claims, in_time, "left_anti").select(*columns)
            over = F.lit(False) if day is None else F.col("expiry_date") < F.lit(day - timedelta(days=LATE_DAYS))
            unclaimed.where(over).write.mode("overwrite").parquet(f"{result}/epoch={epoch_id}")
            unclaimed.where(~over).write.mode("overwrite").parquet(f"{here}/rows")
        finally:
            batch.unpersist()
        written.append(here)
        while len(written) > 2:  # a replayed trigger needs the listings before its own
            remove_written(spark, written.pop(0))

    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}
    return (
        events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .queryName("unclaimed_listings").trigger(**trigger).start()
    )


def read_unclaimed(spark: SparkSession, result: str) -> DataFrame:
    """The listings reported so far."""
    if not path_exists(spark, result):
        return spark.createDataFrame([], FOOD_LISTINGS.schema)
    return spark.read.schema(FOOD_LISTINGS.schema).option("recursiveFileLookup", "true").parquet(result)
