"""Claims to expect per city in the coming two weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables, as_tables
from .graph import stored

DAYS = 14
PAST = 56  # eight weeks, so that every weekday counts equally often


def demand_forecast(spark: SparkSession, source: "str | Tables", first_day: date | None = None) -> DataFrame:
    """``Location, Day, ExpectedClaims`` for :data:`DAYS` days from ``first_day``.

    A location is expected to go on with its mean of the :data:`PAST` days before, times how
    busy that weekday was over all locations, since a single one has too few claims to tell.
    Only claims before ``first_day`` are used; every location that had any is listed. By
    default the forecast covers the last two weeks of the claims, to be compared with them.
    A claim counts for each listing row of its id, as in the claims per location.
    """
    t = as_tables(spark, source)
    if first_day is None:
        latest = t.claims.agg(F.max(F.to_date("timestamp"))).first()[0]
        first_day = latest and latest - timedelta(days=DAYS - 1)
    start = F.lit(first_day).cast("date")
    day = F.to_date("timestamp")
    weekday = F.when(day >= F.date_sub(start, PAST), F.weekday(day)).alias("weekday")
    per_listing = t.claims.where((day < start) & F.col("claim_id").isNotNull()).groupBy("food_id", weekday).agg(F.count("*").alias("n"))
    located = per_listing.join(t.food_listings.select("food_id", F.col("location").alias("Location")), "food_id")
    counts = stored(located.groupBy("Location", "weekday").agg(F.sum("n").alias("n")), "claims-by-weekday")

    recent = F.coalesce(F.sum(F.when(F.col("weekday").isNotNull(), F.col("n"))), F.lit(0))
    means = counts.groupBy("Location").agg((recent / PAST).alias("mean"))
    weekdays = counts.where("weekday is not null").groupBy("weekday").agg(F.sum("n").alias("n"))
    total = counts.where("weekday is not null").agg(F.sum("n").alias("total"))
    busy = weekdays.select("weekday", (7 * F.col("n") / total.scalar()).alias("busy"))
    days = means.select("Location", "mean", F.explode(F.sequence(start, F.date_add(start, DAYS - 1))).alias("Day"))
    expected = days.withColumn("weekday", F.weekday("Day")).join(busy, "weekday", "left")
    return expected.select("Location", "Day", (F.col("mean") * F.coalesce("busy", F.lit(0.0))).alias("ExpectedClaims"))
