"""How many different receivers a city's claims come from, for any period.

Distinct receivers can't be added up over days, but sketches of them can be merged. One small
sketch (HyperLogLog) per day and city is stored; a period is answered from those of its days,
without reading claims again. New and late claims are added as further sketches of their days.
Adding the same claims twice changes nothing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.store import TableStore
from ..tables import Tables, as_tables

SUMMARIES = "receiver_reach"
PERIOD = 90
PRECISION = 13  # a standard error of about 1 %, at most 8 KB a sketch


def daily_reach(claims: DataFrame, receivers: DataFrame) -> DataFrame:
    """``day, known, City, receivers``: a sketch of the receivers with claims on each day.

    A receiver with several cities counts in each; NULL is a city. Claims by nobody known are
    kept apart (``known`` is false), so that the summaries tell the latest day of all claims.
    """
    made = claims.where("timestamp is not null").select(F.to_date("timestamp").alias("day"), "receiver_id").distinct()
    cities = receivers.where("receiver_id is not null").select("receiver_id", F.col("city").alias("City"), F.lit(True).alias("known"))
    placed = made.join(cities.distinct(), "receiver_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    return placed.groupBy("day", "known", "City").agg(F.hll_sketch_agg("receiver_id", PRECISION).alias("receivers"))


def add_claims(store: TableStore, claims: DataFrame, receivers: DataFrame) -> None:
    """Add ``claims``, new or late, to the summaries kept in ``store``."""
    new = daily_reach(claims, receivers)
    if store.exists(SUMMARIES):
        store.append(SUMMARIES, new)
    else:
        store.replace(SUMMARIES, new)


def reach_between(store: TableStore, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """``City, Receivers``: about how many receivers made claims from ``first_day`` to
    ``last_day``; by default in the :data:`PERIOD` days up to the latest claim."""
    days = store.read(SUMMARIES)
    last_day = last_day or days.agg(F.max("day")).first()[0]
    if last_day is None:
        return days.select("City", F.lit(0).cast("bigint").alias("Receivers")).limit(0)
    first_day = first_day or last_day - timedelta(days=PERIOD - 1)
    merged = days.where(F.col("known") & F.col("day").between(first_day, last_day)).groupBy("City")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("receivers")).alias("Receivers"))


def receiver_reach(
    spark: SparkSession, source: "str | Tables", first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """:func:`reach_between` from summaries of all claims of ``source``, written to the shared
    work folder."""
    tables = as_tables(spark, source)
    store = TableStore(spark, work_dir(spark, "reach"))
    add_claims(store, tables.claims, tables.receivers)
    return reach_between(store, first_day, last_day)
