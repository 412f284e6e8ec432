"""Combined views: several measures per city, provider name, receiver name or location.

They answer in one table what the numbered analyses answer separately, with the same
pairing rules (inner matches on non-NULL ids, repeats multiply, names merge), and they
aggregate before every join for the same reason: claims are the largest table and a few
donors and recipients are very hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import ranked
from ..schemas import COMPLETED
from ..tables import Tables, as_tables
from .analyses import (
    FOOD_CLAIMS,
    completed_by_food,
    food_claim_counts,
    receiver_quantity_sums,
    mean_of,
)

Source = "str | Tables"


def _is_completed() -> "F.Column":
    return F.col("status") == F.lit(COMPLETED)


PROVIDERS_AND_RECEIVERS_PER_CITY_SQL = """
SELECT City, CAST(SUM(p) AS BIGINT) AS NumberOfProviders, CAST(SUM(r) AS BIGINT) AS NumberOfReceivers
FROM (
  SELECT city AS City, CASE WHEN provider_id IS NULL THEN 0 ELSE 1 END AS p, 0 AS r FROM providers
  UNION ALL
  SELECT city AS City, 0 AS p, CASE WHEN receiver_id IS NULL THEN 0 ELSE 1 END AS r FROM receivers
) AS both_tables
GROUP BY City
"""


def providers_and_receivers_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Providers and receivers per city, 0 where a city has none of one kind.

    Both tables are tagged and unioned, then grouped once: one shuffle, and a NULL city
    forms a single group without a null-safe outer join.
    """
    t = as_tables(spark, source)
    p = t.providers.select(
        F.col("city").alias("City"),
        F.col("provider_id").isNotNull().cast("long").alias("p"),
        F.lit(0).cast("long").alias("r"),
    )
    r = t.receivers.select(
        F.col("city").alias("City"),
        F.lit(0).cast("long").alias("p"),
        F.col("receiver_id").isNotNull().cast("long").alias("r"),
    )
    return p.unionByName(r).groupBy("City").agg(
        F.sum("p").alias("NumberOfProviders"), F.sum("r").alias("NumberOfReceivers")
    )


PROVIDER_SCORECARD_SQL = """
WITH done AS (
  SELECT food_id, COUNT(claim_id) AS n FROM claims
  WHERE status = 'Completed' AND food_id IS NOT NULL GROUP BY food_id
)
SELECT p.name AS Name,
       COUNT(l.food_id) AS NumberOfListings,
       CAST(SUM(l.quantity) AS BIGINT) AS TotalQuantityDonated,
       CAST(COALESCE(SUM(d.n), 0) AS BIGINT) AS SuccessfulClaims
FROM food_listings l
JOIN providers p ON l.provider_id = p.provider_id
LEFT JOIN done d ON l.food_id = d.food_id
GROUP BY p.name
ORDER BY TotalQuantityDonated DESC NULLS LAST, Name ASC NULLS FIRST
"""


def provider_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Per provider name: listings, quantity listed and completed claims on them."""
    t = as_tables(spark, source)
    done_per_food = completed_by_food(t).select("food_id", F.col("n").alias("done"))
    per_provider = (
        t.food_listings.where(F.col("provider_id").isNotNull())
        .select("food_id", "provider_id", "quantity")
        .join(done_per_food, "food_id", "left")
        .groupBy("provider_id")
        .agg(
            F.count("food_id").alias("listings"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum(F.coalesce(F.col("done"), F.lit(0))).alias("done"),
        )
    )
    out = (
        per_provider.join(t.providers.select("provider_id", "name"), "provider_id")
        .groupBy(F.col("name").alias("Name"))
        .agg(
            F.sum("listings").alias("NumberOfListings"),
            F.sum("quantity").cast("bigint").alias("TotalQuantityDonated"),
            F.sum("done").cast("bigint").alias("SuccessfulClaims"),
        )
    )
    return ranked(out, "TotalQuantityDonated", "Name")


RECEIVER_SCORECARD_SQL = """
WITH q AS (
  SELECT food_id, SUM(quantity) AS q_sum, COUNT(quantity) AS q_count
  FROM food_listings WHERE food_id IS NOT NULL GROUP BY food_id
)
SELECT r.name AS Name,
       COUNT(c.claim_id) AS TotalClaims,
       COUNT(CASE WHEN c.status = 'Completed' THEN c.claim_id END) AS CompletedClaims,
       CASE WHEN SUM(q.q_count) > 0 THEN CAST(SUM(q.q_sum) AS DOUBLE) / SUM(q.q_count) END
         AS AverageQuantityClaimed
FROM claims c
JOIN receivers r ON c.receiver_id = r.receiver_id
LEFT JOIN q ON c.food_id = q.food_id
GROUP BY r.name
ORDER BY TotalClaims DESC NULLS LAST, Name ASC NULLS FIRST
"""


def receiver_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Per receiver name: claims of any status, completed claims, mean quantity claimed."""
    t = as_tables(spark, source)
    claims = (
        t.claims.where(F.col("receiver_id").isNotNull())
        .groupBy("receiver_id")
        .agg(
            F.count("claim_id").alias("claims"),
            F.count(F.when(_is_completed(), F.col("claim_id"))).alias("completed"),
        )
    )
    # Counted apart from the quantities, which a listing on several rows multiplies.
    per_receiver = claims.join(receiver_quantity_sums(t), "receiver_id", "left")
    per_name = (
        per_receiver.join(t.receivers.select("receiver_id", "name"), "receiver_id")
        .groupBy(F.col("name").alias("Name"))
        .agg(
            F.sum("claims").alias("TotalClaims"),
            F.sum("completed").alias("CompletedClaims"),
            F.sum("q_sum").alias("q_sum"),
            F.sum("q_count").alias("q_count"),
        )
    )
    out = per_name.select(
        "Name", "TotalClaims", "CompletedClaims",
        mean_of("q_sum", "q_count").alias("AverageQuantityClaimed"),
    )
    return ranked(out, "TotalClaims", "Name")


CLAIMS_PER_LOCATION_SQL = """
SELECT l.location AS Location,
       COUNT(c.claim_id) AS NumberOfClaims,
       COUNT(CASE WHEN c.status = 'Completed' THEN c.claim_id END) AS CompletedClaims
FROM claims c JOIN food_listings l ON c.food_id = l.food_id
GROUP BY l.location
ORDER BY NumberOfClaims DESC NULLS LAST, Location ASC NULLS FIRST
"""


def claims_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Demand per listing location: claims of any status and completed claims, most first."""
    t = as_tables(spark, source)
    if t.has_summary(FOOD_CLAIMS):
        per_food = (
            food_claim_counts(t).where(F.col("food_id").isNotNull())
            .select("food_id", F.col("n").alias("claims"), F.col("done").alias("completed"))
        )
    else:
        per_food = (
            t.claims.where(F.col("food_id").isNotNull())
            .groupBy("food_id")
            .agg(
                F.count("claim_id").alias("claims"),
                F.count(F.when(_is_completed(), F.col("claim_id"))).alias("completed"),
            )
        )
    out = (
        per_food.join(t.food_listings.select("food_id", "location"), "food_id")
        .groupBy(F.col("location").alias("Location"))
        .agg(F.sum("claims").alias("NumberOfClaims"), F.sum("completed").alias("CompletedClaims"))
    )
    return ranked(out, "NumberOfClaims", "Location")
