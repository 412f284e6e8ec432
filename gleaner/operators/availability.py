"""Which listings are still available: those with no completed claim.

"Available" follows SQL ``food_id NOT IN (food_ids of completed claims)`` with its
three-valued logic:

* if any completed claim has a NULL food_id, nothing is available;
* otherwise a listing is available when its food_id is present and on no completed claim;
* a listing with a NULL food_id is available only when there are no completed claims.

Spark's own ``NOT IN`` plans a null-aware anti join that always broadcasts the subquery,
which does not scale with the claims table. Here the completed food_ids are reduced to
distinct keys with a map-side partial aggregate, the listings are anti-joined against
them (sort-merge or broadcast, as measured sizes allow), and the NULL rules are applied
with one scalar flag, a global aggregate over the completed claims computed once as a
scalar subquery. Expiry dates are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import ranked
from ..schemas import COMPLETED
from ..tables import Tables, as_tables
from .listings import in_cities, listing_view

# Values of the scalar flag computed from the completed claims.
_NO_COMPLETED = 0  # every listing qualifies, NULL food_id included
_ALL_KEYED = 1  # listings with a present food_id on no completed claim qualify
_SOME_UNKEYED = 2  # a completed claim lacks a food_id: nothing qualifies


def _null_rule_flag(done: DataFrame) -> "F.Column":
    """Scalar flag of the NOT IN rules from completed claims, or their food_id groups."""
    return done.select(
        F.when(F.count(F.lit(1)) == 0, F.lit(_NO_COMPLETED))
        .when(F.max(F.col("food_id").isNull().cast("int")) == 1, F.lit(_SOME_UNKEYED))
        .otherwise(F.lit(_ALL_KEYED))
    ).scalar()


def _apply(listings: DataFrame, done_ids: DataFrame, flag) -> DataFrame:
    kept = listings.join(done_ids, "food_id", "left_anti")
    return kept.where(
        (flag == F.lit(_NO_COMPLETED))
        | ((flag == F.lit(_ALL_KEYED)) & F.col("food_id").isNotNull())
    ).select(*listings.columns)


def available_from_groups(listings: DataFrame, done: DataFrame) -> DataFrame:
    """Listing rows available given ``done``, the completed claims grouped by food_id."""
    done_ids = done.where(F.col("food_id").isNotNull()).select("food_id")
    return _apply(listings, done_ids, _null_rule_flag(done))


def available_rows(t: Tables) -> DataFrame:
    """Available listing rows with the stored column names.

    With a precomputed per-food_id claim summary (as the dashboard refresh provides),
    both the anti join's right side and the flag read it. Otherwise the flag is a
    global aggregate over the completed claims (partial per task, no shuffle by key)
    and the right side is their distinct non-NULL food_ids: one shuffle of claims.
    """
    from .analyses import FOOD_CLAIMS, food_claim_counts

    if t.has_summary(FOOD_CLAIMS):
        done = food_claim_counts(t).where(F.col("done_rows") > 0).select("food_id")
        return available_from_groups(t.food_listings, done)
    done = t.claims.where(F.col("status") == F.lit(COMPLETED)).select("food_id")
    done_ids = done.where(F.col("food_id").isNotNull()).distinct()
    return _apply(t.food_listings, done_ids, _null_rule_flag(done))


def available_listings(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """The available listing rows, unchanged, under the capitalised listing names."""
    return listing_view(available_rows(as_tables(spark, source)))


def available_quantity_per_location(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Available quantity and listing count per location, largest quantity first."""
    rows = available_rows(as_tables(spark, source))
    out = rows.groupBy(F.col("location").alias("Location")).agg(
        F.sum("quantity").cast("bigint").alias("TotalAvailableQuantity"),
        F.count("food_id").alias("NumberOfListings"),
    )
    return ranked(out, "TotalAvailableQuantity", "Location")


def available_listings_in_cities(
    spark: SparkSession, source: "str | Tables", cities: "list[str] | tuple[str, ...]" = ()
) -> DataFrame:
    """Available listings at any of ``cities``; all available listings when it is empty."""
    rows = available_rows(as_tables(spark, source))
    return listing_view(in_cities(rows, cities))


def expiring_available_listings(
    spark: SparkSession, source: "str | Tables", days: int = 7, as_of=None
) -> DataFrame:
    """Available listings whose expiry date falls within ``days`` days from ``as_of``.

    This is the pickup list: food nobody has collected yet that will soon be wasted.
    ``as_of`` defaults to the day of the latest claim, so the list follows the data
    rather than the clock; it is computed once as a scalar subquery. Rows come soonest
    first (ties by listing id) with ``DaysLeft``, the days from ``as_of`` to expiry.
    Listings without an expiry date are not included.
    """
    t = as_tables(spark, source)
    if as_of is None:
        day = t.claims.agg(F.max(F.to_date("timestamp"))).scalar()
    else:
        day = F.lit(as_of).cast("date")
    rows = available_rows(t).where(
        (F.col("expiry_date") >= day) & (F.col("expiry_date") <= F.date_add(day, days))
    )
    out = listing_view(rows).withColumn(
        "DaysLeft", F.datediff(F.col("Expiry_Date"), day).cast("int"))
    return out.orderBy(F.col("Expiry_Date").asc(), F.col("Food_ID").asc_nulls_first())
