"""Listing browser: the city choices and the listings at the chosen cities.

The filters are Column expressions with bound literals, so any text (apostrophes
included) is safe, and they reach the Parquet scan as pushed predicates. None of these
views shuffles except the sorted city list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LISTING_DISPLAY_NAMES
from ..tables import Tables, as_tables


def listing_view(listings: DataFrame) -> DataFrame:
    """The nine listing columns under their capitalised names, rows unchanged."""
    return listings.select(*[F.col(k).alias(v) for k, v in LISTING_DISPLAY_NAMES.items()])


def in_cities(listings: DataFrame, cities: Sequence[str | None]) -> DataFrame:
    """Rows whose location equals one of ``cities``; every row when none is given.

    A NULL element matches nothing, a NULL location never matches, duplicates are harmless.
    """
    chosen = list(dict.fromkeys(cities))
    if not chosen:
        return listings
    return listings.where(F.col("location").isin(chosen))


def city_options(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Distinct provider cities in binary ascending order, NULL first.

    These are the choices offered to the listing filter, although the filter tests the
    listing's location, not the provider's city.
    """
    p = as_tables(spark, source).providers
    return p.select(F.col("city").alias("City")).distinct().orderBy(F.col("City").asc_nulls_first())


DEFAULT_CITY = "New York"


def all_listings(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Every listing row, repeats and NULLs kept."""
    return listing_view(as_tables(spark, source).food_listings)


def listings_in_city(
    spark: SparkSession, source: "str | Tables", city: str | None = DEFAULT_CITY
) -> DataFrame:
    """Listing rows whose location equals ``city`` exactly."""
    fl = as_tables(spark, source).food_listings
    return listing_view(fl.where(F.col("location") == F.lit(city)))


def listings_in_cities(
    spark: SparkSession, source: "str | Tables", cities: Sequence[str | None] = ()
) -> DataFrame:
    """Listing rows at any of ``cities``; all listings when the choice is empty."""
    fl = as_tables(spark, source).food_listings
    return listing_view(in_cities(fl, cities))
