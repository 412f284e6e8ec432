"""Claims by several dimensions at once, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables, as_tables

CLAIMS_BY_DIMENSIONS_SQL = """
SELECT location AS "Location", food_type AS "Food_Type", meal_type AS "Meal_Type", status AS "Status",
       GROUPING(location, food_type, meal_type, status)::INTEGER AS "Subtotal",
       COUNT(claim_id) AS "NumberOfClaims"
FROM claims JOIN food_listings USING (food_id)
GROUP BY CUBE (location, food_type, meal_type, status)
HAVING COUNT(*) > 0
"""


def claims_by_dimensions(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Claims per location, food type, meal type and status, and per every subset of the four.

    ``Subtotal`` adds up 8, 4, 2 and 1 for the dimensions that a row sums over, which tells its
    NULL there from a missing value. Claims are counted per listing and status before they
    meet the listings, and per combination before the subtotals, which therefore cost little.
    """
    t = as_tables(spark, source)
    claims = t.claims.where("food_id is not null").groupBy("food_id", "status").agg(F.count("claim_id").alias("n"))
    dims = [F.col("location").alias("Location"), F.col("food_type").alias("Food_Type"),
            F.col("meal_type").alias("Meal_Type"), F.col("status").alias("Status")]
    cells = claims.join(t.food_listings, "food_id").groupBy(*dims).agg(F.sum("n").alias("n"))
    return cells.cube("Location", "Food_Type", "Meal_Type", "Status").agg(
        F.grouping_id().cast("int").alias("Subtotal"), F.sum("n").alias("NumberOfClaims")
    )
