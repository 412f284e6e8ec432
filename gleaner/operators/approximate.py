"""Approximate heavy hitters: the most claimed food names and receivers, and status shares.

These answer "who and what dominates demand" in one pass over the claims, without a
shuffle on the grouping key. Each task builds a frequent-items sketch (Spark's
``approx_top_k``, a mergeable Misra-Gries style summary) over its rows; sketches of
bounded size are merged into one. The error of every estimate is at most
``3.5 / map_size`` of the rows counted, where the sketch's map size is a power of two no
smaller than the number of tracked items, and every item above that share is kept. The dimension join
that attaches names is an ordinary equi-join: broadcast when the dimension measures
small, so the claims are never shuffled, and sort-merge otherwise.

NULL labels are counted exactly in the same pass and replace the sketch's own NULL entry.

Bounds used here (N is the number of counted pairs or rows):

* food names: all names with at least 1% of N appear, estimates within 0.1% of N;
* receivers: all names with at least 0.1% of N appear, estimates within 0.01% of N;
* statuses: all statuses with at least 1% appear, shares within 0.5 percentage points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import ranked
from ..tables import Tables, as_tables

# (items returned, items tracked) per report. Returned items cover every label above
# the reporting share even after estimation error; tracked items set the error bound.
FOOD_NAME_SKETCH = (200, 10_000)
RECEIVER_SKETCH = (2_000, 100_000)
STATUS_SKETCH = (200, 10_000)


def top_items(rows: DataFrame, label: str, size: tuple[int, int]) -> DataFrame:
    """``(item, count, total)`` for the heavy values of ``label``, NULL counted exactly.

    One aggregate produces the sketch, the exact NULL count and the total; the NULL
    entry is appended to the sketch's items in the same row, so the rows are read once.
    """
    k, tracked = size
    item_type = rows.schema[label].dataType
    summary = rows.agg(
        F.call_function("approx_top_k", F.col(label), F.lit(k), F.lit(tracked)).alias("top"),
        F.count_if(F.col(label).isNull()).alias("nulls"),
        F.count(F.lit(1)).alias("total"),
    )
    entry = "struct<item: %s, count: bigint>" % item_type.simpleString()
    keyed = F.filter(F.col("top"), lambda e: e["item"].isNotNull())
    keyed = F.transform(keyed, lambda e: F.struct(
        e["item"].cast(item_type).alias("item"), e["count"].cast("bigint").alias("count")))
    null_entry = F.when(
        F.col("nulls") > 0,
        F.array(F.struct(F.lit(None).cast(item_type).alias("item"),
                         F.col("nulls").cast("bigint").alias("count"))),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    return summary.select(F.inline(F.concat(keyed, null_entry)), "total")


def approx_claims_per_food_name(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Estimated claims of the most claimed food names (``Food_Name, EstimatedClaims``)."""
    t = as_tables(spark, source)
    pairs = (
        t.claims.where(F.col("claim_id").isNotNull() & F.col("food_id").isNotNull())
        .select("food_id")
        .join(t.food_listings.select("food_id", "food_name"), "food_id")
    )
    top = top_items(pairs, "food_name", FOOD_NAME_SKETCH)
    out = top.select(F.col("item").alias("Food_Name"),
                     F.col("count").cast("bigint").alias("EstimatedClaims"))
    return ranked(out, "EstimatedClaims", "Food_Name")


def approx_claims_per_receiver(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Estimated claims of the receivers that claim most, by name (``Name, EstimatedClaims``)."""
    t = as_tables(spark, source)
    pairs = (
        t.claims.where(F.col("claim_id").isNotNull() & F.col("receiver_id").isNotNull())
        .select("receiver_id")
        .join(t.receivers.select("receiver_id", "name"), "receiver_id")
    )
    top = top_items(pairs, "name", RECEIVER_SKETCH)
    out = top.select(F.col("item").alias("Name"),
                     F.col("count").cast("bigint").alias("EstimatedClaims"))
    return ranked(out, "EstimatedClaims", "Name")


def approx_claim_status_share(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Estimated share of claims per status in percent (``Status, Percentage``)."""
    claims = as_tables(spark, source).claims.select("status")
    top = top_items(claims, "status", STATUS_SKETCH)
    return top.select(
        F.col("item").alias("Status"),
        (F.col("count") * F.lit(100.0) / F.col("total")).alias("Percentage"),
    )
