"""Claim activity over time: the current state of each claim, and demand per day.

A claim id recurs in a later row when its status changes, so the claims table is a log
of states. :func:`latest_claim_status` reduces it to one row per claim id with a plain
grouped maximum, which Spark aggregates partially on each task before the shuffle, so a
claim id repeated on many rows costs one partial row per task. (The maximum is over a
struct, so Spark runs it as a sort-based aggregate: spill-safe, and unlike a window
ranking it never gathers one hot claim id into a single task.) :func:`daily_claims`
counts claims and completions per calendar day of their timestamp; late rows simply
land on their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import COMPLETED
from ..tables import Tables, as_tables

LATEST_CLAIM_STATUS_SQL = """
SELECT claim_id, food_id, receiver_id, status, timestamp
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY claim_id
    ORDER BY timestamp DESC NULLS LAST, status DESC NULLS LAST,
             food_id DESC NULLS LAST, receiver_id DESC NULLS LAST) AS rn
  FROM claims WHERE claim_id IS NOT NULL
) AS ranked_rows
WHERE rn = 1
"""


def latest_claim_status(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """One row per non-NULL claim_id: its row with the latest timestamp.

    Ties on the timestamp are broken by the greatest status, then food_id, then
    receiver_id, so the answer is deterministic; a row with a timestamp beats one
    without. Output has the claims columns.
    """
    claims = as_tables(spark, source).claims
    latest = (
        claims.where(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.max(F.struct("timestamp", "status", "food_id", "receiver_id")).alias("s"))
    )
    return latest.select(
        "claim_id", "s.food_id", "s.receiver_id", "s.status", "s.timestamp"
    )


DAILY_CLAIMS_SQL = """
SELECT CAST(timestamp AS DATE) AS Day,
       COUNT(claim_id) AS NumberOfClaims,
       COUNT(CASE WHEN status = 'Completed' THEN claim_id END) AS CompletedClaims
FROM claims
GROUP BY CAST(timestamp AS DATE)
ORDER BY Day ASC NULLS FIRST
"""


def daily_claims(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Claims (non-NULL claim_id) and completed claims per day of the claim timestamp.

    Rows without a timestamp form one group with Day NULL, listed first; days ascend.
    """
    claims = as_tables(spark, source).claims
    out = claims.groupBy(F.to_date("timestamp").alias("Day")).agg(
        F.count("claim_id").alias("NumberOfClaims"),
        F.count(F.when(F.col("status") == F.lit(COMPLETED), F.col("claim_id"))).alias(
            "CompletedClaims"),
    )
    return out.orderBy(F.col("Day").asc_nulls_first())


# Canonical claim statuses by their trimmed, lower-cased spelling.
STATUS_SPELLINGS: dict[str, str] = {
    "completed": "Completed",
    "pending": "Pending",
    "cancelled": "Cancelled",
    "canceled": "Cancelled",
}

NORMALIZED_STATUS_SHARE_SQL = """
WITH c AS (
  SELECT status,
         CASE lower(trim(status))
           WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending'
           WHEN 'cancelled' THEN 'Cancelled' WHEN 'canceled' THEN 'Cancelled'
           ELSE trim(status) END AS canonical
  FROM claims
)
SELECT canonical AS "Status",
       CAST(COUNT(*) AS DOUBLE) * 100.0 / (SELECT COUNT(*) FROM claims) AS Percentage,
       COUNT(DISTINCT status) AS Variants
FROM c
GROUP BY canonical
"""


def normalized_status(status: "F.Column") -> "F.Column":
    """The canonical status: known spellings by their trimmed lower-case form, others
    trimmed; NULL stays NULL."""
    key = F.lower(F.trim(status))
    out = F.trim(status)
    for spelling, canonical in reversed(list(STATUS_SPELLINGS.items())):
        out = F.when(key == F.lit(spelling), F.lit(canonical)).otherwise(out)
    return out


def normalized_status_share(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each status's share of all claims after merging spelling variants, in percent.

    'completed', ' Completed' and 'COMPLETED' count as Completed, 'Canceled' as
    Cancelled; ``Variants`` is how many raw spellings were merged into the status (NULL
    status is its own group with 0 variants). Shows how far the exact shares understate
    each outcome. The raw statuses are grouped first (a handful of rows), then merged.
    """
    claims = as_tables(spark, source).claims
    raw = claims.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    merged = raw.groupBy(normalized_status(F.col("status")).alias("Status")).agg(
        F.sum("n").alias("n"), F.count("status").alias("Variants"))
    total = merged.select(F.sum("n")).scalar()
    return merged.select(
        "Status", (F.col("n") * F.lit(100.0) / total).alias("Percentage"), "Variants")


CLAIM_STATUS_HISTORY_SQL = """
SELECT claim_id,
       ROW_NUMBER() OVER steps AS step,
       status, timestamp,
       LAG(status) OVER steps AS previous_status
FROM (SELECT DISTINCT claim_id, status, timestamp FROM claims WHERE claim_id IS NOT NULL)
WINDOW steps AS (PARTITION BY claim_id ORDER BY timestamp NULLS FIRST, status NULLS FIRST)
"""


def claim_status_history(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """The numbered states of every claim id by time, each with the status before it.

    Repeated rows are merged before the shuffle, so a claim id takes as many rows as it has
    different states. States without a time come first; late rows stand where their time
    puts them, so an auditor sees what happened rather than what arrived.
    """
    claims = as_tables(spark, source).claims
    states = claims.where(F.col("claim_id").isNotNull()).select("claim_id", "status", "timestamp").distinct()
    steps = Window.partitionBy("claim_id").orderBy(
        F.col("timestamp").asc_nulls_first(), F.col("status").asc_nulls_first()
    )
    return states.select(
        "claim_id",
        F.row_number().over(steps).cast("bigint").alias("step"),
        "status",
        "timestamp",
        F.lag("status").over(steps).alias("previous_status"),
    )
