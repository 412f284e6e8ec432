"""Intermediate tables, and the connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as a table.

    Later steps then read files instead of repeating the work, a lost executor costs no
    more than its running tasks, and Spark knows the real size when it picks a join.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, purpose: str) -> DataFrame:
    """The connected components of an undirected graph, as ``(node, component)``.

    ``edges`` has the integer columns ``a`` and ``b``. A component is named by its smallest
    node; nodes without an edge to another are not listed. Each round links every node to the
    smallest node next to it, first among its larger neighbours, then among its smaller ones,
    so that a component of any shape turns into a star within a few rounds. Minima are taken
    before the shuffle, and the joins can be split, so a node may have many neighbours.
    """
    low_first = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(low_first.distinct(), purpose)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        to_low = F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        edges = stored(edges.join(low, "a").select(to_low.alias("e")).select("e.*").where("a != b").distinct(), purpose)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
