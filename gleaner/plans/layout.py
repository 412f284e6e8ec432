"""Stored tables in few files ordered by key.

A table that grows by small batches ends up in many files, each with keys of all sizes, so a
search for one key opens all of them. :func:`compact` rewrites it: every file then holds a
range of keys, named after its smallest one, and :func:`rows_of_key` opens that file alone,
along with batches appended since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import stored
from ..schemas import MANIFEST
from ..sources.files import names_in
from ..sources.store import TableStore
from ..tables import current_path

TARGET = 100_000
RANGE = "from_key"
NO_KEY = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of NULL


def _key_ranges(rows: DataFrame, key: str, target: int) -> DataFrame:
    """``_key`` and the smallest key of the file it goes to, for every key of ``rows``.

    A file takes the keys that begin within the same ``target`` rows of the ordered table; a
    key with more rows than that has a file of its own. The rows before each key are counted
    within ranges of keys first, then over the ranges, so that no task sees all keys.
    """
    counts = rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("n"))
    ordered = counts.repartitionByRange(F.asc_nulls_first("_key")).withColumn("part", F.spark_partition_id())
    ordered = stored(ordered, "keys-in-order")
    parts = ordered.groupBy("part").agg(F.sum("n").alias("rows"))
    parts = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("earlier"))
    within = Window.partitionBy("part").orderBy(F.asc_nulls_first("_key"))
    before = F.col("earlier") + F.sum("n").over(within) - F.col("n")
    large = F.when(F.col("n") > target, F.coalesce(F.col("_key").cast("string"), F.lit("")))
    dealt = ordered.join(parts, "part").select("_key", F.floor(before / target).alias("file"), large.alias("large"))
    dealt = stored(dealt, "keys-in-files")
    names = dealt.groupBy("file", "large").agg(F.min("_key").alias(RANGE))
    same = dealt["file"].eqNullSafe(names["file"]) & dealt["large"].eqNullSafe(names["large"])
    return dealt.join(names, same).select("_key", RANGE)


def compact(store: TableStore, table: str, key: str, target: int = TARGET) -> DataFrame:
    """Rewrite ``table`` into files of about ``target`` rows ordered by ``key``; returns
    ``FirstKey, LastKey, Rows`` of each.

    All rows of a key, NULL being one, share a file, and no two files' ranges overlap. Rows and
    columns stay as they are. A stop at any moment leaves the old table or the new one.
    """
    rows = store.read(table)
    ranges = stored(_key_ranges(rows, key, target), "key-ranges")
    dealt = rows.join(ranges, F.col(key).eqNullSafe(F.col("_key"))).select(*rows.columns, RANGE)
    if not ranges.isEmpty():
        store.replace(table, dealt.repartition(RANGE).sortWithinPartitions(RANGE, key), folders=RANGE)
    files = store.read(table).groupBy(F.input_file_name().alias("file"))
    return files.agg(F.min(key).alias("FirstKey"), F.max(key).alias("LastKey"), F.count("*").alias("Rows")).drop("file")


def compact_tables(store: TableStore, target: int = TARGET) -> DataFrame:
    """:func:`compact` for each stored table; returns ``Table, FirstKey, LastKey, Rows``."""
    files = None
    for spec in MANIFEST:
        new = compact(store, spec.name, spec.key, target).select(F.lit(spec.name).alias("Table"), "*")
        files = new if files is None else files.unionByName(new)
    return files


def rows_of_key(store: TableStore, table: str, key: str, value: int) -> DataFrame:
    """The rows of ``table`` whose ``key`` is ``value``, from the one file that may hold them
    and the batches appended since :func:`compact`; any other table is searched whole."""
    path = current_path(store.spark, store.root, table)
    names = [n for n in names_in(store.spark, path) if not n.startswith(("_SUCCESS", "_staging", "."))]
    ranges = [n for n in names if n.startswith(f"{RANGE}=")]
    if not ranges:
        return store.read(table).where(F.col(key) == value)
    first = {int(n.partition("=")[2]): n for n in ranges if not n.endswith(NO_KEY)}
    chosen = [first[max(k for k in first if k <= value)]] if any(k <= value for k in first) else ranges[:1]
    found = [f"{path}/{n}" for n in [*chosen, *(n for n in names if n not in ranges)]]
    return store.spark.read.option("recursiveFileLookup", "true").parquet(*found).where(F.col(key) == value)
