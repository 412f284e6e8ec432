"""Precompute the dashboard: every numbered analysis written as its own table.

A front end then reads small finished tables instead of running joins over the claims
on every page view. Each result is written aside and then takes the place of the previous
one, so a refresh that fails leaves the old table readable. Files have no order among each
other; :func:`read_dashboard_table` returns a ranked analysis in its order. Rows written are
counted in the same pass as the write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.ordering import ranked
from ..operators.analyses import FOOD_CLAIMS, food_claim_counts
from ..sources.store import TableStore
from ..tables import Tables, as_tables
from .catalog import ANALYSES, get_analysis, run_analysis

REFRESH_SCHEMA = T.StructType([
    T.StructField("Position", T.IntegerType(), False),
    T.StructField("Analysis", T.StringType(), False),
    T.StructField("Rows", T.LongType(), False),
])


def refresh_dashboard_tables(
    spark: SparkSession, source: "str | Tables", target: str, parallel: int = 4
) -> DataFrame:
    """Write each analysis (with its defaults) to ``<target>/<analysis>.parquet``.

    Returns one row per analysis: Position, Analysis and Rows written. The four stored
    tables are opened once and shared by all thirteen jobs, and up to ``parallel`` of
    them run at the same time so small analyses do not leave the cluster idle. Needs
    the session's checkpoint folder (``spark.checkpoint.dir``).
    """
    t = as_tables(spark, source)
    # The per-food_id claim summary feeds five of the analyses; checkpointing it (to the
    # cluster's checkpoint folder) scans and shuffles the claims once for all of them.
    t = t.with_summaries(**{FOOD_CLAIMS: food_claim_counts(t).checkpoint()})

    store = TableStore(spark, target)

    def write(a) -> tuple[int, str, int]:
        return a.position, a.name, store.replace(a.name, run_analysis(spark, t, a.name))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        done = list(pool.map(write, ANALYSES))
    return spark.createDataFrame(done, REFRESH_SCHEMA)


def read_dashboard_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table that :func:`refresh_dashboard_tables` wrote to ``target``, most first if the
    analysis is a ranking."""
    table = TableStore(spark, target).read(name)
    label, *measures = table.columns
    return ranked(table, measures[0], label) if get_analysis(name).ordered else table
