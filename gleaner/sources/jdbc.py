"""Relational databases as a source and a sink, through Spark's JDBC data source.

Credentials always come from the caller (``user`` and ``password`` arguments or a
properties mapping) and are passed straight to the driver; nothing here stores them.
The JDBC driver jar of the target database must be on the cluster's class path.

Writes run one database transaction per Spark partition, so a failed write can leave
some partitions written; use ``mode="overwrite"`` to repeat it cleanly, or append
into a staging table and swap it in on the database side.

Reads can be split into parallel ranges of a numeric column. Spark's range split puts
NULL values and values below ``lower_bound`` in the first part and values at or above
``upper_bound`` in the last, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..schemas import MANIFEST
from ..tables import Tables

MODES = {"append": "append", "replace": "overwrite", "overwrite": "overwrite"}


def connection_properties(
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """JDBC connection properties from caller-supplied credentials."""
    props = dict(extra or {})
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def write_jdbc(
    df: DataFrame, url: str, table: str, mode: str = "append",
    properties: Mapping[str, str] | None = None, batch_size: int = 10_000,
) -> None:
    """Write ``df`` to database ``table``, appending or replacing (``"replace"``)."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}")
    props = {"batchsize": str(batch_size), **dict(properties or {})}
    df.write.jdbc(url, table, mode=MODES[mode], properties=props)


def write_tables_jdbc(
    tables: Tables, url: str, mode: str = "append",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write the four stored tables to database tables of the same names, parents first."""
    for spec in MANIFEST:
        write_jdbc(tables.get(spec.name), url, spec.name, mode, properties)


def partition_options(
    column: str | None, lower_bound: int | None, upper_bound: int | None,
    num_partitions: int | None,
) -> dict[str, str]:
    """Spark's options for a range-split read, or none for a single-query read."""
    if column is None:
        return {}
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a split read needs lower_bound, upper_bound and num_partitions")
    if upper_bound <= lower_bound:
        upper_bound = lower_bound + 1
    return {
        "partitionColumn": column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(num_partitions),
    }


def read_options(
    url: str, table: str, properties: Mapping[str, str] | None = None, fetch_size: int = 10_000
) -> dict[str, str]:
    """Spark's options for reading ``table``; dates with a time keep having no zone."""
    return {
        "url": url,
        "dbtable": table,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
        **dict(properties or {}),
    }


def read_jdbc(
    spark: SparkSession, url: str, table: str,
    properties: Mapping[str, str] | None = None,
    column: str | None = None, lower_bound: int | None = None,
    upper_bound: int | None = None, num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read database ``table``, optionally split into ``num_partitions`` ranges of ``column``."""
    options = read_options(url, table, properties, fetch_size)
    split = partition_options(column, lower_bound, upper_bound, num_partitions)
    return spark.read.format("jdbc").options(**options, **split).load()
