"""Key and reference checks that return the offending data.

Parquet tables enforce no primary or foreign keys, so the rules the schema declares are
checked as distributed jobs:

* :func:`key_check` - keys of an upload batch that are NULL, repeated in the batch, or
  already stored;
* :func:`orphans` - rows whose non-NULL reference has no parent row;
* :func:`integrity_report` - counts of every violation in the stored tables.

Scale: each check is a grouped aggregate or an anti/semi join on the key. Parent and
stored keys are counted per value before the shuffle where only counts are wanted; where rows are
returned, the child meets the plain parent keys, so that adaptive execution can split a
reference that a third of the rows share. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_key, too_long
from ..schemas import CLAIMS, FOOD_LISTINGS, MANIFEST, PROVIDERS, RECEIVERS, TEXT
from ..schemas import TableSpec
from ..session import broadcast_limit
from ..tables import Tables, as_tables, table_path
from .conform import column_sql, missing_sql, trim_sql


def distinct_keys(df: DataFrame, column: str, alias: str = "_key") -> DataFrame:
    """Distinct non-NULL values of ``column``."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias)).distinct()


# Sorting so many keys takes a task some tens of megabytes.
KEYS_PER_TASK = 250_000

# Fewer keys than these are left for Spark to broadcast, if the session's limit allows it.
KEYS_TO_HASH = 500_000

# What a key and a flag beside it count towards that limit.
KEY_BYTES = 24


def hashed(keys: DataFrame, rows: int) -> DataFrame:
    """``keys``, of which there are up to ``rows``, for the right side of a join.

    If they are too many to broadcast, each task keeps its part of them in a hash table. The rows
    that they meet then stream past, where Spark would otherwise sort both sides, and each sort
    takes a task at least one memory page of up to 64 MB. The keys must be distinct, so that no
    part outgrows the others.
    """
    few = min(KEYS_TO_HASH, broadcast_limit(keys.sparkSession) // KEY_BYTES)
    return keys.hint("shuffle_hash") if rows > few else keys


def keys_found_in(
    keys: DataFrame, key: str, big: DataFrame, big_column: str, big_rows: int = 0, key_rows: int = 0
) -> DataFrame:
    """Distinct values of ``keys[key]`` that occur in ``big[big_column]``.

    Written for a small ``keys`` (an upload batch) and a large ``big`` (a stored table):
    the large side is the streamed side of a semi join whose build side is the batch's
    keys, so when the keys measure small Spark broadcasts them and the stored table is
    only scanned, never shuffled. Otherwise it is a sort-merge semi join, as usual.

    Adaptive execution merges the parts of such a join by their compressed size, and keys
    compress so well that a task may get millions. Callers that know how many rows ``big`` and
    ``keys`` have pass them as ``big_rows`` and ``key_rows``; a large join then has parts that stay
    as they are, and many keys are :func:`hashed` instead of sorted.
    """
    candidates = keys.where(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()
    rows = max(big_rows, key_rows)
    if rows > 10 * KEYS_PER_TASK:
        # more parts than the session's usual number, or Spark would leave out this step
        usual = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        candidates = candidates.repartition(usual + rows // KEYS_PER_TASK, "_key")
    return (
        big.where(F.col(big_column).isNotNull())
        .select(F.col(big_column).alias("_key"))
        .join(hashed(candidates, key_rows), "_key", "left_semi")
        .distinct()
        .select(F.col("_key").alias(key))
    )


def batch_keys(batch: DataFrame, key: str) -> DataFrame:
    """``(key, missing)`` per upload row: the key read as conversion reads it."""
    value, missing = parse_key(F.col(key))
    return batch.select(value.alias(key), missing.alias("_missing"))


def key_violations(keys: DataFrame, key: str, stored: DataFrame) -> DataFrame:
    """``(key, row_count, reason)`` from per-row ``(key, _missing)`` batch keys."""
    null_rows = keys.agg(F.count_if(F.col("_missing")).alias("row_count")).where(
        F.col("row_count") > 0
    ).select(F.lit(None).cast("bigint").alias(key), "row_count", F.lit("null").alias("reason"))
    per_key = keys.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    repeated = per_key.where(F.col("row_count") >= 2).select(
        key, "row_count", F.lit("repeated").alias("reason")
    )
    already = per_key.join(keys_found_in(per_key, key, stored, key), key, "left_semi").select(
        key, "row_count", F.lit("stored").alias("reason")
    )
    return null_rows.unionByName(repeated).unionByName(already)


def check_primary_key(
    df: DataFrame, keys: "str | list[str]", existing: DataFrame | None = None
) -> DataFrame:
    """Violations of a (possibly composite) key in a typed frame.

    Output ``(key columns..., row_count, reason)``: one ``'null'`` row (key columns NULL)
    counting rows with any NULL key column, when there are any; one ``'repeated'`` row
    per complete key on two or more rows; and, with ``existing``, one ``'stored'`` row
    per key of ``df`` that ``existing`` already holds. One grouped aggregate, plus a
    semi join whose build side is ``df``'s keys.
    """
    cols = [keys] if isinstance(keys, str) else list(keys)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    per_key = df.where(complete).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    null_rows = df.agg(F.count_if(~complete).alias("row_count")).where(
        F.col("row_count") > 0
    ).select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in cols],
             "row_count", F.lit("null").alias("reason"))
    out = null_rows.unionByName(
        per_key.where(F.col("row_count") >= 2).select(*cols, "row_count",
                                                      F.lit("repeated").alias("reason")))
    if existing is not None:
        stored = existing.select(*cols).join(per_key.select(*cols), cols, "left_semi").distinct()
        out = out.unionByName(
            per_key.join(stored, cols, "left_semi").select(*cols, "row_count",
                                                          F.lit("stored").alias("reason")))
    return out


def key_check(batch: DataFrame, spec: TableSpec, stored: DataFrame) -> DataFrame:
    """Keys of an upload ``batch`` (text) that are NULL, repeated, or already in ``stored``.

    Keys are read as conversion reads them: trimmed, missing tokens give NULL, ``'17.0'``
    is 17. Junk that is not an integer is left to the conversion check and ignored here.
    Output ``(key, row_count, reason)``: one ``'null'`` row counting NULL keys (only when
    there are any), one ``'repeated'`` row per key on two or more batch rows, and one
    ``'stored'`` row per batch key already stored, counting the batch rows holding it.
    """
    return key_violations(batch_keys(batch, spec.key), spec.key, stored)


def _key_check_query(spark: SparkSession, source: str, spec: TableSpec) -> DataFrame:
    t = as_tables(spark, source)
    batch = spark.read.parquet(table_path(source, f"{spec.name}_csv"))
    return key_check(batch, spec, t.get(spec.name))


def provider_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Key check of the providers upload batch against the stored providers."""
    return _key_check_query(spark, source, PROVIDERS)


def receiver_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Key check of the receivers upload batch against the stored receivers."""
    return _key_check_query(spark, source, RECEIVERS)


def listing_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Key check of the listings upload batch against the stored listings."""
    return _key_check_query(spark, source, FOOD_LISTINGS)


def claim_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Key check of the claims upload batch against the stored claims."""
    return _key_check_query(spark, source, CLAIMS)


def orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str,
    small_child: bool = False, parent_rows: int = 0, child_rows: int = 0,
) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` equals no ``parent_column`` value.

    All child columns are returned unchanged; repeated rows stay repeated. With
    ``small_child`` (an upload batch checked against a stored table) the parent keys are
    first narrowed to those the child uses, see :func:`keys_found_in`, which also says what
    ``parent_rows`` and ``child_rows`` are for. Otherwise they are joined as they are: an
    aggregate between shuffle and join would keep adaptive execution from splitting a reference
    that many child rows share.
    """
    if small_child:
        found = keys_found_in(child, column, parent, parent_column, parent_rows, child_rows)
        parent_keys = hashed(found.select(F.col(column).alias("_key")), child_rows)
    else:
        parent_keys = parent.select(F.col(parent_column).alias("_key"))
    return (
        child.where(F.col(column).isNotNull())
        .join(parent_keys, F.col(column) == F.col("_key"), "left_anti")
        .select(*child.columns)
    )


def orphan_count(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str,
    small_child: bool = False, parent_rows: int = 0, child_rows: int = 0,
) -> DataFrame:
    """One row ``n``: how many ``child`` rows :func:`orphans` would return.

    The child is first counted per reference value (a map-side partial aggregate), so
    a reference held by a third of the rows is one partial row per task, and only the
    distinct values meet the parent keys in the anti join.
    """
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("_rows"))
    missing = orphans(per_value, column, parent, parent_column, small_child, parent_rows, child_rows)
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n"))


def listing_provider_orphans(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Listings whose provider_id refers to no provider."""
    t = as_tables(spark, source)
    return orphans(t.food_listings, "provider_id", t.providers, "provider_id")


def claim_listing_orphans(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Claims whose food_id refers to no listing."""
    t = as_tables(spark, source)
    return orphans(t.claims, "food_id", t.food_listings, "food_id")


def claim_receiver_orphans(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Claims whose receiver_id refers to no receiver."""
    t = as_tables(spark, source)
    return orphans(t.claims, "receiver_id", t.receivers, "receiver_id")


def _check_row(table: str, column: str, rule: str, count) -> "F.Column":
    return F.struct(
        F.lit(table).alias("Table"),
        F.lit(column).alias("Column"),
        F.lit(rule).alias("Rule"),
        count.cast("bigint").alias("Violations"),
    )


def _table_checks(df: DataFrame, spec: TableSpec) -> DataFrame:
    """null_key and too_long counts of one table in a single scan, as check rows."""
    checks = [_check_row(spec.name, spec.key, "null_key", F.count_if(F.col(spec.key).isNull()))]
    for c in spec.columns:
        if c.kind == TEXT and c.limit is not None:
            checks.append(_check_row(
                spec.name, c.name, "too_long", F.count_if(too_long(F.col(c.name), c.limit))
            ))
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def _repeated_key_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    per_key = df.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0))
    return per_key.agg(F.array(_check_row(spec.name, spec.key, "repeated_key", total)).alias("c")) \
        .select(F.inline("c"))


def _orphan_rows(t: Tables, spec: TableSpec) -> list[DataFrame]:
    out = []
    for ref in spec.references:
        n = orphan_count(t.get(spec.name), ref.column, t.get(ref.parent), ref.parent_column)
        out.append(n.select(F.inline(F.array(_check_row(spec.name, ref.column, "orphan",
                                                        F.col("n"))))))
    return out


def integrity_report(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Violations per check in the four stored tables, one row per check, zeros included.

    Checks: ``null_key`` and ``repeated_key`` on each table's key (every row of a
    repeated key counts), ``orphan`` on the three references, ``too_long`` on each
    limited text column. Output ``(Table, Column, Rule, Violations)``.
    """
    t = as_tables(spark, source)
    parts: list[DataFrame] = []
    for spec in MANIFEST:
        df = t.get(spec.name)
        parts.append(_table_checks(df, spec))
        parts.append(_repeated_key_rows(df, spec))
        parts.extend(_orphan_rows(t, spec))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- DuckDB statements --------------------------------------------------------------------

def key_check_sql(spec: TableSpec) -> str:
    """DuckDB statement of :func:`key_check` over ``<table>_csv`` and ``<table>``."""
    k = spec.key
    value, _ = column_sql(spec.column(k))
    keys = (f"SELECT {value} AS {k}, {missing_sql(trim_sql(k))} AS missing "
            f"FROM {spec.name}_csv")
    return f"""
WITH keys AS ({keys}),
per_key AS (SELECT {k}, COUNT(*) AS row_count FROM keys WHERE {k} IS NOT NULL GROUP BY {k})
SELECT CAST(NULL AS BIGINT) AS {k}, COUNT(*) AS row_count, 'null' AS reason
FROM keys WHERE missing HAVING COUNT(*) > 0
UNION ALL
SELECT {k}, row_count, 'repeated' AS reason FROM per_key WHERE row_count >= 2
UNION ALL
SELECT {k}, row_count, 'stored' AS reason FROM per_key
WHERE {k} IN (SELECT {k} FROM {spec.name} WHERE {k} IS NOT NULL)
"""


PROVIDER_KEY_CHECK_SQL = key_check_sql(PROVIDERS)
RECEIVER_KEY_CHECK_SQL = key_check_sql(RECEIVERS)
LISTING_KEY_CHECK_SQL = key_check_sql(FOOD_LISTINGS)
CLAIM_KEY_CHECK_SQL = key_check_sql(CLAIMS)

LISTING_PROVIDER_ORPHANS_SQL = """
SELECT * FROM food_listings
WHERE provider_id IS NOT NULL
  AND provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
"""

CLAIM_LISTING_ORPHANS_SQL = """
SELECT * FROM claims
WHERE food_id IS NOT NULL
  AND food_id NOT IN (SELECT food_id FROM food_listings WHERE food_id IS NOT NULL)
"""

CLAIM_RECEIVER_ORPHANS_SQL = """
SELECT * FROM claims
WHERE receiver_id IS NOT NULL
  AND receiver_id NOT IN (SELECT receiver_id FROM receivers WHERE receiver_id IS NOT NULL)
"""


def _integrity_sql() -> str:
    parts = []
    for spec in MANIFEST:
        k, n = spec.key, spec.name
        parts.append(f"SELECT '{n}' AS \"Table\", '{k}' AS \"Column\", 'null_key' AS \"Rule\", "
                     f"COUNT(*) FILTER (WHERE {k} IS NULL) AS Violations FROM {n}")
        parts.append(f"SELECT '{n}', '{k}', 'repeated_key', CAST(COALESCE(SUM(c), 0) AS BIGINT) FROM "
                     f"(SELECT COUNT(*) AS c FROM {n} WHERE {k} IS NOT NULL GROUP BY {k} "
                     f"HAVING COUNT(*) >= 2) AS r")
        for ref in spec.references:
            parts.append(f"SELECT '{n}', '{ref.column}', 'orphan', COUNT(*) FROM {n} "
                         f"WHERE {ref.column} IS NOT NULL AND {ref.column} NOT IN "
                         f"(SELECT {ref.parent_column} FROM {ref.parent} "
                         f"WHERE {ref.parent_column} IS NOT NULL)")
        for c in spec.columns:
            if c.kind == TEXT and c.limit is not None:
                parts.append(f"SELECT '{n}', '{c.name}', 'too_long', "
                             f"COUNT(*) FILTER (WHERE length({c.name}) > {c.limit}) FROM {n}")
    return "\nUNION ALL\n".join(parts)


INTEGRITY_REPORT_SQL = _integrity_sql()
