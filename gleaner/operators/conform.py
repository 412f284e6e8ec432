"""Convert an upload batch of text columns to the declared types, listing every bad value.

One output row per input row, repeats kept: the declared columns, typed, plus ``errors``,
an array of messages in column order (empty when the row is clean). A bad value becomes
NULL and adds ``'<column>: bad integer'``, ``'quantity: out of range'``,
``'<column>: bad date'`` or ``'<column>: bad timestamp'``; a text value over the limit
is kept and adds ``'<column>: too long'``. Missing values become NULL without an error.

Columns bind by name. A declared column absent from the batch becomes NULL; a batch
column that is not declared is an error for the whole batch (:class:`UnknownColumns`).

The whole conversion is one ``select`` of built-in expressions: no shuffle, no Python,
and it works the same on a static or a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import (
    MISSING_TOKENS,
    is_integer_text,
    is_missing_text,
    null_if_missing,
    parse_date,
    parse_integer,
    parse_timestamp,
    too_long,
    trimmed,
)
from ..schemas import CLAIMS, DATE, FOOD_LISTINGS, ID, INT, PROVIDERS, RECEIVERS, TEXT, TIMESTAMP
from ..schemas import ColumnSpec, TableSpec


class UnknownColumns(ValueError):
    """The batch has columns the table does not declare."""


def _trim_name(c: ColumnSpec) -> str:
    return f"_trimmed_{c.name}"


def _present_name(c: ColumnSpec) -> str:
    return f"_present_{c.name}"


def _syntax_name(c: ColumnSpec) -> str:
    return f"_integer_{c.name}"


def _value(c: ColumnSpec) -> Column:
    """Typed value of a declared column from the trimmed text and presence flag."""
    if c.kind == TEXT:
        return null_if_missing(F.col(c.name))
    t, present = F.col(_trim_name(c)), F.col(_present_name(c))
    if c.kind == ID:
        parsed = parse_integer(t, "bigint")
    elif c.kind == INT:
        parsed = parse_integer(t, "int")
    elif c.kind == DATE:
        parsed = parse_date(t)
    elif c.kind == TIMESTAMP:
        parsed = parse_timestamp(t)
    else:
        raise ValueError(f"unknown column kind {c.kind!r}")
    return F.when(present, parsed)


def _error(c: ColumnSpec) -> Column | None:
    """Error message of a declared column from its typed value, or NULL."""
    value = F.col(c.name)
    if c.kind == TEXT:
        if c.limit is None:
            return None
        return F.when(too_long(value, c.limit), F.lit(f"{c.name}: too long"))
    present = F.col(_present_name(c))
    if c.kind == INT:
        return (
            F.when(present & ~F.col(_syntax_name(c)), F.lit(f"{c.name}: bad integer"))
            .when(present & value.isNull(), F.lit(f"{c.name}: out of range"))
        )
    message = {ID: "bad integer", DATE: "bad date", TIMESTAMP: "bad timestamp"}[c.kind]
    return F.when(present & value.isNull(), F.lit(f"{c.name}: {message}"))


def bind_by_name(batch: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """The declared columns of ``batch`` as text, in declared order; absent ones NULL.

    The columns ``keep``, which the table does not declare, follow unchanged.
    """
    present = {c.lower(): c for c in batch.columns}
    known = {n.lower() for n in (*spec.column_names, *keep)}
    unknown = [c for c in batch.columns if c.lower() not in known]
    if unknown:
        raise UnknownColumns(f"{spec.name}: columns not in the table: {', '.join(unknown)}")
    cols = []
    for c in spec.columns:
        src = present.get(c.name.lower())
        col = F.col(f"`{src}`").cast("string") if src else F.lit(None).cast("string")
        cols.append(col.alias(c.name))
    return batch.select(*cols, *keep)


def conform(batch: DataFrame, spec: TableSpec, row_error: str | None = None) -> DataFrame:
    """Typed columns of ``spec`` plus ``errors`` for an upload batch of text columns.

    ``row_error`` names a column of ``batch`` that holds what is wrong with a row as a
    whole, or NULL; it becomes one of the row's errors.

    Three projections, each referring to the previous one's columns so no expression
    is copied: trimmed text of number, date and time fields; typed values with their
    presence flags; the error list.
    """
    kept = [row_error] if row_error else []
    text = bind_by_name(batch, spec, kept)
    parsed = [c for c in spec.columns if c.kind != TEXT]
    trimmed_text = text.select(
        *spec.column_names, *kept, *[trimmed(F.col(c.name)).alias(_trim_name(c)) for c in parsed]
    )
    flags = []
    for c in parsed:
        t = F.col(_trim_name(c))
        flags.append((~is_missing_text(t)).alias(_present_name(c)))
        if c.kind == INT:
            flags.append(is_integer_text(t).alias(_syntax_name(c)))
    with_flags = trimmed_text.select("*", *flags)
    typed = with_flags.select(
        *[_value(c).cast(c.spark_type).alias(c.name) for c in spec.columns],
        *[F.col(f.name) for f in with_flags.schema.fields if f.name.startswith(("_present_", "_integer_"))],
        *kept,
    )
    errors = [e for e in (_error(c) for c in spec.columns) if e is not None]
    errors += [F.col(c) for c in kept]
    error_list = F.array_compact(F.array(*errors)) if errors else F.array().cast("array<string>")
    return typed.select(*spec.column_names, error_list.alias("errors"))


def _conform_table(spark: SparkSession, source: str, spec: TableSpec) -> DataFrame:
    return conform(spark.read.parquet(f"{source.rstrip('/')}/{spec.name}_csv.parquet"), spec)


def conform_providers(spark: SparkSession, source: str) -> DataFrame:
    """The providers upload batch (``providers_csv``) under ``source``, typed, with errors."""
    return _conform_table(spark, source, PROVIDERS)


def conform_receivers(spark: SparkSession, source: str) -> DataFrame:
    """The receivers upload batch (``receivers_csv``) under ``source``, typed, with errors."""
    return _conform_table(spark, source, RECEIVERS)


def conform_listings(spark: SparkSession, source: str) -> DataFrame:
    """The listings upload batch (``food_listings_csv``) under ``source``, typed, with errors."""
    return _conform_table(spark, source, FOOD_LISTINGS)


def conform_claims(spark: SparkSession, source: str) -> DataFrame:
    """The claims upload batch (``claims_csv``) under ``source``, typed, with errors."""
    return _conform_table(spark, source, CLAIMS)


# -- DuckDB statements of the same conversion, over views named ``<table>_csv`` ----------

def _sql_quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_SQL_TOKENS = ", ".join(_sql_quote(t) for t in MISSING_TOKENS)


def missing_sql(x: str) -> str:
    return f"({x} IS NULL OR {x} = '' OR {x} IN ({_SQL_TOKENS}))"


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _sql_integer(t: str, type_name: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_replace({t}, '\\.0+$', '') AS {type_name}) END")


def _sql_date(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END")


def _sql_timestamp(t: str) -> str:
    iso = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?"
    us = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?"
    iso_base = f"try_strptime(replace(substr({t}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')"
    iso_frac = (f"CASE WHEN length({t}) > 20 THEN "
                f"CAST(rpad(substr({t}, 21), 6, '0') AS BIGINT) ELSE 0 END")
    us_full = f"CASE WHEN regexp_full_match({t}, '.* [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') THEN {t} ELSE {t} || ':00' END"
    return (f"CASE WHEN regexp_full_match({t}, '{iso}') "
            f"THEN CAST({iso_base} + to_microseconds({iso_frac}) AS TIMESTAMP) "
            f"WHEN regexp_full_match({t}, '{us}') "
            f"THEN CAST(try_strptime({us_full}, '%m/%d/%Y %H:%M:%S') AS TIMESTAMP) END")


def column_sql(spec: ColumnSpec) -> tuple[str, str | None]:
    x = spec.name
    if spec.kind == TEXT:
        value = f"CASE WHEN NOT {missing_sql(x)} THEN {x} END"
        if spec.limit is None:
            return value, None
        return value, f"CASE WHEN length({value}) > {spec.limit} THEN '{x}: too long' END"
    t = trim_sql(x)
    present = f"(NOT {missing_sql(t)})"
    if spec.kind == ID:
        value = f"CASE WHEN {present} THEN {_sql_integer(t, 'BIGINT')} END"
        error = f"CASE WHEN {present} AND ({value}) IS NULL THEN '{x}: bad integer' END"
    elif spec.kind == INT:
        value = f"CASE WHEN {present} THEN {_sql_integer(t, 'INTEGER')} END"
        error = (f"CASE WHEN {present} AND NOT regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?') "
                 f"THEN '{x}: bad integer' WHEN {present} AND ({value}) IS NULL "
                 f"THEN '{x}: out of range' END")
    elif spec.kind == DATE:
        value = f"CASE WHEN {present} THEN {_sql_date(t)} END"
        error = f"CASE WHEN {present} AND ({value}) IS NULL THEN '{x}: bad date' END"
    else:
        value = f"CASE WHEN {present} THEN {_sql_timestamp(t)} END"
        error = f"CASE WHEN {present} AND ({value}) IS NULL THEN '{x}: bad timestamp' END"
    return value, error


def conform_sql(spec: TableSpec) -> str:
    """DuckDB statement of :func:`conform` over the view ``<table>_csv``."""
    values, errors = [], []
    for c in spec.columns:
        value, error = column_sql(c)
        values.append(f"{value} AS {c.name}")
        if error:
            errors.append(error)
    error_list = f"list_filter([{', '.join(errors)}], lambda e: e IS NOT NULL)"
    return f"SELECT {', '.join(values)}, {error_list} AS errors FROM {spec.name}_csv"


CONFORM_PROVIDERS_SQL = conform_sql(PROVIDERS)
CONFORM_RECEIVERS_SQL = conform_sql(RECEIVERS)
CONFORM_LISTINGS_SQL = conform_sql(FOOD_LISTINGS)
CONFORM_CLAIMS_SQL = conform_sql(CLAIMS)
