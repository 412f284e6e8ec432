"""Column expressions that read upload text into declared types.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs inside
whole-stage code generation on the executors; no Python runs per row.

Rules, applied to number, date and time fields after trimming surrounding white space:

* a field is *missing* when it is NULL, empty or exactly one of :data:`MISSING_TOKENS`;
  it becomes NULL and is not an error;
* an integer is an optional sign and digits, optionally followed by a point and zeros
  only (``'17.0'`` is 17);
* a date is ``yyyy-MM-dd`` or month-first ``M/d/yyyy`` and must name a real day;
* a timestamp is ``yyyy-MM-dd HH:mm:ss`` (``T`` may replace the space, with an optional
  fraction of 1 to 6 digits) or ``M/d/yyyy H:mm`` with optional ``:ss``, naming a real
  date and time.

Text fields are not trimmed: they are missing only when exactly empty or a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as "no value": the default missing-value markers of the pandas CSV
# reader, which upload files are produced and read with.
MISSING_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?$"
)
US_TIMESTAMP_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"


# Characters trimmed from number, date and time fields: space, tab, line feed, vertical
# tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trimmed(c: Column) -> Column:
    """Strip leading and trailing white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_missing_text(c: Column) -> Column:
    """True for NULL, the empty string or an exact missing token; never NULL itself."""
    return c.isNull() | (c == F.lit("")) | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    """The value unchanged, or NULL when it is missing. For text fields, not trimmed."""
    return F.when(~is_missing_text(c), c)


def is_integer_text(t: Column) -> Column:
    return t.rlike(INTEGER_PATTERN)


def _integer_digits(t: Column) -> Column:
    return F.regexp_replace(t, r"\.0+$", "")


def parse_integer(t: Column, type_name: str = "bigint") -> Column:
    """Integer value of already trimmed text, NULL when not an integer or out of range."""
    return F.when(is_integer_text(t), _integer_digits(t).try_cast(type_name))


def parse_key(c: Column) -> tuple[Column, Column]:
    """``(value, missing)`` of a 64-bit id field as uploaded.

    ``missing`` marks genuinely absent values; junk such as ``'ID-17'`` has a NULL value
    but is not missing.
    """
    t = trimmed(c)
    missing = is_missing_text(t)
    return F.when(~missing, parse_integer(t)), missing


def parse_date(t: Column) -> Column:
    """Date of already trimmed text in ``yyyy-MM-dd`` or ``M/d/yyyy``; NULL otherwise."""
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))
    )


def _make_timestamp(year, month, day, hour, minute, seconds: Column) -> Column:
    """A timestamp without zone from text fields; NULL for impossible values
    (Feb 30, hour 25, minute 60, second 60)."""
    seconds = seconds.cast("decimal(8,6)")
    return F.when(
        seconds < F.lit(60),
        F.try_make_timestamp_ntz(
            year.cast("int"), month.cast("int"), day.cast("int"),
            hour.cast("int"), minute.cast("int"), seconds,
        ),
    )


def parse_timestamp(t: Column) -> Column:
    """Timestamp (without zone) of already trimmed text in the accepted forms; NULL otherwise.

    The ISO form is fixed-width up to the seconds, so its fields are cut by position;
    the month-first form has variable widths and is split on its separators.
    """
    def cut(pos: int, length: int) -> Column:
        return F.substring(t, pos, length)

    iso = _make_timestamp(cut(1, 4), cut(6, 2), cut(9, 2), cut(12, 2), cut(15, 2),
                          F.substring(t, 18, 9))
    parts = F.split(t, "[/ :]")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i))

    us = _make_timestamp(part(3), part(1), part(2), part(4), part(5),
                         F.coalesce(part(6), F.lit("0")))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), iso).when(t.rlike(US_TIMESTAMP_PATTERN), us)


def too_long(c: Column, limit: int) -> Column:
    """True when a present value has more than ``limit`` characters (code points)."""
    return c.isNotNull() & (F.length(c) > F.lit(limit))
