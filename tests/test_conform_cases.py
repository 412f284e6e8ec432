"""Conversion of single upload values, one rule at a time."""

import datetime as dt

import pytest

from gleaner.operators.conform import UnknownColumns, conform
from gleaner.schemas import CLAIMS, FOOD_LISTINGS, PROVIDERS


def listing(**values):
    row = {c: None for c in FOOD_LISTINGS.column_names}
    row.update(values)
    return row


def convert(spark, spec, rows):
    df = spark.createDataFrame(rows, spec.text_schema)
    return [r.asDict() for r in conform(df, spec).collect()]


QUANTITIES = [
    ("5", 5, []), ("5.0", 5, []), (" 12 ", 12, []), ("+7", 7, []), ("12.00", 12, []),
    ("12.5", None, ["quantity: bad integer"]), ("abc", None, ["quantity: bad integer"]),
    ("12kg", None, ["quantity: bad integer"]),
    ("3000000000", None, ["quantity: out of range"]),
    ("", None, []), ("NA", None, []), (" n/a ", None, []), (None, None, []),
]


def test_quantity(spark):
    out = convert(spark, FOOD_LISTINGS, [listing(quantity=text) for text, _, _ in QUANTITIES])
    for (text, value, errors), row in zip(QUANTITIES, out):
        assert (row["quantity"], row["errors"]) == (value, errors), text


DATES = [
    ("2025-03-17", dt.date(2025, 3, 17)), ("3/17/2025", dt.date(2025, 3, 17)),
    ("03/07/2025", dt.date(2025, 3, 7)), (" 2024-02-29 ", dt.date(2024, 2, 29)),
    ("2025-02-30", None), ("17.03.2025", None), ("2025/03/17", None), ("soon", None),
    ("2025-3-17", None),
]


def test_expiry_date(spark):
    out = convert(spark, FOOD_LISTINGS, [listing(expiry_date=text) for text, _ in DATES])
    for (text, value), row in zip(DATES, out):
        assert row["expiry_date"] == value, text
        assert row["errors"] == ([] if value else ["expiry_date: bad date"]), text


T = dt.datetime


TIMESTAMPS = [
    ("2025-02-20 09:00:00", T(2025, 2, 20, 9)),
    ("2025-02-20T09:00:00", T(2025, 2, 20, 9)),
    ("2025-02-20 09:00:00.5", T(2025, 2, 20, 9, 0, 0, 500000)),
    ("2025-02-20 09:00:00.123456", T(2025, 2, 20, 9, 0, 0, 123456)),
    ("2/20/2025 9:05", T(2025, 2, 20, 9, 5)),
    ("2/20/2025 19:05:30", T(2025, 2, 20, 19, 5, 30)),
    (" 2025-02-20 09:00:00 ", T(2025, 2, 20, 9)),
    ("2025-13-01 10:00:00", None), ("2025-02-20 25:00:00", None),
    ("2025-02-20 10:60:00", None), ("2025-02-20 10:00:60", None),
    ("2025-02-30 10:00:00", None), ("10:00:00", None), ("yesterday", None),
    ("2025-02-20 09:00:00.1234567", None),
]


def claim(**values):
    row = {c: None for c in CLAIMS.column_names}
    row.update(values)
    return row


def test_timestamp(spark):
    out = convert(spark, CLAIMS, [claim(timestamp=text) for text, _ in TIMESTAMPS])
    for (text, value), row in zip(TIMESTAMPS, out):
        assert row["timestamp"] == value, text
        assert row["errors"] == ([] if value else ["timestamp: bad timestamp"]), text


IDS = [
    ("17", 17, False), (" 17 ", 17, False), ("17.0", 17, False), ("-3", -3, False),
    ("ID-17", None, True), ("17x", None, True), ("17.5", None, True),
    ("99999999999999999999", None, True), ("", None, False), ("null", None, False),
]


def test_ids(spark):
    out = convert(spark, CLAIMS, [claim(claim_id=text) for text, _, _ in IDS])
    for (text, value, bad), row in zip(IDS, out):
        assert row["claim_id"] == value, text
        assert row["errors"] == (["claim_id: bad integer"] if bad else []), text


def test_text_length_and_verbatim(spark):
    # made-up provider names and contacts for the test
    rows = [
        {"provider_id": "1", "name": "n" * 255, "type": " Grocery ", "address": "a" * 400,
         "city": "O'Fallon", "contact": "0123"},
        {"provider_id": "2", "name": "é" * 256, "type": "NA", "address": "", "city": "x" * 300,
         "contact": None},
    ]
    first, second = convert(spark, PROVIDERS, rows)
    assert first["errors"] == [] and first["type"] == " Grocery " and first["contact"] == "0123"
    assert len(first["address"]) == 400
    assert second["errors"] == ["name: too long", "city: too long"]
    assert second["name"] == "é" * 256 and second["type"] is None and second["address"] is None


def test_errors_in_column_order(spark):
    [row] = convert(spark, FOOD_LISTINGS, [listing(
        food_id="x", quantity="1.5", expiry_date="never", provider_id="p", food_name="f" * 256)])
    assert row["errors"] == [
        "food_id: bad integer", "food_name: too long", "quantity: bad integer",
        "expiry_date: bad date", "provider_id: bad integer"]


def test_binds_by_name(spark):
    df = spark.createDataFrame([("x", "5")], "name string, provider_id string")
    [row] = [r.asDict() for r in conform(df, PROVIDERS).collect()]
    assert row["provider_id"] == 5 and row["name"] == "x" and row["city"] is None
    with pytest.raises(UnknownColumns):
        conform(spark.createDataFrame([("1",)], "colour string"), PROVIDERS)
