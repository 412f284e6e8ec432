"""A small hand-made data set with namesakes, NULLs, orphans, ties and an apostrophe.

All names, addresses and phone numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from gleaner.schemas import CLAIMS, FOOD_LISTINGS, PROVIDERS, RECEIVERS
from gleaner.tables import Tables

D = dt.date
T = dt.datetime

PROVIDER_ROWS = [
    (1, "Acme", "Restaurant", "1 Main St", "New York", "555-0101"),
    (2, "Acme", "Supermarket", "2 Oak Ave", "O'Fallon", "555-0102"),
    (3, "Bell", "Restaurant", "3 Elm Rd", "New York", None),
    (4, "Cora", "Caterer", "4 Pine Ln", None, "555-0104"),
]

RECEIVER_ROWS = [
    (1, "Hope", "NGO", "New York", "555-0201"),
    (2, "Hope", "Shelter", "Austin", "555-0202"),
    (3, "Ivy", "Individual", "Austin", "555-0203"),
    (4, "Juno", "NGO", "Austin", None),
]

LISTING_ROWS = [
    (10, "Bread", 10, D(2025, 3, 1), 1, "Restaurant", "New York", "Vegan", "Breakfast"),
    (11, "Bread", 20, D(2025, 3, 2), 2, "Supermarket", "O'Fallon", "Vegan", "Lunch"),
    (12, "Rice", 5, D(2020, 1, 1), 3, "Restaurant", "New York", "Vegetarian", "Lunch"),
    (13, "Soup", None, D(2025, 3, 4), 3, "Caterer", "Austin", "Vegetarian", "Dinner"),
    (14, "Fish", 7, D(2025, 3, 5), 99, "Supermarket", None, "Non-Vegetarian", "Dinner"),
]

CLAIM_ROWS = [
    (100, 10, 1, "Completed", T(2025, 2, 20, 9)),
    (101, 10, 2, "Completed", T(2025, 2, 20, 10)),
    (102, 11, 1, "Completed", T(2025, 2, 21, 9)),
    (103, 12, 3, "Cancelled", T(2025, 2, 21, 10)),
    (104, 13, 3, "Completed", T(2025, 2, 22, 9)),
    (105, 77, 3, "Pending", T(2025, 2, 22, 10)),
    (106, 11, None, None, None),
    (107, 12, 2, "Pending", T(2025, 2, 23, 10)),
]


def fixture_tables(spark, listings=None, claims=None) -> Tables:
    return Tables(
        providers=spark.createDataFrame(PROVIDER_ROWS, PROVIDERS.schema),
        receivers=spark.createDataFrame(RECEIVER_ROWS, RECEIVERS.schema),
        food_listings=spark.createDataFrame(
            LISTING_ROWS if listings is None else listings, FOOD_LISTINGS.schema),
        claims=spark.createDataFrame(CLAIM_ROWS if claims is None else claims, CLAIMS.schema),
    )
