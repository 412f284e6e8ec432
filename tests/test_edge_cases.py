"""Golden answers on the hand-made data set, including result order."""

import pytest
from gleaner.operators import integrity as I
from gleaner.operators import listings as L
from gleaner.plans.catalog import  run_analysis

from .fixture import  fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_listing_filters(spark, t):
    def ids(df):
        return sorted(r[0] for r in df.collect())

    assert ids(L.all_listings(spark, t)) == [10, 11, 12, 13, 14]
    assert ids(L.listings_in_city(spark, t, "O'Fallon")) == [11]
    assert ids(L.listings_in_cities(spark, t, ["New York", "O'Fallon"])) == [10, 11, 12]
    assert ids(L.listings_in_cities(spark, t, [])) == [10, 11, 12, 13, 14]
    assert ids(L.listings_in_cities(spark, t, [None])) == []
    assert L.all_listings(spark, t).columns[0] == "Food_ID"


NULL_COMPLETED = (108, None, 1, "Completed", None)
NULL_LISTING = (None, "Stew", 100, None, 1, "Restaurant", "Austin", "Vegan", "Dinner")


def test_orphans(spark, t):
    assert [r[0] for r in I.listing_provider_orphans(spark, t).collect()] == [14]
    assert [r[0] for r in I.claim_listing_orphans(spark, t).collect()] == [105]
    assert I.claim_receiver_orphans(spark, t).count() == 0
