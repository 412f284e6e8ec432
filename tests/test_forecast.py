"""The forecast of claims per city is no worse than each city's recent mean."""

import os
from collections import Counter
from datetime import timedelta

import pytest

from gleaner.operators.forecast import DAYS, PAST, demand_forecast
from gleaner.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_against_recent_means(spark, data_dir, folder):
    t = load_tables(spark, os.path.join(data_dir, folder))
    places = {}
    for r in t.food_listings.collect():
        places.setdefault(r.food_id, []).append(r.location)
    places.pop(None, None)
    made = Counter((p, r.timestamp.date()) for r in t.claims.collect() if r.timestamp and r.claim_id is not None for p in places.get(r.food_id, ()))
    first = max(r.timestamp.date() for r in t.claims.collect() if r.timestamp) - timedelta(days=DAYS - 1)
    days = [first + timedelta(days=i) for i in range(DAYS)]
    got = {(r.Location, r.Day): r.ExpectedClaims for r in demand_forecast(spark, t).collect()}
    assert got.keys() == {(p, d) for p in {p for p, day in made if day < first} for d in days}
    assert all(v >= 0 for v in got.values())
    mean = {p: sum(made[p, first - timedelta(days=i)] for i in range(1, PAST + 1)) / PAST for p, _ in got}
    error = sum((v - made[k]) ** 2 for k, v in got.items())
    assert error <= 1.05 * sum((mean[p] - made[p, d]) ** 2 for p, d in got)


def test_forecast_without_claims(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "odd"))
    assert demand_forecast(spark, t.replace(claims=t.claims.limit(0))).count() == 0
