"""Pickups, waiting times and repeated donors against plain Python, on the given tables and on
rows made up for the test."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from gleaner.operators import donors
from gleaner.operators.dimensions import CLAIMS_BY_DIMENSIONS_SQL, claims_by_dimensions
from gleaner.schemas import CLAIMS, FOOD_LISTINGS, PROVIDERS
from gleaner.tables import Tables, load_tables

from .oracle import assert_matches

LATE = dt.datetime.max


def made_up(spark, seed):
    """Few listings, receivers and hours, so that claims collide."""
    pick, day = random.Random(seed), dt.datetime(2025, 3, 1)
    claims = [
        (
            pick.choice([None, *range(60)]), pick.choice([None, *range(12)]), pick.choice([None, 1, 1, 1, 2, 3, 4]),
            pick.choice(["Pending"] * 5 + ["Completed", "Cancelled", None]),
            pick.choice([None, *(day + dt.timedelta(hours=h, microseconds=h) for h in range(0, 200, 5))]),
        )
        for _ in range(150)
    ]
    listings = [
        (f, "x", 1, pick.choice([None, day.date(), day.date() + dt.timedelta(days=40)]), 1, "x", "x", "x", pick.choice(["a", "b", None]))
        for f in [None, *range(12), *range(4)]
    ]
    claims += claims[:9]
    return Tables(
        spark.createDataFrame([], PROVIDERS.schema), spark.createDataFrame([], "receiver_id long"),
        spark.createDataFrame(listings, FOOD_LISTINGS.schema), spark.createDataFrame(claims, CLAIMS.schema),
    )


@pytest.fixture(params=["sf0.001", "odd", 1, 2, 3])
def tables(request, spark, data_dir):
    if isinstance(request.param, int):
        return made_up(spark, request.param)
    return load_tables(spark, os.path.join(data_dir, request.param))


def candidates(t):
    claims, listings = t.claims.collect(), t.food_listings.collect()
    day = max((c.timestamp for c in claims if c.timestamp), default=None)
    fresh = {f.food_id for f in listings if not (f.expiry_date and day and f.expiry_date < day.date())}
    fresh -= {c.food_id for c in claims if c.status == "Completed"}
    rows = defaultdict(list)
    for c in claims:
        if c.claim_id is not None:
            rows[c.claim_id].append(c)
    out = set()
    for group in rows.values():
        last = max(c.timestamp or dt.datetime.min for c in group)
        current = [c for c in group if (c.timestamp or dt.datetime.min) == last]
        if all(c.status == "Pending" for c in current):
            out |= {(c.timestamp or LATE, c.claim_id, c.food_id, c.receiver_id) for c in current
                    if c.food_id in fresh and c.food_id is not None and c.receiver_id is not None}
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_claims_by_dimensions(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_matches(claims_by_dimensions(spark, root), root, CLAIMS_BY_DIMENSIONS_SQL)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_same_donors(spark):
    # made-up donors; many branches of one chain share a telephone number
    pick, rows = random.Random(4), []
    names = ["Fresh Mart", "Café Nord", "Bäckerei", "ab", "a", ""]
    for i in range(160):
        name = list(pick.choice(names))
        for _ in range(pick.choice([0, 0, 1, 2, 3])):
            at = pick.randrange(len(name) + 1)
            name[at : at + pick.choice([0, 1])] = pick.choice(["", "x", "yz"])
        contact = pick.choice(["+1 (555) 010-0199", "5550100199", "555-01", "A@b.org ", "a@B.org", None, "020 555 0100"])
        name = pick.choice([str.upper, str.title, " {} ".format])("".join(name))
        rows.append((pick.choice([None, *range(-20, 300)]), pick.choice([name] * 9 + [None]), None, None, None, contact))
    got = {r.provider_id: r.donor_id for r in donors.same_donors(spark.createDataFrame(rows, PROVIDERS.schema)).collect()}

    def key(contact):
        digits = "".join(c for c in contact or "" if c.isdigit())
        return contact.strip().lower() if "@" in (contact or "") else digits[-7:] if len(digits) >= 7 else None

    known = [(r[0], key(r[5]), None if r[1] is None else r[1].strip().lower()) for r in rows if r[0] is not None]
    want = {i: i for i, _, _ in known}
    links = [(i, j) for i, k, n in known for j, m, o in known if k and k == m and None not in (n, o) and edits(n, o) <= 2]
    for _ in want:
        for i, j in links:
            want[i] = want[j] = min(want[i], want[j])
    assert got == want and len(set(want.values())) < len(want)
