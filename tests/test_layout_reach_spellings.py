"""Compacted tables, receiver reach and standard spellings against plain Python answers."""

import os
import uuid
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from gleaner.plans import layout, reach, spellings
from gleaner.schemas import MANIFEST
from gleaner.sources.store import TableStore
from gleaner.tables import TABLE_NAMES, load_tables


def _store(scratch, spark):
    return TableStore(spark, f"{scratch}/store-{uuid.uuid4().hex}")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_compacted_tables(spark, data_dir, scratch):
    target = 50
    tables, store = load_tables(spark, os.path.join(data_dir, "odd")), _store(scratch, spark)
    for name in TABLE_NAMES:
        store.replace(name, tables.get(name).repartition(6))
    files = layout.compact_tables(store, target).collect()
    for spec in MANIFEST:
        before, after = tables.get(spec.name), store.read(spec.name)
        assert after.schema == before.schema and _rows(after) == _rows(before)
        keys = Counter(r[0] for r in before.select(spec.key).collect())
        mine = [f for f in files if f.Table == spec.name]
        n = sum(keys.values())
        assert sum(f.Rows for f in mine) == n and len(mine) <= 1 + 2 * n / target
        ranges = sorted((f.FirstKey, f.LastKey) for f in mine if f.FirstKey is not None)
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:], strict=False))
        assert all(f.Rows <= 2 * target or f.FirstKey == f.LastKey for f in mine)


def test_one_file_holds_a_key(spark, scratch):
    store = _store(scratch, spark)
    keys = [None] * 3 + [7] * 30 + list(range(100)) + [1000]
    store.replace("things", spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "id long, n int").repartition(9))
    files = layout.compact(store, "things", "id", 10).collect()
    assert (7, 7, 31) in [tuple(f) for f in files]
    for key in (-5, 0, 7, 8, 99, 500, 1000):
        found = layout.rows_of_key(store, "things", "id", key)
        assert found.count() == keys.count(key) and len(found.inputFiles()) == 1
    store.append("things", spark.createDataFrame([(8, 500)], "id long, n int"))
    assert layout.rows_of_key(store, "things", "id", 8).count() == 2
    store.replace("nothing", spark.createDataFrame([], "id long, n int"))
    assert layout.compact(store, "nothing", "id").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, data_dir, scratch, folder):
    t, store = load_tables(spark, os.path.join(data_dir, folder)), _store(scratch, spark)
    late = F.pmod(F.xxhash64("claim_id"), F.lit(3)) == 0
    reach.add_claims(store, t.claims.where(~F.coalesce(late, F.lit(False))), t.receivers)
    reach.add_claims(store, t.claims.where(late), t.receivers)
    reach.add_claims(store, t.claims.where(late), t.receivers)
    cities = defaultdict(set)
    for r in t.receivers.collect():
        cities[r.receiver_id].add(r.city)
    claims = [(r.receiver_id, r.timestamp.date()) for r in t.claims.collect() if r.timestamp]
    latest = max(day for _, day in claims)
    for first, last in [(None, None), (date(2024, 3, 1), date(2024, 3, 9)), (date(2000, 1, 1), date(2030, 1, 1))]:
        exact = defaultdict(set)
        for who, day in claims:
            if who is not None and (first or latest - timedelta(days=89)) <= day <= (last or latest):
                for city in cities.get(who, ()):
                    exact[city].add(who)
        got = {r.City: r.Receivers for r in reach.reach_between(store, first, last).collect()}
        assert got.keys() == exact.keys()
        wrong = [c for c in got if abs(got[c] - len(exact[c])) > max(1, 0.05 * len(exact[c]))]
        assert len(wrong) <= 0.01 * len(got)


def test_reach_without_claims(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "odd"))
    assert reach.receiver_reach(spark, t.replace(claims=t.claims.limit(0))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_standard_spellings(spark, data_dir, scratch, folder):
    tables, store = load_tables(spark, os.path.join(data_dir, folder)), _store(scratch, spark)
    got = {tuple(r) for r in spellings.standardize_spellings(spark, tables, store.root).collect()}
    want = set()
    standard = {}
    values = {(t, c): [r[0] for r in tables.get(t).select(c).collect()] for places in spellings.DOMAINS.values() for t, c in places}
    for places in spellings.DOMAINS.values():
        forms = Counter(v.strip(" \t\r\n") for p in places for v in values[p] if v is not None)
        best = {}
        for form, n in forms.items():
            best[form.lower()] = max(best.get(form.lower(), (0, b"")), (n, form.encode()))
        for p in places:
            standard[p] = {v: best[v.strip(" \t\r\n").lower()][1].decode() for v in values[p] if v is not None}
            want |= {(*p, v, standard[p][v], n) for v, n in Counter(values[p]).items() if v is not None and standard[p][v] != v}
    assert got == want and got
    for name in TABLE_NAMES:
        columns = tables.get(name).columns
        expected = Counter(
            tuple(standard[name, c].get(v) if (name, c) in standard else v for c, v in zip(columns, r, strict=True))
            for r in tables.get(name).collect()
        )
        assert store.read(name).columns == columns and _rows(store.read(name)) == expected
    assert spellings.standardize_spellings(spark, store.root).count() == 0
