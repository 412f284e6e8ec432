"""Mixing sources to target weights, against the optimum's own conditions and plain Python."""

import math
import random

import pytest

from gleaner.llm import entropy_balance as eb

DOCS = "doc_id long, text string, source string, size string"


def made_up(spark, rows):
    """Documents of given numbers of words; the column ``size`` clashes with a result's name."""
    data = [(i, None if n is None else "w " * n, s, "x") for i, (s, n) in enumerate(rows)]
    return spark.createDataFrame(data, DOCS)


def brute_targets(sizes, weights, top):
    """Share out all words; cap sources and share their excess anew until none is above."""
    left, capped = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in capped and w > 0}
        unit = left / sum(free.values()) if free else 0
        over = [s for s in free if free[s] * unit > top * sizes[s] * (1 + 1e-12)]
        if not over:
            return {s: capped.get(s, free.get(s, 0) * unit) for s in sizes}
        for s in over:
            capped[s] = top * sizes[s]
            left -= capped[s]


@pytest.mark.parametrize("seed", range(3))
def test_mix(spark, seed):
    rng = random.Random(seed)
    names = ["a", "b", "ä", None, "", "empty"]
    rows = [(s, rng.choice([1, 3, 7, 20, 400, 2000])) for s in names[:5] for _ in range(rng.choice([8, 60, 200]))]
    rows += [("empty", None), ("empty", 0), ("a", None)] + [("b", 7)] * 150
    weights = {s: rng.choice([0.1, 1.0, 2.0, 30.0]) for s in names}
    docs = made_up(spark, rows)
    got = eb.balance(docs, spark.createDataFrame(list(weights.items()), "source string, weight double")).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))

    sizes = {s: sum(n or 0 for t, n in rows if t == s) for s in names}
    targets = brute_targets(sizes, weights, eb.MAX_COPIES)
    for s in names:
        mine = [r for r in got if rows[r.doc_id][0] == s]
        assert all(r["size"] == (rows[r.doc_id][1] or 0) and r.source_size == sizes[s] for r in mine)
        assert all(r.target == pytest.approx(targets[s]) and 0 <= r.copies <= eb.MAX_COPIES for r in mine)
        assert sum(r.rate * r["size"] for r in mine) == pytest.approx(targets[s], rel=1e-5)
        longest = max((n for t, n in rows if t == s and n), default=0)
        assert abs(sum(r.copies * r["size"] for r in mine) - targets[s]) <= longest / 2 + 1
        # exponentially tilted: the logarithm of the rate is proportional to the size
        tilts = [math.log(r.rate) / r["size"] for r in mine if r["size"] and 0 < r.rate < eb.MAX_COPIES * 0.999]
        assert not tilts or max(tilts) - min(tilts) < 1e-9 * max(1, max(map(abs, tilts)))
    again = eb.balance(docs.orderBy("text"), spark.createDataFrame(list(weights.items()), "source string, weight double"))
    assert sorted(again.collect()) == sorted(got)


def test_taken_words_come_near_the_target(spark):
    rng = random.Random(5)
    rows = [(s, int(rng.lognormvariate(5, 1.2)) + 1) for s in "abcd" for _ in range(60)]
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 5.0)], "source string, weight double")
    got = eb.balance(made_up(spark, rows), weights).collect()
    for s in "abcd":
        mine = [r for r in got if rows[r.doc_id][0] == s]
        assert sum(r.copies * r["size"] for r in mine) == pytest.approx(mine[0].target, rel=0.01)


def test_mixed_documents_are_repeated(spark):
    docs = made_up(spark, [("a", 5), ("a", 5), ("b", 10), ("b", 10)])
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    copies = eb.balance(docs, weights)
    taken = {r.doc_id: r.copies for r in copies.collect()}
    out = eb.mixed(docs, copies)
    assert out.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in out.groupBy("doc_id").count().collect()} == {k: v for k, v in taken.items() if v}


def test_repeated_rows_and_sources_without_weight(spark):
    docs = made_up(spark, [("a", 4), ("b", 6)])
    got = eb.balance(docs.unionAll(docs), spark.createDataFrame([("a", 1.0)], "source string, weight double")).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == [(0, 2), (0, 3), (1, 0), (1, 0)]


def test_empty_table(spark):
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert eb.balance(made_up(spark, []), weights).collect() == []
