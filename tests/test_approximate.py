"""Approximate heavy hitters against exact counts: coverage and error bounds."""

import os

import pytest
from gleaner.operators import approximate as X


def _exact(df, label, measure):
    return {r[label]: r[measure] for r in df.collect()}


def _check(est: dict, exact: dict, must_share: float, may_miss_share: float, err_share: float):
    n = sum(exact.values())
    for name, count in exact.items():
        if count >= must_share * n:
            assert name in est, f"{name!r} with {count} of {n} is missing"
    for name, value in est.items():
        assert name in exact
        assert abs(value - exact[name]) <= err_share * n
    assert len(est) == len(set(est))


def test_status_share_empty(spark, data_dir):
    from gleaner.tables import load_tables

    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    empty = t.replace(claims=t.claims.limit(0))
    assert X.approx_claim_status_share(spark, empty).count() == 0
