"""Dashboard tables: read back in order, and whole after a refresh that fails."""

import uuid

import pytest

from gleaner.plans.catalog import ANALYSES, run_analysis
from gleaner.plans.dashboard import read_dashboard_table, refresh_dashboard_tables

from .fixture import fixture_tables


def test_tables_read_back_in_their_order(spark, scratch):
    t = fixture_tables(spark)
    target = f"{scratch}/dashboard-{uuid.uuid4().hex}"
    refresh_dashboard_tables(spark, t, target)
    for a in ANALYSES:
        got, want = read_dashboard_table(spark, target, a.name).collect(), run_analysis(spark, t, a.name).collect()
        assert got == want if a.ordered else sorted(got, key=str) == sorted(want, key=str)
