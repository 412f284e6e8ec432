"""Conversion, key checks, orphans and the integrity report against DuckDB statements.

The DuckDB side is an independent statement of the same rules (its own regular
expressions, date parser and casts), so agreement on the dirty data sets is evidence
that both read every odd value the same way.
"""

import os

import pytest

from gleaner.operators import conform as C
from gleaner.operators import integrity as I

from .oracle import assert_matches

CASES = [
    (C.conform_providers, C.CONFORM_PROVIDERS_SQL),
    (C.conform_receivers, C.CONFORM_RECEIVERS_SQL),
    (C.conform_listings, C.CONFORM_LISTINGS_SQL),
    (C.conform_claims, C.CONFORM_CLAIMS_SQL),
    (I.provider_key_check, I.PROVIDER_KEY_CHECK_SQL),
    (I.receiver_key_check, I.RECEIVER_KEY_CHECK_SQL),
    (I.listing_key_check, I.LISTING_KEY_CHECK_SQL),
    (I.claim_key_check, I.CLAIM_KEY_CHECK_SQL),
    (I.listing_provider_orphans, I.LISTING_PROVIDER_ORPHANS_SQL),
    (I.claim_listing_orphans, I.CLAIM_LISTING_ORPHANS_SQL),
    (I.claim_receiver_orphans, I.CLAIM_RECEIVER_ORPHANS_SQL),
    (I.integrity_report, I.INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_dir, folder, fn, sql):
    root = os.path.join(data_dir, folder)
    assert_matches(fn(spark, root), root, sql)
