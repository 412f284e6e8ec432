"""Listings that expire unclaimed are reported once, when no claim in time can still come."""

import uuid
from datetime import date, datetime

from gleaner.schemas import CLAIMS, FOOD_LISTINGS
from gleaner.streaming import running, unclaimed


def _listing(food_id, expiry):
    return (food_id, "Bread", 5, expiry, 1, "Restaurant", "Austin", "Vegan", "Lunch")


def test_unclaimed_listings_over_several_runs(spark, scratch):
    work = f"{scratch}/unclaimed-{uuid.uuid4().hex}"
    march = date(2025, 3, 1)
    steps = [
        # listings 1 and 2 expire on one day; 2 is claimed in time by a row that comes late
        ([_listing(1, march), _listing(1, march), _listing(2, march), _listing(3, march), _listing(None, march), _listing(4, None)],
         [(1, 3, 1, "Cancelled", datetime(2025, 3, 1, 23, 59)), (2, 1, 1, "Pending", datetime(2025, 3, 2)), (3, 1, 1, "Pending", None)], 0),
        ([_listing(5, date(2025, 4, 20))], [(4, 9, 1, "Pending", datetime(2025, 4, 15, 23))], 0),
        ([_listing(6, date(2025, 4, 21))], [(5, 2, 1, "Pending", datetime(2025, 3, 1, 23, 30)), (6, 9, 1, "Pending", datetime(2025, 4, 21, 8))], 3),
        ([], [(None, None, None, None, unclaimed.closing_time(datetime(2025, 4, 21, 8)))], 4),
    ]
    listing_folder, claim_folder = f"{work}/listings", f"{work}/claims"
    for listings, claims, reported in steps:
        spark.createDataFrame(listings, FOOD_LISTINGS.schema).coalesce(1).write.mode("append").parquet(listing_folder)
        spark.createDataFrame(claims, CLAIMS.schema).coalesce(1).write.mode("append").parquet(claim_folder)
        unclaimed.stream_unclaimed_listings(
            spark.readStream.schema(FOOD_LISTINGS.schema).parquet(listing_folder),
            running.read_claims_stream(spark, claim_folder), f"{work}/result", f"{work}/checkpoint",
        ).awaitTermination()
        got = unclaimed.read_unclaimed(spark, f"{work}/result").collect()
        assert len(got) == reported
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [_listing(1, march), _listing(1, march), _listing(None, march), _listing(5, date(2025, 4, 20))])
    )
