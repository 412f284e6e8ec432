"""Bursts of claims: late and repeated rows count right, and a restart repeats nothing."""

import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from gleaner.schemas import CLAIMS
from gleaner.streaming import bursts, running


def _expected(rows, threshold):
    found = defaultdict(set)
    for claim, _, receiver, _, time in rows:
        if None not in (claim, receiver, time):
            first = time.replace(minute=time.minute // 10 * 10, second=0, microsecond=0)
            for step in range(6):
                found[receiver, first - timedelta(minutes=10 * step)].add(claim)
    return Counter((*k, len(v)) for k, v in found.items() if len(v) >= threshold)


def test_bursts_with_late_rows_and_a_restart(spark, scratch):
    work = f"{scratch}/bursts-{uuid.uuid4().hex}"
    t = datetime(2025, 3, 30, 1, 50)  # the night when clocks change in Europe
    minutes = [0, 9, 10, 59, 60, 61, 69, 70]
    first = [(i, 1, 5, "Pending", t + timedelta(minutes=m)) for i, m in enumerate(minutes)]
    first += [first[0], (None, 1, 5, "Pending", t), (50, 1, None, "Pending", t), (51, 1, 5, "Pending", None)]
    first += [(60, 1, 6, "Pending", t), (61, 1, 6, None, t), (90, 1, 1, "Pending", t + timedelta(days=44))]
    late = [first[1], (62, 1, 6, "Completed", t + timedelta(minutes=5)), (63, 1, 6, "Pending", t + timedelta(days=44))]
    latest = max(r[4] for r in first + late if r[4])
    closing = [(0, None, 0, None, bursts.closing_time(latest))]
    for rows in (first, late, closing):
        spark.createDataFrame(rows, CLAIMS.schema).coalesce(1).write.mode("append").parquet(f"{work}/incoming")
        claims = running.read_claims_stream(spark, f"{work}/incoming")
        bursts.stream_claim_bursts(claims, f"{work}/result", f"{work}/checkpoint").awaitTermination()
    got = Counter(tuple(r) for r in bursts.read_bursts(spark, f"{work}/result").collect())
    assert got == _expected(first + late, 3) and got
    table = bursts.claim_bursts(spark.createDataFrame(first + late, CLAIMS.schema), 2)
    assert Counter(tuple(r) for r in table.collect()) == _expected(first + late, 2)


def test_a_waiting_claim_is_kept_once_and_forgotten_in_time(spark, scratch):
    work = f"{scratch}/bursts-{uuid.uuid4().hex}"
    t = datetime(2025, 3, 1, 12)
    old = [(i, 1, i, "Pending", t + timedelta(minutes=i)) for i in range(50)]
    new = [(100 + i, 1, i, "Pending", t + timedelta(days=50, minutes=i)) for i in range(50)]
    for epoch, rows in enumerate((old, new, new[:1])):
        spark.createDataFrame(rows, CLAIMS.schema).coalesce(1).write.mode("append").parquet(f"{work}/incoming")
        claims = running.read_claims_stream(spark, f"{work}/incoming")
        query = bursts.stream_claim_bursts(claims, f"{work}/result", f"{work}/checkpoint")
        query.awaitTermination()
        assert sum(s.numRowsTotal for s in query.lastProgress.stateOperators) == 0
    waiting = spark.read.parquet(f"{work}/checkpoint/open-windows/epoch={epoch}")
    assert {r["claim_id"] for r in waiting.collect()} == {r[0] for r in new}
    assert waiting.count() == len(new) + 1
