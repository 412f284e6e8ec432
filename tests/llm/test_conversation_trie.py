"""The prefix trie of conversations against one built in plain Python."""

import hashlib
import os
import random

import numpy as np
import pytest

from gleaner.llm import conversation_trie as ct
from gleaner.llm import message_queue

TURNS = "conv_id long, turn int, role string, text string, depth string"


def brute_trie(turns, silent=()):
    """All nodes of the trie of ``(conv, turn, role, text)`` rows, by their path."""
    talks = {c: [] for c in silent}
    for c, n, role, text in turns:
        if c is not None:
            talks.setdefault(c, []).append(((n is not None, n or 0), role or "", text or ""))
    members = {}
    for c, said in talks.items():
        path = tuple(t[1:] for t in sorted(said, key=lambda t: t[0]))
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((c, len(path) == d))
    out = []
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = sum(len(p) == len(path) + 1 for p in below)
        parents = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c, last in sorted(inside) if last)
        parent = min(members[path[:-1]])[0] if path else None
        out.append((
            min(inside)[0], len(path), parent, len(inside), children, sum(p not in parents for p in below), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("bits", [1, 12])
def test_trie(spark, monkeypatch, bits):
    monkeypatch.setattr(ct, "SHARED_BITS", bits)
    rng = random.Random(bits)
    # made-up turns: few different ones, so that conversations share beginnings
    turns = [
        (c, n, rng.choice(["user", None, ""]), rng.choice(["hello  there", "b", None, "", "x\ty z"]))
        for c in rng.sample(range(-50, 3000), 150) for n in [None, *range(rng.choice([0, 1, 2, 6]))]
    ]
    turns += [(7000, n, "user", "again") for n in range(300)] + [(None, 0, "user", "lost"), (-3, None, "u", "t")]
    turns += [(c, 0, "user", "the same") for c in range(8000, 8400)]
    turns = [t for t in dict.fromkeys((t[:2], t) for t in turns)]
    turns = list({key: t for key, t in turns}.values())
    frame = spark.createDataFrame([(*t, "x") for t in turns], TURNS)
    silent = spark.createDataFrame([(-99,), (9999,), (8000,)], "conv_id long")
    assert rows_of(ct.prefix_trie(frame, silent)) == sorted(brute_trie(turns, [-99, 9999]), key=str)
    assert rows_of(ct.prefix_trie(frame)) == sorted(brute_trie(turns), key=str)


def test_repeated_turns_and_no_turns(spark):
    twice = spark.createDataFrame([(1, 0, "a", "x", "")] * 2, TURNS)
    assert [(r.depth, r.n_leaves) for r in ct.prefix_trie(twice).orderBy("depth").collect()] == [(0, 1), (1, 1), (2, 1)]
    none = spark.createDataFrame([], TURNS)
    assert ct.prefix_trie(none).collect() == []
    only = ct.prefix_trie(none, spark.createDataFrame([(5,), (4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(4, 0, None, 2, 0, 1, 0)]
    assert only[0].ends_sha256 == hashlib.sha256(b"4,5").hexdigest()


def test_queue_spills(tmp_path, monkeypatch):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", os.fspath(tmp_path))
    monkeypatch.setattr(message_queue, "READ_ROWS", 7)
    rng = np.random.default_rng(1)
    rows = rng.integers(-9, 9, (500, 3))
    queue = message_queue.MessageQueue(3, limit=40)
    for part in np.array_split(rows, 25):
        queue.push(part)
    assert queue.runs
    for time in [(-20, 0), (-8, 3), (-8, 4), (2, -9), (8, 8)]:
        due = np.array([tuple(r[:2]) <= time for r in rows])
        assert sorted(map(tuple, queue.take(time))) == sorted(map(tuple, rows[due]))
        rows = rows[~due]
    assert not queue.runs and not len(queue.take((99, 0)))
