"""Near-duplicate embeddings through small-world graphs, one per shard.

Vectors are compared with those of the same label only. Equal vectors count once, with their
number. Each label's vectors are dealt over shards of bounded size, and every shard gets a
hierarchical navigable small-world graph. Every vector then searches every shard of its
label, each pair of shards in a task of its own. An audit first compares a part of the searches
with exhaustive ones; the beam doubles until nearly all nearest neighbours are found, however
far they are, so that the search is also tested where nothing is linked. Where only a wide
beam would do, all vectors are compared, which then takes less time. A vector
whose whole beam is near it may have more neighbours than the beam holds, so it is compared
with the whole shard. Cosines are verified in double precision.

Vectors that are null, zero, or have null or non-finite components are linked with nothing,
as are vectors without a label and vectors of different lengths. Repeated rows are copies
of each other, and each comes out once. So does each row of an id with several vectors, whose
links may be counted together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.small_world import BATCH, SmallWorld
from gleaner.llm.tables import components, runs, smallest_linked, stored

THRESHOLD = 0.93
SHARD = 4096
RECALL = 0.99
AUDITED = 100
BEAM = 32

_SHARD_KEY = ["label", "width", "shard"]
_PAIR_KEY = ["label", "width", "low", "high"]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(table: np.ndarray) -> np.ndarray:
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: its members, their vectors and the graph."""
    for group in runs(batches, _SHARD_KEY):
        width = group["width"][0].as_py()
        exact = _unit(np.frombuffer(b"".join(np.asarray(x.values, np.float64).tobytes() for x in group["vector"])).reshape(-1, width))
        graph = SmallWorld(exact.astype(np.float32))
        row = {k: group[k][0].as_py() for k in [*_SHARD_KEY, "shards"]}
        row |= {
            "ids": group["head"].to_numpy().astype(np.int64).tobytes(),
            "copies": group["copies"].to_numpy().astype(np.int64).tobytes(),
            "vectors": exact.tobytes(),
            "graph": [x.tobytes() for x in graph.layers],
            "links": [x.shape[1] for x in graph.layers],
        }
        yield pa.RecordBatch.from_pylist([row], _INDEX)


_INDEX = pa.schema(
    [("label", pa.int64()), ("width", pa.int32()), ("shard", pa.int32()), ("shards", pa.int32())]
    + [(c, pa.binary()) for c in ("ids", "copies", "vectors")]
    + [("graph", pa.list_(pa.binary())), ("links", pa.list_(pa.int32()))]
)
_INDEX_DDL = (
    "label long, width int, shard int, shards int, ids binary, copies binary, vectors binary, "
    "graph array<binary>, links array<int>"
)


def _tested_beam(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, threshold: float, beam: int) -> int | None:
    """The first of ``beam``, its double and so on with which a part of the queries find
    their nearest node and those at ``threshold``, not counting themselves; None if that
    takes a beam so wide that comparing all is faster."""
    n = len(queries)
    audited = np.unique(np.linspace(0, n - 1, min(AUDITED, n)).astype(np.int64))
    cosines = queries[audited] @ exact.T
    row = np.arange(len(audited))
    if queries is exact:
        cosines[row, audited] = -np.inf
    nearest = cosines.argmax(axis=1)
    linked = cosines >= threshold
    widest = max(beam, len(exact) // 16)
    while beam <= min(widest, len(exact)):
        ids, near = graph.search(queries[audited].astype(np.float32), beam)
        seen = np.zeros(cosines.shape, dtype=bool)
        hit, column = np.nonzero(ids >= 0)
        seen[hit, ids[hit, column]] = True
        seen[near[:, -1] >= threshold - 1e-4] = True
        if seen[row, nearest].sum() >= RECALL * len(row) and (seen & linked).sum() >= RECALL * linked.sum():
            return beam
        beam *= 2
    return None


def near_pairs(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, threshold: float, beam: int = BEAM) -> np.ndarray:
    """``[query, node]`` for all pairs found with a cosine of at least ``threshold``."""
    beam = _tested_beam(graph, exact, queries, threshold, beam)
    found = []
    for at in range(0, len(queries), BATCH):
        part = queries[at : at + BATCH]
        full = np.ones(len(part), dtype=bool)
        if beam:
            ids, near = graph.search(part.astype(np.float32), beam)
            full = near[:, -1] >= threshold - 1e-4
            row, column = np.nonzero((near >= threshold - 1e-4) & ~full[:, None])
            node = ids[row, column]
            right = np.einsum("ij,ij->i", part[row], exact[node]) >= threshold
            found.append(np.column_stack((row[right] + at, node[right])))
        for first in range(0, int(full.sum()), 64):
            some = np.flatnonzero(full)[first : first + 64]
            row, node = np.nonzero(part[some] @ exact.T >= threshold)
            found.append(np.column_stack((some[row] + at, node)))
    return np.concatenate(found)


def _search(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, _PAIR_KEY):
            shards = sorted(group.to_pylist(), key=lambda r: r["shard"])
            ids, copies, vectors = [], [], []
            for s in shards:
                ids.append(np.frombuffer(s["ids"], np.int64))
                copies.append(np.frombuffer(s["copies"], np.int64))
                vectors.append(np.frombuffer(s["vectors"]).reshape(-1, s["width"]))
            layers = [np.frombuffer(g, np.int32).reshape(-1, k) for g, k in zip(shards[0]["graph"], shards[0]["links"], strict=True)]
            graph = SmallWorld(vectors[0].astype(np.float32), layers)
            pairs = near_pairs(graph, vectors[0], vectors[-1], threshold)
            query, node = pairs[:, 0], pairs[:, 1]
            if len(shards) == 1:
                n = len(ids[0])
                key = np.unique(np.minimum(query, node) * n + np.maximum(query, node))
                query, node = key // n, key % n
                query, node = query[query != node], node[query != node]
            else:
                query = query + len(ids[0])
            names, weight = np.concatenate(ids), np.concatenate(copies)
            linked = np.bincount(query, weights=weight[node], minlength=len(names)) + np.bincount(node, weights=weight[query], minlength=len(names))
            order = np.argsort(names, kind="stable")
            place = np.empty(len(names), dtype=np.int64)
            place[order] = np.arange(len(names))
            low = names[order][smallest_linked(len(names), place[query], place[node])][place]
            has = np.flatnonzero(linked)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[has]), pa.array(linked[has].astype(np.int64)), pa.array(low[has])], names=["head", "linked", "low"]
            )

    return run


def near_duplicates(
    rows: DataFrame,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    threshold: float = THRESHOLD,
    shard: int = SHARD,
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, the number of other vectors with a cosine
    of at least ``threshold``, and ``component_id``, the smallest id reachable by links."""
    every = rows.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(embedding).alias("vector"))
    usable = F.col("label").isNotNull() & _usable(F.col("vector"))
    hashes = {"h1": F.xxhash64("label", "vector"), "h2": F.xxhash64(F.lit(1), "label", "vector")}
    keyed = every.withColumns({name: F.when(usable, h) for name, h in hashes.items()})
    heads = keyed.where("h1 is not null").groupBy("h1", "h2").agg(F.min("vec_id").alias("head"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    heads = stored(heads.withColumn("width", F.size("vector")), "different-vectors")
    sizes = heads.groupBy("label", "width").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"))
    dealt = heads.join(sizes, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("head"), "shards").cast("int"))
    dealt = dealt.select(*_SHARD_KEY, "shards", "head", "copies", "vector")
    index = stored(dealt.repartition(*_SHARD_KEY).sortWithinPartitions(*_SHARD_KEY, "head").mapInArrow(_build, _INDEX_DDL), "vector-graphs")
    pairs = index.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    pairs = pairs.withColumns({"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}).drop("other")
    found = pairs.repartition(*_PAIR_KEY).sortWithinPartitions(*_PAIR_KEY)
    found = stored(found.mapInArrow(_search(threshold), "head long, linked long, low long"), "vector-links")

    groups = components(found.select(F.col("head").alias("a"), F.col("low").alias("b")), "vector-groups")
    linked = found.groupBy("head").agg(F.sum("linked").alias("linked"))
    about = heads.select("h1", "h2", "head", "copies").join(linked, "head", "left").join(groups, F.col("head") == F.col("node"), "left")
    return keyed.select("vec_id", "h1", "h2").join(about, ["h1", "h2"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "head", "vec_id").alias("component_id"),
    )
