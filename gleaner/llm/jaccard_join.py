"""Similarity join of texts by word n-grams along chosen paths.

Two texts are similar if the sets of their ``size``-word sequences have a Jaccard similarity
of at least ``threshold``. Texts with equal sets form a class and are compared once. A
minhash signature stands for each set: two signatures agree in as many places as the sets are
similar. In each run every set chooses a few of its places by a shared hash, joins one bucket
for each, and chooses again within the bucket. Similar sets share many places and so tend to
stay together, others part. Sets left in a bucket are compared with each other, a large
bucket in blocks by many tasks. Runs are repeated as often as it takes to bring a pair right at
the threshold together with the wanted probability. Pairs whose signatures look similar are
checked on the full sets, so that no reported pair is below the threshold.

Words are runs of letters or digits in lower case. A text of fewer words than ``size`` is
one sequence; null, blank and wordless texts, and rows without an id, are similar to nothing.
If an id repeats with different texts, each text is a member of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm import text_arrays
from gleaner.llm.tables import components, map_texts, runs, smallest_linked, stored, whole_groups

SIZE = 5
THRESHOLD = 0.8
RECALL = 0.999

PLACES = 64
BRANCHES = 2.0
SLACK = 0.2
BLOCK = 1000

_random = np.random.default_rng(4)
_FACTORS = _random.integers(0, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, PLACES, dtype=np.uint64)


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """The hashes of the words of each text, in order."""
    parts: list[list[np.ndarray]] = [[] for _ in texts]
    for block in text_arrays.blocks([(t or "").lower() for t in texts]):
        found = text_arrays.tokens(block)
        cut = np.searchsorted(found.texts, np.arange(len(block.owners) + 1))
        for i, owner in enumerate(block.owners):
            parts[owner].append(found.hashes[cut[i] : cut[i + 1]])
    return [p[0] if len(p) == 1 else np.concatenate(p) for p in parts]


def sequences(words: np.ndarray, size: int) -> np.ndarray:
    """The set of hashes of all ``size``-word sequences, sorted."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    joined = words[:n]
    for k in range(1, size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return np.unique(text_arrays.mix(joined))


def signature(items: np.ndarray) -> np.ndarray:
    """For each place the smallest of the set's hashes under that place's function."""
    low = np.full(PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(items), 4096):
        low = np.minimum(low, (items[at : at + 4096, None] * _FACTORS + _SHIFTS).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32)


def plan(sets: int, threshold: float, recall: float) -> tuple[int, int]:
    """Levels of choice, more for more sets so that buckets stay small, and the number of
    runs after which a pair at ``threshold`` has met with probability ``recall``."""
    levels = 2 + max(0, math.ceil(math.log10(max(sets, 1) / 1e6) / 2))
    met = 1.0
    for _ in range(levels):
        met = 1 - math.exp(-BRANCHES * threshold * met)
    return levels, math.ceil(math.log(1 - recall) / math.log(1 - met))


def buckets(signatures: np.ndarray, levels: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """``rows, names`` of all buckets that the sets (one signature per row) end up in."""
    limit = np.uint64(int(BRANCHES / PLACES * 2**64))
    wide = signatures.astype(np.uint64) + (np.arange(PLACES, dtype=np.uint64) << np.uint64(32))
    rows, names = [], []
    for run in range(times):
        row = np.arange(len(signatures))
        name = np.full(len(row), text_arrays.mix(np.array([run + 1], dtype=np.uint64))[0])
        for _ in range(levels):
            token = text_arrays.mix(wide[row] ^ name[:, None])
            chosen, place = np.nonzero(token < limit)
            row, name = row[chosen], text_arrays.mix(token[chosen, place] + name[chosen])
        rows.append(row)
        names.append(name)
    return np.concatenate(rows), np.concatenate(names).view(np.int64)


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, PLACES)


def shared(owners: np.ndarray, items: np.ndarray, count: int) -> np.ndarray:
    """How many items each two of ``count`` owners have in common."""
    common = np.zeros((count, count), dtype=np.float32)
    unique, column, times = np.unique(items, return_inverse=True, return_counts=True)
    if not len(unique):
        return common
    rank = np.cumsum(times > 1) - 1
    kept = times[column] > 1
    rows, columns = owners[kept], rank[column[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    width = 4096
    for at in range(0, int(rank[-1]) + 1, width):
        s, e = np.searchsorted(columns, (at, at + width))
        held = np.zeros((count, min(width, int(rank[-1]) + 1 - at)), dtype=np.float32)
        held[rows[s:e], columns[s:e] - at] = 1
        common += held @ held.T
    return common


def _first_meetings(name: int, owners: np.ndarray, names: np.ndarray, count: int) -> np.ndarray:
    """Which pairs of a bucket's members share no bucket of a smaller name, so that each
    pair counts in one bucket only."""
    smaller = names < name
    return shared(owners[smaller], names[smaller], count) == 0


def _comparable(blocks: np.ndarray, split: bool) -> np.ndarray:
    """Pairs to compare: of different blocks where two blocks meet, else all."""
    pairs = blocks[:, None] != blocks[None, :] if split else np.ones((len(blocks), len(blocks)), dtype=bool)
    np.fill_diagonal(pairs, False)
    return pairs


def _rows_with_partners(table: pa.Table, cuts: np.ndarray, levels: int, times: int, least: float) -> np.ndarray:
    """Positions of the members that have a partner with a similar signature to be checked
    in this bucket."""
    signs = _signatures(table["signature"])
    group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    near_groups = np.zeros(len(cuts) - 1, dtype=bool)
    left = np.arange(len(group))
    for step in range(1, int(np.diff(cuts).max())):
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]
        left = left[~near_groups[group[left]]]
        near = (signs[left] == signs[left + step]).mean(axis=1) >= least
        near_groups[group[left[near]]] = True
    found = []
    rows = np.flatnonzero(near_groups[group])
    owner, names = buckets(signs[rows], levels, times)
    order = np.argsort(owner, kind="stable")
    owner, names = rows[owner[order]], names[order]
    bucket, block = table["bucket"].to_numpy(), table["block"].to_numpy()
    split = table["low"].to_numpy() != table["high"].to_numpy()
    for g in np.flatnonzero(near_groups):
        s, e = cuts[g], cuts[g + 1]
        a, b = np.searchsorted(owner, (s, e))
        near = np.array([(signs[s:e] == x).mean(axis=1) >= least for x in signs[s:e]])
        near &= _comparable(block[s:e], split[s])
        near &= _first_meetings(bucket[s], owner[a:b] - s, names[a:b], e - s)
        found.append(s + np.flatnonzero(near.any(axis=1)))
    return np.concatenate(found or [rows[:0]])


def _links(group: pa.Table, levels: int, times: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the similar pairs of a bucket's members, by their full sets."""
    sets = [np.asarray(x.values).view(np.uint32) for x in group["items"]]
    n, size = len(sets), np.array([len(x) for x in sets])
    common = shared(np.repeat(np.arange(n), size), np.concatenate(sets), n)
    similar = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-6
    similar &= _comparable(group["block"].to_numpy(), group["low"][0].as_py() != group["high"][0].as_py())
    similar &= _first_meetings(group["bucket"][0].as_py(), *buckets(_signatures(group["signature"]), levels, times), n)
    return np.nonzero(np.triu(similar))


_KEY = ["bucket", "low", "high"]


def _crowded(classes: DataFrame, levels: int, times: int) -> DataFrame:
    """The members of all buckets with more than one, dealt into pairs of blocks."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, name = buckets(_signatures(batch.column(1)), levels, times)
            yield pa.RecordBatch.from_arrays([pa.array(name), batch.column(0).take(pa.array(row))], names=["bucket", "class_id"])

    placed = classes.select("class_id", "signature").mapInArrow(place, "bucket long, class_id long").distinct()
    full = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("class_id"), blocks).cast("int")
    dealt = placed.join(full, "bucket").select("bucket", "class_id", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return dealt.select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "class_id", "block"
    )


def similar_texts(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = SIZE,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> tuple[DataFrame, DataFrame]:
    """The members ``doc_id, class_id`` of classes with equal sets, and for each class with
    similar ones ``class_id, linked, low``, one row per bucket: how many documents of other
    classes are similar, and the smallest class it is connected with there.

    A class is named by its smallest id. Pairs are counted where they meet, never listed,
    so a large group of near copies yields no more rows than it has members.
    """

    def describe(texts: list[str | None]) -> list:
        sets = [sequences(w, size) for w in word_hashes(texts)]
        h1 = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
        h2 = [int((s * (s >> np.uint64(7))).sum(dtype=np.uint64).view(np.int64)) for s in sets]
        return [h1, h2, [len(s) for s in sets], [signature(s).tobytes() for s in sets]]

    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(map_texts(rows, ["doc_id"], "text", "h1 long, h2 long, n int, signature binary", describe).where("n > 0"), "signatures")
    named = sets.groupBy("h1", "h2").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    members = stored(sets.select("doc_id", "h1", "h2").join(named, ["h1", "h2"]), "classes")
    heads = members.where("doc_id = class_id").select("h1", "h2", "class_id", "copies").distinct()
    classes = sets.join(heads, (sets["doc_id"] == heads["class_id"]) & (sets["h1"] == heads["h1"]) & (sets["h2"] == heads["h2"]))
    classes = classes.select("class_id", "copies", "signature").dropDuplicates(["class_id"])
    levels, times = plan(members.count(), threshold, recall)

    def with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, _KEY):
            found = table.take(_rows_with_partners(table, cuts, levels, times, threshold - SLACK))
            yield from found.select([*_KEY, "class_id", "block"]).to_batches()

    met = _crowded(classes, levels, times).join(classes.select("class_id", "signature"), "class_id")
    met = met.select(*_KEY, "class_id", "block", "signature").repartition(*_KEY).sortWithinPartitions(*_KEY)
    met = stored(met.mapInArrow(with_partners, "bucket long, low int, high int, class_id long, block int"), "similar-signatures")

    wanted = stored(met.select(F.col("class_id").alias("doc_id")).distinct(), "texts-to-check")
    full = map_texts(
        rows.join(wanted, "doc_id"),
        ["doc_id"],
        "text",
        "items array<int>",
        lambda texts: [[sequences(w, size).astype(np.uint32).view(np.int32) for w in word_hashes(texts)]],
    )
    full = full.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "class_id").join(classes, "class_id")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, _KEY):
            a, b = _links(group, levels, times, threshold)
            if not len(a):
                continue
            ids, copies = group["class_id"].to_numpy(), group["copies"].to_numpy()
            order = np.argsort(ids)
            place = np.argsort(order)
            n = np.bincount(a, weights=copies[b], minlength=len(ids)) + np.bincount(b, weights=copies[a], minlength=len(ids))
            low = ids[order][smallest_linked(len(ids), place[a], place[b])][place]
            has = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[has]), pa.array(n[has].astype(np.int64)), pa.array(low[has])], names=["class_id", "linked", "low"]
            )

    checked = met.join(full, "class_id").repartition(*_KEY).sortWithinPartitions(*_KEY)
    found = stored(checked.mapInArrow(linked, "class_id long, linked long, low long"), "similar-classes")
    return members.select("doc_id", "class_id", "copies"), found


def similar_groups(docs: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """One row per document: ``doc_id``, its ``class_id`` of equal texts, ``n_links``, the
    number of other documents similar to it, and ``group_id``, the smallest id that it is
    linked with directly or through others."""
    members, found = similar_texts(docs, doc_id=doc_id, **options)
    linked = found.groupBy("class_id").agg(F.sum("linked").alias("linked"))
    groups = components(found.select(F.col("class_id").alias("a"), F.col("low").alias("b")), "similar-groups")
    about = linked.join(groups.withColumnRenamed("node", "class_id"), "class_id")
    joined = members.join(about, "class_id", "left").select(
        F.col("doc_id").alias("member_id"),
        "class_id",
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class_id").alias("group_id"),
    )
    rows = docs.select(F.col(doc_id).alias("doc_id"))
    return rows.join(joined.distinct(), F.col("doc_id") == F.col("member_id"), "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_id", "doc_id").alias("group_id"),
    )


def one_of_each_group(docs: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the document of the smallest id of each group of similar ones."""
    groups = similar_groups(docs, doc_id=doc_id, **options)
    extra = groups.where("group_id < doc_id").select(F.col("doc_id").alias("extra_id")).distinct()
    return docs.join(stored(extra, "similar-copies"), F.col(doc_id) == F.col("extra_id"), "left_anti")
