"""The prefix trie of conversations: what they share from their first turn on.

Conversations that begin alike, with the same instructions or as branches of one talk, can
share the work on their common turns. A node of the trie is a sequence of turns that some
conversation begins with; the root is the empty one. A node is named by its depth and the
smallest conversation that begins with it.

Totals over subtrees are found by time-forward processing. Nodes are sorted from the deepest
level up, so that children come before their parents. One pass over the sorted nodes takes
what has arrived for a node from a priority queue, adds the node's own part and sends the sum
on to the parent's place in time. The queue spills to disk, so memory is bounded.

Nodes are dealt to tasks by subtrees of fewer than ``2 ** SHARED_BITS`` conversations. The
roots of these subtrees then send their totals to the nodes above, which are processed in the
same way with subtrees of as many times more conversations, and so on up to the root. Each
round has a small part of the nodes of the one before, and no subtree is too popular for a task.

Turns are ordered by number, null first; turns of one number by their contents. Null roles and
texts are empty ones, repeated rows repeated turns. Rows without a conversation are left out.
An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.message_queue import MessageQueue
from gleaner.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
SHARED_BITS = 12
ID_BLOCK = 1024

_TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def _prefixes(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv, depth, a, b, words, last``: every conversation's prefixes by two 64-bit hashes
    of their turns, with the words of the last turn and whether the conversation ends there."""
    said = F.coalesce(F.col(f"`{role}`"), F.lit("")), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = turns.where(F.col(f"`{conversation}`").isNotNull()).select(
        F.col(f"`{conversation}`").cast("long").alias("conv"),
        F.col(f"`{turn}`").alias("turn"),
        F.xxhash64(*said).alias("x"),
        F.xxhash64(F.lit(1), *said).alias("y"),
        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("depth", F.row_number().over(order)).select(
        "conv",
        "depth",
        F.bit_xor(F.xxhash64("x", "y", "depth")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("depth", "y", "x")).over(so_far).alias("b"),
        "words",
        F.lead("depth").over(order).isNull().alias("last"),
    )


def _members(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with the name and the number of conversations of their nodes."""
    prefixes = stored(prefixes, "conversation-prefixes")
    nodes = prefixes.groupBy("depth", "a", "b").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(nodes, "trie-prefixes")
    return stored(prefixes.join(nodes, ["depth", "a", "b"]).drop("a", "b"), "trie-members")


def _nodes(members: DataFrame) -> DataFrame:
    """One row per node below the root, with its parent and the subtree it is dealt with.

    ``level`` tells in which round a node's subtree is small enough, ``top`` whether the node
    is the root of such a subtree, and ``shard_depth, shard_conv`` which subtree it is.
    """
    along = Window.partitionBy("conv").orderBy("depth")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = F.floor((F.length(F.bin("n_convs")) - 1) / SHARED_BITS).cast("int")
    rows = members.withColumn("level", level)
    rows = rows.withColumn("top", ~F.coalesce(F.lag("level").over(along) == F.col("level"), F.lit(False)))
    here = F.when(F.col("top"), F.struct("depth", "conv_id"))
    rows = rows.withColumn("shard", F.last(here, ignorenulls=True).over(so_far))
    rows = rows.withColumn("parent", F.lag("conv_id").over(along))
    return rows.where("conv = conv_id").select(
        "depth", "conv_id", "parent", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("own"),
        "level", "top", F.col("shard.depth").alias("shard_depth"), F.col("shard.conv_id").alias("shard_conv"),
    )


def _received(ids: np.ndarray, depth: int, queue: MessageQueue) -> np.ndarray:
    """The sums of the messages for the nodes ``ids`` of one depth, in order."""
    sums = np.zeros((len(ids), 3), dtype=np.int64)
    messages = queue.take((-depth, int(ids[-1])))
    np.add.at(sums, np.searchsorted(ids, messages[:, 1]), messages[:, 2:])
    return sums


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of nodes that come by falling depth, each depth by ``conv_id``."""
    queue = MessageQueue(5)
    for batch in batches:
        if not batch.num_rows:
            continue
        depth, conv, parent, n, own = (batch.column(i).to_numpy() for i in range(5))
        top = batch.column(5).to_numpy(zero_copy_only=False)
        totals = np.column_stack([batch.column(i).to_numpy() for i in range(6, 9)])
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(depth)) + 1, [len(depth)]))
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            part = totals[start:end]
            part += _received(conv[start:end], int(depth[start]), queue)
            part[:, 1] += part[:, 0] == 0
            part[:, 2] += own[start:end]
            send = np.flatnonzero(~top[start:end])
            to = parent[start:end][send]
            late = np.full(len(send), 1 - int(depth[start]))
            queue.push(np.column_stack((late, to, np.ones_like(to), part[send, 1:])))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in (0, 1, 2, 3, 5)), *(pa.array(totals[:, i]) for i in range(3))],
            names=["depth", "conv_id", "parent", "n_convs", "top", *_TOTALS],
        )


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the totals of their subtrees, one round for each size of subtrees."""
    nodes = stored(nodes, "trie-nodes")
    rounds = nodes.agg(F.max("level")).first()[0]
    schema = "depth int, conv_id long, parent long, n_convs long, top boolean, " + ", ".join(f"{t} long" for t in _TOTALS)
    done = nodes.sparkSession.createDataFrame([], schema)
    for level in range(-1 if rounds is None else rounds + 1):
        arrived = _messages(done).withColumnRenamed("parent", "conv_id")
        here = nodes.where(F.col("level") == level).join(arrived, ["depth", "conv_id"], "left").fillna(0, _TOTALS)
        here = here.repartition("shard_depth", "shard_conv").sortWithinPartitions(F.desc("depth"), "conv_id")
        # the parent of the first turns is the root, which has no number here
        columns = ["depth", "conv_id", F.coalesce("parent", F.lit(0)).alias("parent"), "n_convs", "own", "top", *_TOTALS]
        done = done.unionByName(stored(here.select(*columns).mapInArrow(_pass_up, schema), "trie-totals"))
    return done


def _messages(done: DataFrame) -> DataFrame:
    """What the roots of finished subtrees send to their parents."""
    return done.where("top").groupBy((F.col("depth") - 1).alias("depth"), "parent").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )


def _digests(ends: DataFrame) -> DataFrame:
    """``depth, conv_id, ends_sha256``: a digest of the conversations that end at a node.

    Their numbers are joined in blocks; a digest has to read them in order, but never holds
    more than one block.
    """
    block = F.floor(F.col("conv") / ID_BLOCK).alias("block")
    ids = F.array_join(F.sort_array(F.collect_set("conv")).cast("array<string>"), ",").alias("ids")
    blocks = ends.groupBy("depth", "conv_id", block).agg(ids)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, None
        for batch in batches:
            out: list[tuple[int, int, str]] = []
            for depth, conv, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True):
                if (depth, conv) != last:
                    if last:
                        out.append((*last, sha.hexdigest()))
                    last, sha = (depth, conv), hashlib.sha256()
                    sha.update(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield _digest_rows(out)
        if last:
            yield _digest_rows([(*last, sha.hexdigest())])

    ordered = blocks.repartition("depth", "conv_id").sortWithinPartitions("depth", "conv_id", "block")
    return ordered.mapInArrow(digest, "depth int, conv_id long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    types = (pa.int32(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=["depth", "conv_id", "ends_sha256"]
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Every node of the trie, named by ``conv_id`` and ``depth``.

    ``parent_conv_id`` is null for the root. ``n_convs`` conversations begin with the node,
    which has ``n_children`` and, in its subtree, ``n_leaves``. ``saved_tokens`` are the words
    of the subtree that need not be processed again for conversations that share them.
    ``ends_sha256`` is a digest of the conversations that end at the node.

    ``conversations`` may name, in a column ``conversation``, those without any turn.
    """
    members = _members(_prefixes(turns, conversation, turn, role, text))
    totals = _subtree_totals(_nodes(members))

    ids = members.where("depth = 1").select("conv")
    silent = ids.limit(0)
    if conversations is not None:
        named = conversations.select(F.col(f"`{conversation}`").cast("long").alias("conv")).where("conv is not null")
        silent = stored(named.distinct().join(ids, "conv", "left_anti"), "conversations-without-turns")
    every = stored(ids.unionByName(silent).agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")), "trie-root")
    below = _messages(totals).where("depth = 0").first()
    below = {t: below[t] for t in _TOTALS} if below else {"n_children": 0, "n_leaves": 1, "saved_tokens": 0}
    root = every.where("n_convs > 0").select("*", *[F.lit(n).cast("long").alias(t) for t, n in below.items()])

    first = every.select("conv_id").where("conv_id is not null").scalar()
    ends = members.where("last").select("depth", "conv_id", "conv")
    ends = ends.unionByName(silent.select(F.lit(0).alias("depth"), first.alias("conv_id"), "conv"))
    parent = F.when(F.col("depth") == 1, first).otherwise(F.col("parent"))
    nodes = totals.select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", *_TOTALS).unionByName(
        root.select(
            "conv_id", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", *_TOTALS
        )
    )
    digests = stored(_digests(ends), "trie-ends")
    nothing = F.sha2(F.lit(""), 256)
    return nodes.join(digests, ["depth", "conv_id"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", *_TOTALS,
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
