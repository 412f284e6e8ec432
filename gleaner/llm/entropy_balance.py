"""Mix the sources of a corpus to target weights by entropy balancing.

Every source gets a number of words to contribute. Of all ways to repeat or drop documents
that meet these numbers, entropy balancing takes the one closest to leaving every document
as it is (least relative entropy). Its rates have the form ``exp(tilt * size)``, bounded by
``max_copies``, with one tilt per source: a root of the convex dual, found by Newton steps
that are each one aggregation. Rates then become whole copies whose words add up to the
target as closely as the sizes of the documents allow.

A rate depends on source and size alone. So the work is done on the number of documents of
each source and size, which is far smaller than the corpus, and only the last step goes back
to single documents. All of it is DataFrame operations.

Null and empty texts have no words and are taken once or not at all. Rows without a source
form a source of their own. Repeated rows count as documents of their own. Equal input gives
equal output, whatever its order. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.tables import stored

MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-7
PARTS = 4096

_KEY = ["unnamed", "source"]


def _key(column: str) -> list:
    """A source as two columns that are never null, so that joins find the null source too."""
    source = F.col(f"`{column}`")
    return [source.isNull().alias("unnamed"), F.coalesce(source.cast("string"), F.lit("")).alias("source")]


def document_sizes(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id, unnamed, source, size``: the number of words of every document."""
    size = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), *_key(source), size.alias("size"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """The words each source has and shall contribute: ``unnamed, source, source_size, target``.

    ``weights`` has the columns ``source`` and ``weight``; a source without a weight
    contributes nothing. The sources share as many words as the corpus has, in proportion to
    their weights. None gives more than ``max_copies`` times what it has; the others make up
    for it. The window runs over one row per source.
    """
    total = sizes.groupBy(*_KEY).agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(*_key("source")).agg(F.max("weight").cast("double").alias("weight"))
    total = stored(total.join(weights, _KEY, "left").fillna(0.0, ["weight"]), "source-sizes")
    limit = F.col("source_size") * max_copies
    # With sources in the order in which they reach their limits, the share of a unit of
    # weight rises while they do and falls afterwards: its maximum is the final one.
    order = Window.orderBy(limit / F.col("weight"), *_KEY)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    words = total.agg(F.sum("source_size")).scalar()
    share = (words - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(onwards)
    unit = total.where("weight > 0").select(share.alias("share")).agg(F.max("share")).scalar()
    target = F.when(F.col("weight") > 0, F.least(limit.cast("double"), F.col("weight") * unit)).otherwise(0.0)
    return total.select(*_KEY, "source_size", target.alias("target"))


def solve_tilts(cells: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """The ``tilt`` of every source that has words and shall give some.

    Each step takes, for all sources at once, the words that the present tilts give and their
    derivative. A Newton step on the logarithm that leaves the known bounds of the root is
    replaced by halving them.
    """
    top = math.log(max_copies)
    known = cells.where("size > 0").groupBy(*_KEY).agg(
        (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("scale"), F.min("size").alias("shortest")
    )
    # at this tilt even the shortest document is taken max_copies times
    most = top * F.col("scale") / F.col("shortest")
    growing = F.col("target") > F.col("source_size")
    full = F.col("target") >= F.col("source_size") * (max_copies - TOLERANCE)
    state = stored(
        targets.where("target > 0").join(known, _KEY).select(
            *_KEY, "target", "scale",
            F.when(full, most).otherwise(0.0).alias("tilt"),
            F.when(growing, 0.0).otherwise(-1e300).alias("low"),
            F.when(growing, most).otherwise(0.0).alias("high"),
            full.alias("done"),
        ),
        "tilts",
    )
    while not state.where("not done").isEmpty():
        x = F.col("size") / F.col("scale")
        free = x * F.col("tilt") < top
        words = F.col("n") * F.col("size") * F.when(free, F.exp(x * F.col("tilt"))).otherwise(float(max_copies))
        sums = cells.where("size > 0").join(state, _KEY).groupBy(*state.columns).agg(
            F.sum(words).alias("words"), F.sum(F.when(free, words * x)).alias("slope")
        )
        error = F.log(F.col("words") / F.col("target"))
        sums = sums.select(
            *_KEY, "target", "scale", "tilt", "done", error.alias("error"),
            (F.col("tilt") - error * F.col("words") / F.nullif("slope", F.lit(0.0))).alias("newton"),
            F.when(error < 0, F.col("tilt")).otherwise(F.col("low")).alias("low"),
            F.when(error > 0, F.col("tilt")).otherwise(F.col("high")).alias("high"),
        )
        found = (F.abs("error") < TOLERANCE) | (F.col("high") - F.col("low") <= 1e-15 * F.abs("high"))
        done = F.col("done") | found
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        step = F.when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(
            sums.select(
                *_KEY, "target", "scale", F.when(done, F.col("tilt")).otherwise(step).alias("tilt"),
                "low", "high", done.alias("done"),
            ),
            "tilts",
        )
    return state.select(*_KEY, "scale", "tilt")


def round_rates(cells: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``cells`` with ``copies``, the copies that its ``n`` documents get together.

    ``cells`` has the columns ``size``, ``n``, ``rate`` and ``target`` besides the source. From
    long documents to short ones, fractions of copies are carried on to the next size. What
    the words still miss of the target, or exceed it by, is then made up with documents that
    fit into the gap, until none does.
    """
    longest_first = Window.partitionBy(*_KEY).orderBy(F.desc("size"))
    so_far = F.sum(F.col("n") * F.col("rate")).over(longest_first)
    copies = F.floor(so_far + 0.5) - F.coalesce(F.lag(F.floor(so_far + 0.5)).over(longest_first), F.lit(0))
    copies = F.greatest(F.lit(0), F.least(copies, F.col("n") * max_copies))
    cells = stored(cells.select("*", copies.cast("long").alias("copies")), "copies-by-size")
    while True:
        gap = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy(*_KEY))
        room = F.when(F.col("gap") > 0, F.col("n") * max_copies - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("gap"))
        before = longest_first.rowsBetween(Window.unboundedPreceding, -1)
        used = F.coalesce(F.sum(F.col("room") * F.col("size")).over(before), F.lit(0))
        step = F.when(
            fits, F.greatest(F.lit(0), F.least(F.col("room"), F.floor((F.abs("gap") - used) / F.col("size"))))
        ).otherwise(0)
        moved = (
            cells.withColumn("gap", gap)
            .withColumn("room", F.when(fits, room).otherwise(0))
            .withColumn("step", step.cast("long"))
            .withColumn("copies", F.col("copies") + F.col("step") * F.signum("gap").cast("long"))
        )
        moved = stored(moved.select(*cells.columns, "step"), "copies-by-size")
        if moved.where("step > 0").isEmpty():
            return cells
        cells = moved.drop("step")


def balance(
    docs: DataFrame,
    weights: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, rate,
    copies``, one row per row of ``docs``. For ``weights`` see :func:`source_targets`."""
    sizes = document_sizes(docs, doc_id=doc_id, text=text, source=source)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    sizes = stored(sizes.withColumn("part", part), "document-sizes")
    parts = stored(sizes.groupBy(*_KEY, "size", "part").agg(F.count("*").alias("n_part")), "documents-by-size")
    cells = parts.groupBy(*_KEY, "size").agg(F.sum("n_part").alias("n"))
    targets = stored(source_targets(sizes, weights, max_copies), "source-targets")

    cells = stored(cells.join(targets, _KEY), "documents-by-size")
    tilts = solve_tilts(cells.drop("source_size", "target"), targets, max_copies)
    tilted = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(math.log(max_copies))))
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(tilted, F.lit(0.0)))
    cells = round_rates(cells.join(tilts, _KEY, "left").withColumn("rate", rate).drop("tilt", "scale"), max_copies)

    # Documents of one source and size share their copies evenly; what is left over goes to
    # the first in an order by hash. The order is taken part by part, so that a size which a
    # third of all documents have is not the work of one task.
    by_part = Window.partitionBy(*_KEY, "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.withColumn("earlier", F.coalesce(F.sum("n_part").over(by_part), F.lit(0))).drop("n_part")
    plan = stored(earlier.join(cells, [*_KEY, "size"]), "copies-by-part")
    rank = F.row_number().over(
        Window.partitionBy(*_KEY, "size", "part").orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id")
    )
    ranked = sizes.withColumn("rank", rank).join(plan, [*_KEY, "size", "part"])
    each, over = F.floor(F.col("copies") / F.col("n")), F.col("copies") % F.col("n")
    copies = each + F.when(F.col("rank") + F.col("earlier") <= over, 1).otherwise(0)
    return ranked.select("doc_id", "size", "source_size", "target", "rate", copies.cast("int").alias("copies"))


def mixed(docs: DataFrame, copies: DataFrame, *, doc_id: str = "doc_id") -> DataFrame:
    """The documents of the mix: every row of ``docs`` as often as ``copies`` says (the result
    of :func:`balance`). Rows that share an id take the most copies that any of them has."""
    wanted = copies.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.join(wanted, F.col(f"`{doc_id}`").eqNullSafe(F.col("_id")))
    repeated = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.drop("_id", "_copies", "_copy")
