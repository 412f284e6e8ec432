"""Remove lines that many sites share (menus, notices, licence texts) from documents.

How far a line has spread is the number of distinct sites it occurs on. A HyperLogLog
sketch per line counts them in one aggregation whose partial sketches merge; lines whose
estimate is near the threshold are counted exactly. A line of a few words may turn up on
many sites by chance, one of ``LONG_LINE`` words cannot: long lines have a lower threshold.
All of it is DataFrame operations.

A document that was copied to many sites is not boilerplate. Copies have the rest of their text
in common, too, pages that only share a notice do not. So sites count once for each rest of a
text, known by the least hash of its pairs of words, which few edits change. A line with
less than one rest for every ``1 / MIN_RESTS`` texts belongs to copies and stays.

Lines are compared without white space around them. Blank lines, null texts and rows without a
site have no lines to compare; null and empty texts come back as they are. Texts that consist of
one line are alike in having no rest. Repeated rows count as one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.tables import let, stored

MIN_SITES = 10
LONG_LINE = 50
MIN_SITES_LONG = 3
MIN_RESTS = 0.25
SKETCH_BITS = 10
WHITE_SPACE = " \t\r\u000b\f\u00a0\u3000"


def _key(line: Column) -> Column:
    """Two independent 64-bit hashes of the trimmed line; null for a blank one."""
    return let(
        F.btrim(line, F.lit(WHITE_SPACE)),
        lambda bare: F.when(
            bare != "",
            F.struct(F.xxhash64(bare).alias("h1"), F.xxhash64(F.lit(1), bare).alias("h2")),
        ),
    )


def _keys(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), _key)


def _mark(line: Column) -> Column:
    """The least hash of two successive words of a line."""
    return F.array_min(let(F.split(line, " "), lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))))


def _on_many_sites(docs: DataFrame, text: str, site: str, min_sites: int, min_sites_long: int) -> DataFrame:
    """``h1, h2, needed``: lines on as many sites as they need to count as widely shared."""
    lines = (
        docs.where(F.col(site).isNotNull())
        .select(F.col(site).alias("site"), F.explode(F.split(text, "\n")).alias("line"))
        .select("site", _key(F.col("line")).alias("k"), (F.size(F.split("line", " ")) >= LONG_LINE).alias("long"))
        .where("k is not null")
        .select("k.h1", "k.h2", "long", "site")
    )
    key = ["h1", "h2"]
    sketched = lines.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.when(F.max("long"), min_sites_long).otherwise(min_sites).alias("needed"),
    )
    error = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
    low, high = F.col("needed") * (1 - error) - 1, F.col("needed") * (1 + error) + 1
    sketched = stored(sketched.where(F.col("sites") > low), "line-sketches")
    near = sketched.where(F.col("sites") <= high).select(*key, "needed")
    exact = (
        lines.join(near, key)
        .groupBy(*key, "needed", "site")
        .agg(F.lit(1))
        .groupBy(*key, "needed")
        .agg(F.count("*").alias("sites"))
        .where("sites >= needed")
    )
    return sketched.where(F.col("sites") > high).select(*key, "needed").unionByName(exact.select(*key, "needed"))


def spread_lines(
    docs: DataFrame,
    *,
    text: str = "text",
    site: str = "source",
    min_sites: int = MIN_SITES,
    min_sites_long: int = MIN_SITES_LONG,
) -> DataFrame:
    """``h1, h2, sites``: the lines that at least ``min_sites`` sites share in different texts,
    by their hashes; for lines of :data:`LONG_LINE` words or more, ``min_sites_long``."""
    common = stored(_on_many_sites(docs, text, site, min_sites, min_sites_long), "common-lines")
    marked = F.transform(F.split(text, "\n"), lambda x: F.struct(_key(x).alias("k"), _mark(x).alias("mark")))
    marked = F.filter(marked, lambda x: x["k"].isNotNull())
    rows = (
        docs.where(F.col(site).isNotNull() & F.col(text).isNotNull())
        .select(F.col(site).alias("site"), F.xxhash64(text).alias("text"), marked.alias("lines"))
        .withColumn("marks", F.slice(F.array_sort(F.array_distinct("lines.mark")), 1, 2))
        .select("site", "text", "marks", F.explode("lines").alias("line"))
        .select("line.k.h1", "line.k.h2", "site", "text", "marks", "line.mark")
    )
    first, second = F.get("marks", F.lit(0)), F.get("marks", F.lit(1))
    rest = F.when(F.col("mark") == first, second).otherwise(first)
    shared = rows.join(common, ["h1", "h2"]).withColumn("rest", rest)
    key = ["h1", "h2", "needed"]
    texts = shared.groupBy(*key, "rest", "text").agg(F.min("site").alias("site"))
    rests = texts.groupBy(*key, "rest").agg(F.min("site").alias("site"), F.count("*").alias("texts"))
    sites = rests.groupBy(*key, "site").agg(F.sum("texts").alias("texts"), F.count("*").alias("rests"))
    found = sites.groupBy(*key).agg(
        F.count("*").alias("sites"), F.sum("texts").alias("texts"), F.sum("rests").alias("rests")
    )
    return found.where((F.col("sites") >= F.col("needed")) & (F.col("rests") >= F.col("texts") * MIN_RESTS)).select(
        "h1", "h2", "sites"
    )


def remove_spread_lines(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = MIN_SITES,
    min_sites_long: int = MIN_SITES_LONG,
) -> DataFrame:
    """``docs`` with widely shared lines taken out of ``text``; all columns and rows stay.

    Documents and their lines to remove are merged by ``doc_id`` at every size, so that the
    plan does not change once the lines no longer fit into a broadcast.
    """
    lines = stored(
        spread_lines(docs, text=text, site=site, min_sites=min_sites, min_sites_long=min_sites_long),
        "spread-lines",
    )
    hit = (
        docs.select(F.col(doc_id).alias("hit_id"), F.explode(F.array_distinct(_keys(F.col(text)))).alias("k"))
        .where("k is not null")
        .select("hit_id", "k.h1", "k.h2")
        .join(lines.select("h1", "h2"), ["h1", "h2"], "left_semi")
        .groupBy("hit_id")
        .agg(F.collect_set(F.struct("h1", "h2")).alias("hit_lines"))
    )
    hit = stored(hit, "documents-with-spread-lines")

    left = F.filter(
        F.split(F.col(text), "\n"), lambda x: ~F.coalesce(F.array_contains(F.col("hit_lines"), _key(x)), F.lit(False))
    )
    joined = docs.join(hit.hint("merge"), docs[doc_id].eqNullSafe(hit["hit_id"]), "left")
    new = F.when(F.col("hit_lines").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    return joined.withColumn(text, new).select(*[F.col(f"`{c}`") for c in docs.columns])
