"""Find passages of test sets in training texts by winnowing.

Words are compared in lower case (A to Z only) and without punctuation. A passage is a
window of ``span`` consecutive words of a test item, or a whole item that is shorter.
Every window is named by the smallest hash among its ``gram``-word sequences. Neighbouring
windows mostly share that smallest hash, so a text has few distinct ones, yet two texts that
share a window always share its hash: no shared passage of ``span`` words is missed. Only
texts with a hash of the test set are looked at again, and there the windows under a shared
hash are compared word for word. All of it is DataFrame operations.

Null and empty texts have no words and no hits. Repeated ids count as one text with the
passages of all its rows. Repeated test items, or items that share passages, are all reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.tables import let, stored

SPAN = 10
GRAM = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, digits and all non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _window_hashes(tokens: Column, span: int, gram: int) -> Column:
    """For each window of ``span`` words, by its start, the smallest hash of its grams."""

    def grams(w: Column) -> Column:
        return F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, gram)]))

    def smallest(g: Column) -> Column:
        per_window = span - gram + 1
        low = F.transform(g, lambda x, i: F.least(x, *[F.get(g, i + k) for k in range(1, per_window)]))
        return F.slice(low, 1, F.greatest(F.size(g) - F.lit(span - 1), F.lit(0)))

    return let(let(tokens, grams), smallest)


def _whole_hashes(tokens: Column, length: int) -> Column:
    """The hash of every run of exactly ``length`` words, by its start."""
    seed = F.lit(-length)

    def runs(w: Column) -> Column:
        all_runs = F.transform(
            w, lambda x, i: F.xxhash64(seed, x, *[F.get(w, i + k) for k in range(1, length)])
        )
        return F.slice(all_runs, 1, F.greatest(F.size(w) - F.lit(length - 1), F.lit(0)))

    return let(tokens, runs)


def _hashes(tokens: Column, span: int, gram: int, short: list[int]) -> list[tuple[int, Column]]:
    return [(span, _window_hashes(tokens, span, gram))] + [
        (n, _whole_hashes(tokens, n)) for n in short
    ]


def _windows(tokens: Column, hashes: list[tuple[int, Column]], wanted: Column | None) -> Column:
    """Windows as structs of start, length and words; only those under a ``wanted`` hash."""

    def of(length: int, hashed: Column) -> Column:
        def cut(w: Column) -> Column:
            found = F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
            if wanted is not None:
                found = F.filter(found, lambda x: F.array_contains(wanted, x["h"]))
            return F.transform(
                found,
                lambda x: F.struct(
                    x["h"].alias("hash"),
                    x["i"].alias("start"),
                    F.lit(length).alias("length"),
                    F.array_join(F.slice(w, x["i"] + 1, length), " ").alias("words"),
                ),
            )

        return let(tokens, cut)

    return F.concat(*[of(n, h) for n, h in hashes])


def item_windows(items: DataFrame, item_id: str, text: str, span: int, gram: int) -> DataFrame:
    """``item_id, hash, length, words``: one row per window of each test item."""
    tokens = items.select(F.col(item_id).alias("item_id"), words(F.col(text)).alias("tokens"))
    whole = F.struct(
        F.lit(None).cast("long").alias("hash"),
        F.lit(0).alias("start"),
        F.size("tokens").alias("length"),
        F.array_join("tokens", " ").alias("words"),
    )
    long_ones = _windows(F.col("tokens"), [(span, _window_hashes(F.col("tokens"), span, gram))], None)
    windows = F.when(F.size("tokens") >= span, long_ones).when(F.size("tokens") > 0, F.array(whole))
    return tokens.select("item_id", F.explode(windows).alias("w")).select("item_id", "w.*")


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    *,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    span: int = SPAN,
    gram: int = GRAM,
) -> tuple[DataFrame, DataFrame]:
    """Where texts hold passages of test items.

    Returns the passages found, ``doc_id, start, length, words`` (word positions from 0),
    each once per place, and the table ``item_id, length, words`` that tells which items a
    passage belongs to.
    """
    tests = stored(item_windows(items, item_id, text, span, gram), "test-windows")
    short = sorted(r[0] for r in tests.where(F.col("length") < span).select("length").distinct().collect())
    for n in short:
        tests = tests.withColumn(
            "hash",
            F.when(F.col("length") == n, F.get(_whole_hashes(F.split("words", " "), n), F.lit(0))).otherwise(F.col("hash")),
        )
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tokens = words(F.col("text"))
    prints = let(
        tokens,
        lambda w: F.array_distinct(F.concat(*[h for _, h in _hashes(w, span, gram, short)])),
    )
    shared = stored(
        texts.select("doc_id", F.explode(prints).alias("hash"))
        .join(tests.select("hash").distinct(), "hash")
        .groupBy("doc_id")
        .agg(F.collect_set("hash").alias("wanted")),
        "shared-hashes",
    )
    windows = texts.join(shared, texts["doc_id"].eqNullSafe(shared["doc_id"])).select(
        texts["doc_id"],
        F.explode(
            F.transform(
                F.array(F.struct(tokens.alias("w"), F.col("wanted").alias("wanted"))),
                lambda x: _windows(x["w"], _hashes(x["w"], span, gram, short), x["wanted"]),
            )[0]
        ).alias("window"),
    )
    passages = tests.select("length", "words").distinct()
    found = windows.select("doc_id", "window.start", "window.length", "window.words").join(
        passages, ["length", "words"], "left_semi"
    )
    return found.distinct(), tests.select("item_id", "length", "words").distinct()


def contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """One row per text with a passage: ``doc_id, n_hit, item_ids``.

    ``n_hit`` counts the words inside any passage, ``item_ids`` lists the test items with a
    passage in the text in the order of their ids as strings.
    """
    found, owners = find_passages(docs, items, **options)
    found = stored(found, "passages")
    end = F.col("places")

    def cover(state: Column, place: Column) -> Column:
        stop = place["start"] + place["length"]
        return F.struct(
            F.greatest(state["stop"], stop).alias("stop"),
            (state["n"] + F.greatest(stop - F.greatest(state["stop"], place["start"]), F.lit(0))).alias("n"),
        )

    start = F.struct(F.lit(0).alias("stop"), F.lit(0).alias("n"))
    hit = (
        found.groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("places"))
        .select("doc_id", F.aggregate(end, start, cover)["n"].cast("long").alias("n_hit"))
    )
    held = (
        found.select("doc_id", "length", "words")
        .distinct()
        .join(owners, ["length", "words"])
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    held = held.withColumnRenamed("doc_id", "held_id")
    return hit.join(held, hit["doc_id"].eqNullSafe(held["held_id"])).drop("held_id")


def without_contaminated(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of a test item, unchanged."""
    hit = contamination(docs, items, doc_id=doc_id, **options).select(F.col("doc_id").alias("hit_id"))
    return docs.join(hit, docs[doc_id].eqNullSafe(hit["hit_id"]), "left_anti")
