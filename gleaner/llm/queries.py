"""The corpus operators applied to a folder of tables: ``documents``, ``benchmark``,
``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    entropy_balance,
    jaccard_join,
    language_id,
    line_spread,
    quality,
    site_style_tree,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside a benchmark passage, and the items found."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    hits = decontamination.contamination(docs, items).withColumnRenamed("doc_id", "hit_id")
    counted = docs.select("doc_id", F.size(decontamination.words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hits, counted["doc_id"].eqNullSafe(hits["hit_id"]), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return line_spread.remove_spread_lines(_table(spark, folder, "documents"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus kept for testing a model."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _held_out(4, 2))
    model = language_id.train(docs.where("not held_out"))
    return language_id.predict(docs, model, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _held_out(4, 2))
    model = quality.train(docs, _table(spark, folder, "labels").where(~_held_out(4, 2)))
    scored = quality.score(docs, model, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _held_out(3, 1))
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~_held_out(3, 1)))
    scored = toxicity.score(docs, model, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text they give."""
    description = byte_bpe.read_description(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _table(spark, folder, "documents")
    encoded = byte_bpe.encode(docs, description, keep=["doc_id"])
    decoded = byte_bpe.decode(encoded, description, keep=["doc_id", "ids"])
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of equal texts, its links and its group."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links, its group, and whether it stays when groups are thinned."""
    found = embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = site_style_tree.main_texts(_table(spark, folder, "pages"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes of every document if the sources, in the order of their
    names, weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return entropy_balance.balance(docs, weights).select("doc_id", "size", "source_size", "target", taken, "copies")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding.

    Entries are rounded down to 1024ths and counted from -100000 of them, as whole numbers
    whose sums are exact in any order. ``deviation`` is the squared distance from the mean
    times the squared number of vectors; null if it is too large for a 64-bit integer.
    """
    vectors = whitening.usable(_table(spark, folder, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    found = whitening.whiten(vectors.select("vec_id", whole.alias("whole")), column="whole")
    n = F.lit(found.count).cast("long")
    sums = F.array(*[F.lit(int(s)).cast("long") for s in found.sums])
    apart = F.zip_with("whole", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    rows = found.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("components").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in found.explained]).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
