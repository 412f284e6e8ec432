"""Clean a corpus in five stages and turn it into tokens.

Each stage takes the documents that the one before it kept and returns those it keeps; the
last one returns their tokens. :func:`run` writes every stage's result to the shared work
folder before the next begins, so that a failed stage costs only its own work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm import byte_bpe, decontamination, jaccard_join, line_spread, toxicity
from gleaner.llm.tables import stored

TOXIC = 0.7
TOKENIZER = "byte_bpe_50k.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely than :data:`TOXIC` to be toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(docs, labels)
    marked = docs.select(F.col("doc_id").alias("toxic_id"), F.xxhash64("text").alias("toxic_text"), "text")
    scored = toxicity.score(marked, model, keep=["toxic_id", "toxic_text"])
    toxic = stored(scored.where(F.col("score") >= TOXIC).select("toxic_id", "toxic_text"), "toxic-documents")
    same = F.col("doc_id").eqNullSafe(F.col("toxic_id")) & (F.xxhash64("text") == F.col("toxic_text"))
    return docs.join(toxic, same, "left_anti")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sites share."""
    return line_spread.remove_spread_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, checked to decode to the text.

    They are stored in between, so that a task never needs two Python processes at once.
    """
    description = byte_bpe.read_description(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    docs = docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    encoded = stored(byte_bpe.encode(docs, description, keep=["doc_id", "lang", "source", "digest"]), "encoded-documents")
    decoded = byte_bpe.decode(encoded, description, keep=["doc_id", "lang", "source", "digest", "ids"])
    exact = F.sha2("decoded", 256) == F.col("digest")
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
