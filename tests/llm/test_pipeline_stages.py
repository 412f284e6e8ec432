"""Each stage of the corpus pipeline on small made-up documents, odd rows included."""

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=40):
    pick = random.Random(str(seed))
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """A folder with labels and a benchmark; every tenth labelled text is toxic."""
    folder = f"{scratch}/pipeline-tables"
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", words("q", 12))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, texts):
    rows = [(i, t, "en", f"site{i % 20}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n", "one", "one"]


def kept(stage, spark, docs, folder):
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    return result.collect()


def test_toxic_documents_go(spark, tables):
    texts = [words(i) + (" vilevile x vilevile" if i % 10 == 0 else "") for i in range(400)]
    docs = documents(spark, [*texts, *ODD])
    got = sorted(r.doc_id for r in kept(pipeline.drop_toxic, spark, docs.unionAll(docs.where("doc_id in (1, 10)")), tables))
    assert got == sorted([1] + [i for i in range(405) if i % 10 or i >= 400])
    assert kept(pipeline.drop_toxic, spark, docs.limit(0), tables) == []


def test_shared_lines_go(spark, tables):
    docs = documents(spark, [f"{words(i)}\nSubscribe now" for i in range(20)] + ODD)
    got = {r.doc_id: (r.text, r.n_chars) for r in kept(pipeline.drop_shared_lines, spark, docs, tables)}
    assert got == {i: (t, None if t is None else len(t)) for i, t in enumerate([words(i) for i in range(20)] + ODD)}


def test_one_of_each_group_stays(spark, tables):
    base = words("base", 90)
    docs = documents(spark, [base, base, base + " end", words("other"), *ODD])
    got = {r.doc_id for r in kept(pipeline.drop_near_copies, spark, docs, tables)}
    assert {0, 3} <= got and not got & {1, 2} and 8 not in got


def test_contaminated_documents_go(spark, tables):
    docs = documents(spark, [words(1) + " " + words("q", 12), words(2), *ODD])
    got = {r.doc_id for r in kept(pipeline.drop_contaminated, spark, docs, tables)}
    assert got == set(range(1, 7))


def test_tokens_decode_to_the_text(spark, tables):
    rows = pipeline.encode(spark, documents(spark, [words(1), "äöü 天地", *ODD]), tables).collect()
    assert all(r.exact and r.n_tokens == len(r.ids) for r in rows) and len(rows) == 7
