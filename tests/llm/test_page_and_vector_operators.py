"""Page texts, archive revisits and embeddings. All pages and records are made up."""

import datetime as dt
import math

import numpy as np

from gleaner.llm import embedding_dedup, revisits, site_style_tree


def test_main_text_of_a_page(spark):
    page = """<html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
      <div id="cookie-notice">We use cookies</div><nav><a>Home</a></nav><header>Site</header>
      <main><article><h1>A &amp; B</h1><p>One<b>two</b>&nbsp; three<p>four<br>five
      <form><input>Mail</form><div class="ad">Buy</div><script>var a = "</p>";</script><!-- no --></article>
      <section id="comments"><article class="comment">Me first</article></section></main>
      <aside>More</aside><footer>Terms</footer></body></html>"""
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "?", ""), (4, "http://b.example", "<p>plain &lt;text"), (5, "x", "a < b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in site_style_tree.main_texts(pages, keep=["page_id"]).collect()}
    assert got == {1: "A & B Onetwo three four five", 2: "", 3: "", 4: "plain <text", 5: "a < b"}


def test_what_all_pages_of_a_site_share_is_template(spark):
    rows = [(i, f"http://c.example/{i}", f"<div class=x>Same on all</div><div class=y>Story {i} of many</div>") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in site_style_tree.main_texts(pages, keep=["page_id"]).collect()}
    assert got == {i: f"Story {i} of many" for i in range(30)}


def test_copies_on_a_site_do_not_make_its_texts_template(spark):
    texts = ["The same story"] * 90 + [f"Story {i} of few" for i in range(10)]
    rows = [(i, f"http://d.example/{i}", f"<div>Page {i}</div><article><p>{t}</p></article>") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in site_style_tree.main_texts(pages, keep=["page_id"]).collect()}
    assert all(t in got[i] for i, t in enumerate(texts))


def test_a_story_beside_marked_teasers_is_the_text(spark):
    card = '<article class="card">Read this too</article>'
    rows = [(i, f"http://e.example/{i}", f"<div>Story {i} of many, told at length</div>{card}{card}") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in site_style_tree.main_texts(pages, keep=["page_id"]).collect()}
    assert got == {i: f"Story {i} of many, told at length" for i in range(30)}


def test_names_inside_an_article_remove_no_important_text(spark):
    def page(i):
        return f"""<article><h2 id="search-methods">Methods {i}</h2><section id="related-work">Work {i}</section>
          <div class="social">Impact {i}</div><div class="share">Send to friends</div></article>"""

    rows = [(i, f"http://f.example/{i}", page(i)) for i in range(30)] + [(30, "http://g.example/", page(30))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in site_style_tree.main_texts(pages, keep=["page_id"]).collect()}
    assert got == {i: f"Methods {i} Work {i} Impact {i}" for i in range(30)} | {30: "Methods 30 Work 30"}


def test_pages_that_parameters_select_have_keys_of_their_own(spark):
    same = ["http://www.a.org/x?b=2&a=1#top", "https://a.org:443/x/?a=1&b=2&utm_source=n&sid=0123456789abcdef01234567"]
    other = ["a.org/x?a=1&b=2&ref=7", "a.org/x?a=1&b=2&ref=8", "a.org/x?a=1&b=2&sid=03/04/21/1200", "a.org/x?a=1&b=2&sid=5"]
    rows = spark.createDataFrame([(u,) for u in same + other], "url string")
    keys = [r[0] for r in rows.select(revisits.canonical_url(rows["url"])).collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 5


def test_revisits(spark):
    def at(day, second=0):
        return dt.datetime(2024, 1, day, 12, 0, second)

    rows = [
        (1, "response", "http://www.A.example/p?b=2&a=1#x", at(1), [("ETag", '"1"'), ("Content-Length", "9"), ("Date", "old")]),
        (2, "revisit", "https://a.example/p/?a=1&b=2&utm_source=m", at(2), [("etag", 'W/"1"'), ("Date", "new"), ("Content-Length", "0")]),
        (3, "revisit", "http://a.example/p?a=1&b=2", at(3), [("ETag", '"2"')]),
        (4, "response", "http://a.example/p?a=1&b=2", at(3), [("ETag", '"2"')]),
        (5, "revisit", "http://a.example/p?a=1&b=2", at(3, 5), [("ETag", '"2"')]),
        (6, "revisit", "http://a.example/p?a=1&b=2", at(4), None),
        (7, "revisit", "http://other.example/", at(4), [("ETag", '"2"')]),
        (8, "revisit", None, at(4), [("ETag", '"2"')]),
        (9, "revisit", "http://a.example/p?a=1&b=2", None, []),
        (10, None, None, None, None),
    ]
    schema = "record_id long, kind string, url string, captured_at timestamp, headers array<struct<name:string,value:string>>"
    records = spark.createDataFrame(rows, schema)
    got = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r["outcome"], r["refers_to"]) for i, r in got.items()} == {
        2: ("resolved", 1), 3: ("changed", 1), 5: ("resolved", 4), 6: ("unverified", 4), 7: ("missing", None), 8: ("missing", None), 9: ("missing", None),
    }
    assert {h["name"].lower(): h["value"] for h in got[2]["headers"]} == {"etag": 'W/"1"', "content-length": "9", "date": "new"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_near_embeddings_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 16))
    rows = []
    for i in range(900):
        v = centres[i % 40] + random.normal(size=16) * random.choice([0.05, 0.25])
        rows.append((i, [float(x) for x in v], i % 3))
    rows += [(900 + i, rows[7][1], 7 % 3) for i in range(30)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [math.nan] * 16, 1), (1003, [None] * 16, 1), (1004, [], 1), (1005, rows[1][1], None), (1006, [1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = embedding_dedup.near_duplicates(vectors, shard=150).collect()
    names = [r[0] for r in rows if r[0] < 1000]
    table = np.array([np.array(r[1], dtype=np.float32).astype(float) for r in rows if r[0] < 1000])
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows if r[0] < 1000])
    near = (table @ table.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    low = np.arange(len(names))
    for _ in range(50):
        low = np.minimum(low, np.where(near, low[None, :], len(names)).min(axis=1))
    want = {n: (int(near[k].sum()), names[low[k]]) for k, n in enumerate(names)} | {i: (0, i) for i in range(1000, 1007)}
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found}
    assert got.keys() == want.keys()
    links = sum(w[0] for w in want.values())
    assert 0.98 * links <= sum(g[0] for g in got.values()) <= links
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.98 * len(want)


def test_repeated_vectors_come_out_once_each(spark):
    rows = [(1, [1.0, 0.0], 1)] * 3 + [(2, [0.99, 0.01], 1), (3, [0.0, 1.0], 1), (3, [0.0, 1.0], 2), (None, None, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = embedding_dedup.near_duplicates(vectors).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        map(str, [(1, 3, 1)] * 3 + [(2, 3, 1), (3, 0, 3), (3, 0, 3), (None, 0, None)])
    )
    assert embedding_dedup.near_duplicates(vectors.limit(0)).count() == 0


def test_a_search_is_tested_where_links_are_rare():
    class FirstNodes:
        """A poor graph, whose search sees no more than the first nodes."""

        def search(self, queries, beam):
            near = queries @ nodes[:beam].T
            ids = np.argsort(-near, axis=1)
            return ids, np.take_along_axis(near, ids, axis=1)

    random = np.random.default_rng(6)
    nodes, queries = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in random.normal(size=(2, 1000, 32)))
    queries[550] = nodes[900]
    assert embedding_dedup.near_pairs(FirstNodes(), nodes, queries, 0.93).tolist() == [[550, 900]]
