"""The text operators against brute force, and on odd rows. All texts are made up."""

import random
import re

import pytest

from gleaner.llm import decontamination, jaccard_join, language_id, line_spread, quality, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, score string, hash string, a string"


def words(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(2, 5))) for _ in range(n)]


def frame(spark, texts, **columns):
    """Documents with columns whose names the operators use themselves."""
    rows = [
        (i, t, columns.get("source", lambda i: f"site{i % 12}")(i), columns.get("lang", lambda i: "x")(i), "own", "own", "own")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "  \n ", "!?", "one", "one", "ein Wort", "\x00\n\x00", "x" * 70_000, " ".join(words(1, 20_000))]


def shared_passages(text, items, span=10):
    def split(t):
        lower = (t or "").translate({c: c + 32 for c in range(65, 91)})
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    doc, hit, found = split(text), set(), set()
    for i, item in items:
        w = split(item)
        n = min(span, len(w))
        for s in range(len(w) - n + 1 if n else 0):
            for p in range(len(doc) - n + 1):
                if doc[p : p + n] == w[s : s + n]:
                    hit |= set(range(p, p + n))
                    found.add(str(i))
    return len(hit), sorted(found)


def test_contamination_equals_brute_force(spark):
    tests = [" ".join(words(s, n)) for s, n in ((1, 30), (2, 10), (3, 9), (4, 3), (5, 1), (6, 14))]
    items = [*enumerate(tests), (20, None), (21, "?!"), (22, tests[0]), (23, "Été ÉTÉ " + tests[1])]
    texts = [None, "", "?"]
    pick = random.Random(7)
    for k in range(60):
        body = words(100 + k, pick.randint(0, 40))
        part = pick.choice(tests).split()
        s = pick.randint(0, len(part) - 1)
        at = pick.randint(0, len(body))
        body[at:at] = part[s : s + pick.randint(1, 16)]
        texts.append(pick.choice([" ", ", ", "\n"]).join(body).upper() if k % 3 else " ".join(body))
    found = decontamination.contamination(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: (r["n_hit"], list(r["item_ids"])) for r in found.collect()}
    want = {i: shared_passages(t, items) for i, t in enumerate(texts)}
    assert got == {i: w for i, w in want.items() if w[0]}


def test_similar_groups_equal_brute_force(spark):
    pick, texts = random.Random(3), list(ODD)
    for k in range(12):
        base = words(200 + k, pick.randint(6, 120))
        for _ in range(6):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = "new" + pick.choice("abc")
            texts.append(" ".join(copy))
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\W\d_]+|\d+", (t or "").lower())
        n = min(5, len(w))
        sets[i] = {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if w else set()
    linked = {
        i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets
    }
    group = {i: i for i in sets}
    for _ in sets:
        group = {i: min([group[i], *(group[j] for j in linked[i])]) for i in sets}
    docs = frame(spark, texts)
    got = {r["doc_id"]: (r["n_links"], r["group_id"]) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {i: (len(linked[i]), group[i]) for i in sets}
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in sets if group[i] == i)


def test_lines_of_many_sites_go_and_copies_stay(spark):
    own = [" ".join(words(i, 30)) for i in range(24)]
    long = " ".join(words(99, 60))
    texts = [f"{t}\n  Read our terms\n{t[::-1]}" for t in own] + [f"{own[i]}{i}\n{long}\n{own[i + 3]}{i}" for i in range(3)]
    texts += ["Read our terms", *ODD]
    docs = frame(spark, texts)
    cleaned = line_spread.remove_spread_lines(docs)
    assert cleaned.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    want = [f"{t}\n{t[::-1]}" for t in own] + [f"{own[i]}{i}\n{own[i + 3]}{i}" for i in range(3)]
    want += ["", *texts[28:]]
    assert got == dict(enumerate(want))


def test_segments_are_maximal():
    assert toxicity.maximal_segments([0, 2, 30], [3.0, 2.0, 4.0], 0.5) == [(0, 3, 4.5), (30, 31, 4.0)]
    assert toxicity.maximal_segments([], [], 0.5) == []


def test_models_learn_on_made_up_texts(spark):
    def text(i):
        body = words(i, 40, "abcdefgh" if i % 2 else "mnopqrst")
        if i % 3 == 0:
            body[10:12] = ["vileness", "vilest", "vile"]
        return (" ** " if i % 5 == 0 else " ").join(body)

    docs = frame(spark, [text(i) for i in range(600)] + ODD, lang=lambda i: "ab"[i % 2] if i < 600 else None)
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 5 != 0)) for i in range(600)], "doc_id long, toxic int, quality int")
    train, old = docs.where("doc_id < 400 or doc_id >= 600"), labels.where("doc_id < 400")
    language = language_id.predict(docs, language_id.train(train), keep=docs.columns).collect()
    assert all(r["lang_pred"] == "ab"[r["doc_id"] % 2] for r in language if 400 <= r["doc_id"] < 600)
    assert [r["lang_pred"] for r in language if r["doc_id"] in (600, 601, 602, 603)] == ["und"] * 4
    toxic = toxicity.score(docs, toxicity.train(train, old), keep=["doc_id"]).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in toxic if 400 <= r["doc_id"] < 600)
    good = quality.score(docs, quality.train(train, old), keep=["doc_id"]).collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 5 != 0) for r in good if 400 <= r["doc_id"] < 600]
    assert sum(right) >= 0.95 * len(right)
    assert len(language) == len(toxic) == len(good) == 600 + len(ODD)
    assert all(0 <= r["score"] <= 1 for r in [*language, *toxic, *good])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    one = frame(spark, ["some text"])
    assert decontamination.without_contaminated(none, items).count() == 0
    assert decontamination.without_contaminated(one, items).count() == 1
    assert line_spread.remove_spread_lines(none).count() == 0
    assert jaccard_join.one_of_each_group(none).count() == 0
    assert language_id.predict(one, language_id.train(none), keep=["doc_id"]).collect()[0]["lang_pred"] == "und"
    assert toxicity.score(one, toxicity.train(none, labels), keep=["doc_id"]).collect()[0]["score"] < 0.5
    assert quality.score(one, quality.train(none, labels), keep=["doc_id"]).collect()[0]["score"] == pytest.approx(0.5)
