"""Shared lines of originals and copies, and toxicity of whole texts, on made-up documents."""

import random

from gleaner.llm import line_spread, toxicity

DOCS = "doc_id long, text string, source string, score string"


def words(seed, n):
    pick = random.Random(str(seed))
    return ["".join(pick.choices("abcdefghij", k=7)) for _ in range(n)]


def docs_of(spark, texts, sites=20):
    return spark.createDataFrame([(i, t, f"site{i % sites}", "x") for i, t in enumerate(texts)], DOCS)


def cleaned(spark, texts, sites=20):
    found = line_spread.remove_spread_lines(docs_of(spark, texts, sites)).collect()
    return [t for _, t in sorted((r["doc_id"], r["text"]) for r in found)]


def brute_clean(texts, sites=20):
    """Remove lines that enough sites share in texts without any other line in common."""
    split = [[line.strip() for line in t.split("\n")] for t in texts]
    gone = set()
    for line in {line for t in split for line in t if line}:
        rests = {}
        for i, t in enumerate(split):
            if line in t:
                rests.setdefault(tuple(x for x in t if x and x != line), i % sites)
        needed = 3 if len(line.split()) >= 50 else 10
        if len(set(rests.values())) >= needed:
            gone.add(line)
    return ["\n".join(a for a, b in zip(t.split("\n"), s, strict=True) if b not in gone) for t, s in zip(texts, split, strict=True)]


def test_originals_lose_shared_lines_whatever_their_share(spark):
    notice, menu = " ".join(words("notice", 60)), "Home About"
    texts = [f"{' '.join(words(i, 8))}\n{notice}" for i in range(20)]
    texts += [f"{menu}{end}\n{' '.join(words(i, 40))}\n" for i, end in enumerate(["", " ", "\t", "\r"] * 4, start=50)]
    assert cleaned(spark, texts) == brute_clean(texts)
    assert cleaned(spark, texts)[0] == " ".join(words(0, 8))


def test_copies_keep_their_lines(spark):
    article = [words(("a", k), 70) for k in range(4)]
    same = ["\n".join(" ".join(x) for x in article)] * 40
    near = []
    for i in range(40):
        copy = [list(x) for x in article]
        copy[i % 4][random.Random(i).randrange(70)] = f"new{i}"
        near.append("\n".join(" ".join(x) for x in copy))
    assert cleaned(spark, same) == brute_clean(same) == same
    assert cleaned(spark, same + near) == same + near
    alone = [" ".join(words("one", 60))] * 30
    assert cleaned(spark, alone) == brute_clean(alone) == alone


def test_toxicity_depends_on_the_text_alone(spark):
    # made-up insults: a long word, one of two letters, and one inside text without spaces
    bad = ["vilevile", "zq", "毒话"]
    pick, texts, labels = random.Random(2), [], []
    for i in range(600):
        toxic = i % 5 == 0
        if i % 2:
            text = words(("t", i), 30)
            if toxic:
                text[3] = text[12] = text[pick.randrange(15, 30)] = bad[i % 4 // 2]
        else:
            text = ["".join(pick.choices("天地人山水火木金土日月", k=25)) for _ in range(3)]
            if toxic:
                text = [t[:12] + bad[2] + t[12:] for t in text]
        texts.append(" ".join(text))
        labels.append((i, int(toxic)))
    docs = docs_of(spark, texts)
    model = toxicity.train(docs, spark.createDataFrame(labels[:450], "doc_id long, toxic int"))
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model, keep=["doc_id", "text"]).collect()}
    held = [(got[i] >= 0.7) == bool(y) for i, y in labels[450:]]
    assert sum(held) >= 0.95 * len(held)

    again = ["vilevile", "vilevile", "vilevile vilevile x", "vilevile", "", None]
    rows = toxicity.score(docs_of(spark, again).coalesce(1), model, keep=["doc_id"]).collect()
    scores = {r["doc_id"]: (r["score"], len(r["passages"])) for r in rows}
    assert scores[0] == scores[1] == scores[3] and scores[0][1] == 1 and scores[4] == scores[5]
