"""Language identification: sparse multinomial logistic regression on TF-IDF weights of
character n-grams.

N-grams of one to three letters within words, hashed to a fixed number of features, are
counted over each whole text. Document frequencies come from all training texts in one
aggregation. The weights are learned from a bounded sample of labelled texts by
follow-the-regularised-leader steps with an elastic-net penalty, which leaves most of them
zero, and a temperature fitted on texts kept out of the learning turns scores into
probabilities.

A null text, or one without a letter, gets the language ``und`` and the score 0; so does
every text if there is nothing to learn from. Repeated rows are ordinary rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm import text_arrays
from gleaner.llm.calibration import softmax, temperature
from gleaner.llm.tables import map_texts, sample_of, summed

FEATURES = 1 << 14
SAMPLE = 6000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, how often each feature occurs in it. Feature 0 stands for no n-gram."""
    lower = [(t or "").lower() for t in texts]
    at, total = 0, np.zeros(FEATURES, dtype=np.int64)
    for block in text_arrays.blocks(lower):
        letter = text_arrays.char_classes()[block.codes] == text_arrays.LETTER
        c = np.where(letter, block.codes, 0).astype(np.uint32)
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F)
        grams = []
        for raw, real in (
            (c * np.uint32(0x165667B1), letter),
            (two, letter[:-1] | letter[1:]),
            (three, letter[1:-1]),
        ):
            raw = (raw ^ (raw >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            slot = (raw >> np.uint32(12)) % np.uint32(FEATURES - 1) + np.uint32(1)
            grams.append(np.where(real, slot, 0).astype(np.int64))
        for i, owner in enumerate(block.owners):
            while at < owner:
                yield total
                at, total = at + 1, np.zeros(FEATURES, dtype=np.int64)
            s, e = block.starts[i], block.starts[i + 1]
            for more, g in enumerate(grams):
                total += np.bincount(g[s : max(s, e - more)], minlength=FEATURES)
            total[0] = 0
    if texts:
        yield total


def _document_frequencies(batches: Iterator[list[str | None]]) -> list:
    seen = np.zeros(FEATURES, dtype=np.int64)
    for texts in batches:
        for counts in ngram_counts(texts):
            seen += counts > 0
            seen[0] += 1
    used = np.flatnonzero(seen)
    return [used, seen[used]]


def _weighted(slots: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = (1 + np.log(counts)) * idf[slots]
    return x / (np.sqrt((x * x).sum()) or 1.0)


def _fit(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 4
) -> np.ndarray:
    """Follow the regularised leader: one step per text, rates per weight."""
    rate, smooth, l1, l2 = 0.5, 1.0, 0.02, 0.01
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        kept = np.abs(z) > l1
        return np.where(kept, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(n)) / rate + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, x = rows[i]
            zs, ns = z[slots], n[slots]
            w = weights(zs, ns)
            p = softmax(x @ w)
            p[labels[i]] -= 1
            g = x[:, None] * p
            more = ns + g * g
            z[slots] = zs + g - (np.sqrt(more) - np.sqrt(ns)) / rate * w
            n[slots] = more
    return weights(z, n)


def train(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "lang", sample: int = SAMPLE
) -> LanguageModel:
    """Learn from the rows of ``docs`` with a label.

    Document frequencies cover all of them; the weights come from about ``sample`` rows.
    """
    labelled = docs.where(F.col(label).isNotNull())
    frequency = (
        summed(labelled, text, "slot int, n long", _document_frequencies).groupBy("slot").agg(F.sum("n").alias("n"))
    ).toPandas()
    seen = np.zeros(FEATURES)
    seen[frequency["slot"]] = frequency["n"]
    idf = np.log((1 + seen[0]) / (1 + seen)) + 1
    idf[0] = 0

    def features(texts: list[str | None]) -> list:
        slots, counts = [], []
        for c in ngram_counts(texts):
            slots.append(np.flatnonzero(c).astype(np.int32).tobytes())
            counts.append(c[c > 0].astype(np.int32).tobytes())
        return [slots, counts]

    rows = map_texts(sample_of(labelled, doc_id, sample), [doc_id, label], text, "slots binary, counts binary", features)
    found = sorted(rows.collect(), key=lambda r: (str(r[0]), r[2]))
    found = [r for r in found if r[2]]
    languages = sorted({r[1] for r in found})
    examples = []
    for r in found:
        slots = np.frombuffer(r[2], dtype=np.int32)
        x = _weighted(slots, np.frombuffer(r[3], dtype=np.int32), idf)
        examples.append((np.append(slots, 0), np.append(x, 1.0)))
    labels = np.array([languages.index(r[1]) for r in found], dtype=np.int64)
    held = np.arange(len(found)) % 5 == 4
    learn = [e for e, h in zip(examples, held, strict=True) if not h]
    weights = _fit(learn, labels[~held], len(languages))
    logits = np.array([x @ weights[s] for (s, x), h in zip(examples, held, strict=True) if h])
    return LanguageModel(languages, idf, weights, temperature(logits, labels[held]))


def predict(docs: DataFrame, model: LanguageModel, *, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, the probability of it."""

    def body(texts: list[str | None]) -> list:
        best, score = [], []
        for counts in ngram_counts(texts):
            slots = np.flatnonzero(counts)
            if not len(slots) or not model.languages:
                best.append(UNKNOWN)
                score.append(0.0)
                continue
            x = _weighted(slots, counts[slots], model.idf)
            p = softmax((x @ model.weights[slots] + model.weights[0]) / model.temperature)
            best.append(model.languages[int(p.argmax())])
            score.append(float(p.max()))
        return [best, score]

    return map_texts(docs, keep, text, "lang_pred string, score double", body)
