"""Text quality: random-indexing word vectors pooled per document, then a small network.

Every token (word, number or run of signs) owns a sparse random vector. The vector of a
token is the sum of those of its neighbours over the whole corpus, which one aggregation of
bounded partial sums computes. A document is described by the weighted mean of its tokens'
vectors, by how alike neighbouring tokens are, and by its length. A network of two layers,
fitted on a bounded sample of labelled documents, gives the probability of good quality,
calibrated by a temperature.

Null and empty texts are scored like any text, as documents without tokens. Without labels
of both kinds every score is the share of good ones, or 0.5 without any.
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

WORDS = 1 << 13
WIDTH = 32
SAMPLE = 8000
#: The share of all tokens at which a word weighs half as much as a rare one.
RARE = 0.03
HIDDEN = 32


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    rarity: np.ndarray
    shift: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float


def _token_blocks(texts: list[str | None]) -> Iterator[tuple[text_arrays.Block, text_arrays.Tokens, np.ndarray]]:
    for block in text_arrays.blocks(texts):
        found = text_arrays.tokens(block, signs=True)
        yield block, found, (found.hashes % np.uint64(WORDS)).astype(np.int64)


def _neighbour_sums(batches: Iterator[list[str | None]]) -> list:
    """Partial word vectors of one task: a row per word slot, with its count."""
    random = np.random.default_rng(1)
    places = random.integers(0, WIDTH, (2, WORDS))
    signs = random.choice([-1.0, 1.0], (2, WORDS))
    total, seen = np.zeros(WORDS * WIDTH), np.zeros(WORDS, dtype=np.int64)
    for texts in batches:
        for _, found, word in _token_blocks(texts):
            seen += np.bincount(word, minlength=WORDS)
            for step in (1, 2):
                near = found.texts[step:] == found.texts[:-step]
                left, right = word[:-step][near], word[step:][near]
                here, there = np.concatenate((left, right)), np.concatenate((right, left))
                for place, sign in zip(places, signs, strict=True):
                    total += np.bincount(here * WIDTH + place[there], weights=sign[there], minlength=len(total))
    used = np.flatnonzero(seen)
    table = total.reshape(WORDS, WIDTH)[used].astype(np.float32)
    return [used, seen[used], *table.T]


def word_vectors(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of all word slots, and a weight that is small for frequent words."""
    names = [f"v{i}" for i in range(WIDTH)]
    parts = summed(docs, text, "slot int, n long, " + ", ".join(f"{x} float" for x in names), _neighbour_sums)
    table = parts.groupBy("slot").agg(F.sum("n").alias("n"), *[F.sum(x).alias(x) for x in names]).toPandas()
    vectors, counts = np.zeros((WORDS, WIDTH)), np.zeros(WORDS)
    vectors[table["slot"]] = table[names]
    counts[table["slot"]] = table["n"]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    share = counts / max(counts.sum(), 1)
    return vectors.astype(np.float32), (RARE / (RARE + share)).astype(np.float32)


def pooled(texts: list[str | None], vectors: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """One row per text: the mean vector, its length, the likeness of neighbouring tokens,
    and the logarithm of the number of tokens."""
    sums = np.zeros((len(texts), WIDTH))
    weight, alike, pairs, n = (np.zeros(len(texts)) for _ in range(4))
    for block, found, word in _token_blocks(texts):
        cut = np.searchsorted(found.texts, np.arange(len(block.owners) + 1))
        v = vectors[word]
        near = np.einsum("ij,ij->i", v[:-1], v[1:]) * (found.texts[1:] == found.texts[:-1])
        near = np.concatenate(([0.0], np.cumsum(near, dtype=np.float64), [0.0]))
        for i, owner in enumerate(block.owners):
            s, e = cut[i], cut[i + 1]
            if e > s:
                w = rarity[word[s:e]]
                sums[owner] += w @ v[s:e]
                weight[owner] += w.sum()
                n[owner] += e - s
                alike[owner] += near[e - 1] - near[s]
                pairs[owner] += e - s - 1
    mean = sums / np.maximum(weight, 1e-9)[:, None]
    return np.column_stack(
        (mean, np.linalg.norm(mean, axis=1), alike / np.maximum(pairs, 1), np.log1p(n), n == 0)
    )


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _fit(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128) -> tuple[np.ndarray, ...]:
    random = np.random.default_rng(2)
    layers = [
        random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        random.normal(0, HIDDEN**-0.5, (HIDDEN, 2)),
        np.zeros(2),
    ]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at : at + batch]
            hidden, logits = _forward(x[rows], layers)
            error = softmax(logits)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ layers[2].T) * (1 - hidden**2)
            slopes = [x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for i, g in enumerate(slopes):
                g = g + 1e-4 * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                rate = 3e-3 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                layers[i] = layers[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)
    return tuple(layers)


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample: int = SAMPLE,
) -> QualityModel:
    """Word vectors from all of ``docs``; the network from about ``sample`` rows of
    ``labels``, whose column ``label`` is 1 for good documents and 0 for others."""
    vectors, rarity = word_vectors(docs, text)
    known = labels.where(F.col(label).isin(0, 1)).groupBy(doc_id).agg(F.max(label).cast("int").alias("good"))
    chosen = F.broadcast(sample_of(known, doc_id, sample))
    rows = map_texts(
        docs.select(doc_id, text).join(chosen, doc_id),
        [doc_id, "good"],
        text,
        "x binary",
        lambda texts: [[r.tobytes() for r in pooled(texts, vectors, rarity)]],
    )
    found = sorted(rows.collect(), key=lambda r: (str(r[0]), r[2]))
    y = np.array([r[1] for r in found], dtype=np.int64)
    x = np.array([np.frombuffer(r[2]) for r in found]).reshape(len(found), WIDTH + 4)
    if len(set(y.tolist())) < 2:
        share = float(y.mean()) if len(y) else 0.5
        bias = np.log([max(1 - share, 1e-6), max(share, 1e-6)])
        flat = (np.zeros((WIDTH + 4, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 2)), bias)
        return QualityModel(vectors, rarity, np.zeros(WIDTH + 4), np.ones(WIDTH + 4), flat, 1.0)
    shift, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - shift) / scale
    held = np.arange(len(y)) % 5 == 4
    layers = _fit(x[~held], y[~held])
    return QualityModel(
        vectors, rarity, shift, scale, layers, temperature(_forward(x[held], layers)[1], y[held])
    )


def score(docs: DataFrame, model: QualityModel, *, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``score``, the probability of good quality."""

    def body(texts: list[str | None]) -> list:
        x = (pooled(texts, model.vectors, model.rarity) - model.shift) / model.scale
        return [softmax(_forward(x, model.layers)[1] / model.temperature)[:, 1]]

    return map_texts(docs, keep, text, "score double", body)
