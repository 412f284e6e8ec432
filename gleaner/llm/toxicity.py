"""Toxic passages: maximum-scoring segments of token log-odds.

A word is represented by parts: its beginnings of three to eight letters, so that inflected
forms share evidence, or the whole word if it is shorter. Longer runs of letters, compounds or
clauses of a script without spaces, are also represented by the groups of letters at every
place inside. A bounded sample of labelled texts tells how much more often each part occurs in
toxic texts than in others; counts over the whole corpus serve as a Dirichlet prior, which
keeps rare parts from looking telling. Each word then scores the log-odds of its most telling
part, all other words a small penalty, and one linear scan finds every maximal segment: a
passage that no extension or cut would make score more.

Long texts reach high scores by chance. The best scores of clean texts follow an extreme-value
distribution whose parameters give each passage's score in excess of what a text of that
length yields anyway. The sum of the excesses becomes a probability by logistic regression.
Both are learned from texts that the log-odds were not taken from; the final log-odds then use
all of the sample.

Null and empty texts have no passages and score what such texts deserve: the lowest
probability. A word repeated directly counts once. Without labels of both kinds nothing is
toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm import text_arrays
from gleaner.llm.tables import map_texts, sample_of, summed

BEGINNINGS = range(3, 9)
INSIDE = (2, 4, 6)
SAMPLE = 12000
MIN_TEXTS = 4
MIN_Z = 3.0
MIN_ODDS = 3.5
PENALTY = 0.1

_SLOTS = 1 << 22


@dataclass(frozen=True)
class Lexicon:
    """Telling parts of words, by the sorted hashes ``units``, with their ``scores``."""

    units: np.ndarray
    scores: np.ndarray
    penalty: float


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    decay: float
    rate: float
    bias: float
    slope: float


class Segment(tuple):
    """``(start, end, score)`` of a passage, in word positions."""


class _Lookup:
    """Positions of hashes in a sorted array; a bit table turns most strangers away."""

    def __init__(self, units: np.ndarray):
        self.units = units
        self.flags = np.zeros(_SLOTS, dtype=bool)
        self.flags[(units % np.uint64(_SLOTS)).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are known, and where."""
        may = np.flatnonzero(self.flags[(hashes % np.uint64(_SLOTS)).astype(np.int64)])
        at = np.searchsorted(self.units, hashes[may])
        real = self.units[np.minimum(at, len(self.units) - 1)] == hashes[may]
        return may[real], at[real]


def _places_inside(starts: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` places of each run of letters, with the number of the run."""
    run = np.repeat(np.arange(len(starts)), count)
    return run, starts[run] + np.arange(len(run)) - (np.cumsum(count) - count)[run]


def _word_blocks(
    texts: list[str | None],
) -> Iterator[tuple[text_arrays.Block, text_arrays.Tokens, list[tuple[np.ndarray, np.ndarray]]]]:
    """Blocks, their words, and for each kind of part the words that have one, in order, with
    its hash."""
    for block in text_arrays.blocks([(t or "").lower() for t in texts]):
        hasher = text_arrays.Hasher(block.codes)
        found = text_arrays.tokens(block, hasher=hasher)
        length = found.ends - found.starts
        short = np.flatnonzero(length < BEGINNINGS[0])
        # a short word is not the same as its letters inside another
        units = [(short, ~found.hashes[short])]
        for k in BEGINNINGS:
            words = np.flatnonzero(length >= k)
            starts = found.starts[words]
            units.append((words, hasher.spans(starts, starts + k)))
        long = np.flatnonzero(length > BEGINNINGS[-1])
        for k in INSIDE:
            run, starts = _places_inside(found.starts[long], length[long] - k + 1)
            units.append((long[run], hasher.spans(starts, starts + k)))
        yield block, found, units


def maximal_segments(places: list[int], scores: list[float], penalty: float) -> list[Segment]:
    """All maximal scoring segments of a sequence, in one pass.

    The elements at ``places`` have the positive ``scores``, all others cost ``penalty``.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total -= penalty * (place - last - 1)
        start, left, last = place, total, place
        total += score
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((start, place + 1, left, total, j))
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
    return [Segment((s, e, right - left)) for s, e, left, right, _ in found]


def segments(texts: list[str | None], lexicon: Lexicon) -> tuple[list[list[Segment]], np.ndarray]:
    """The toxic passages of each text, and its number of words."""
    out: list[list[Segment]] = [[] for _ in texts]
    hits: list[tuple[list[int], list[float]]] = [([], []) for _ in texts]
    n = np.zeros(len(texts), dtype=np.int64)
    if not len(lexicon.units):
        lookup = None
    else:
        lookup = _Lookup(lexicon.units)
    for block, found, units in _word_blocks(texts):
        cut = np.searchsorted(found.texts, np.arange(len(block.owners) + 1))
        if lookup:
            score = np.zeros(len(found.starts))
            for words, hashes in units:
                known, at = lookup(hashes)
                np.maximum.at(score, words[known], lexicon.scores[at])
            same = (found.hashes[1:] == found.hashes[:-1]) & (found.texts[1:] == found.texts[:-1])
            score[1:][same] = 0
            places = np.flatnonzero(score)
            pieces = found.texts[places]
            for place, piece, value in zip(places.tolist(), pieces.tolist(), score[places].tolist(), strict=True):
                owner = block.owners[piece]
                hits[owner][0].append(place - int(cut[piece]) + int(n[owner]) + _earlier(block, piece, cut))
                hits[owner][1].append(value)
        np.add.at(n, block.owners, np.diff(cut))
    for i, (places, scores) in enumerate(hits):
        if places:
            out[i] = maximal_segments(places, scores, lexicon.penalty)
    return out, n


def _earlier(block: text_arrays.Block, piece: int, cut: np.ndarray) -> int:
    """Words in earlier pieces of the same text within the block."""
    first = int(np.searchsorted(block.owners, block.owners[piece]))
    return int(cut[piece] - cut[first])


def _unit_counts(texts: list[str | None], kinds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of words of labelled texts, once per text, with its kind."""
    per_text: list[list[np.ndarray]] = [[] for _ in texts]
    for block, found, units in _word_blocks(texts):
        for words, hashes in units:
            cut = np.searchsorted(found.texts[words], np.arange(len(block.owners) + 1))
            for i, owner in enumerate(block.owners):
                per_text[owner].append(hashes[cut[i] : cut[i + 1]])
    unique = [np.unique(np.concatenate(h)) if h else np.zeros(0, np.uint64) for h in per_text]
    kind = np.repeat(np.array(kinds, dtype=np.int64), [len(u) for u in unique])
    return np.concatenate(unique or [np.zeros(0, np.uint64)]), kind


_KINDS = ["clean", "toxic", "clean_held", "toxic_held"]


def _labelled_units(rows: DataFrame) -> DataFrame:
    """``unit`` and, for each of :data:`_KINDS`, the number of labelled texts with the unit."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            hashes, kind = _unit_counts(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            unit, at = np.unique(hashes, return_inverse=True)
            counts = np.bincount(at * len(_KINDS) + kind, minlength=len(unit) * len(_KINDS)).reshape(len(unit), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(unit.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts.T)],
                names=["unit", *_KINDS],
            )

    parts = rows.select("text", (F.col("toxic") + 2 * F.col("held").cast("int")).alias("kind")).mapInArrow(
        run, "unit long, " + ", ".join(f"{k} long" for k in _KINDS)
    )
    return parts.groupBy("unit").agg(*[F.sum(k).alias(k) for k in _KINDS])


def _odds(units: np.ndarray, y: np.ndarray, n: np.ndarray, used: np.ndarray, prior: float) -> Lexicon:
    """The telling ones of ``units``, which ``y`` of ``n`` clean and toxic texts have."""
    a = prior * (1 - np.exp(-used)) + 0.01
    (y0, y1), (n0, n1) = y, n
    odds = np.log((y1 + a) / (n1 + prior - y1 - a)) - np.log((y0 + a) / (n0 + prior - y0 - a))
    z = odds / np.sqrt(1 / (y1 + a) + 1 / (y0 + a))
    kept = (y1 >= MIN_TEXTS) & (z > MIN_Z) & (odds > MIN_ODDS)
    return Lexicon(units[kept], odds[kept], PENALTY)


def learn_lexicons(docs: DataFrame, text: str, labelled: DataFrame, prior: float = 20.0) -> tuple[Lexicon, Lexicon]:
    """Telling parts of words from those ``labelled`` (``text, toxic, held``) that are not held
    back, and from all, with a prior worth ``prior`` texts spread over the parts as all of
    ``docs`` use them."""
    texts = {(r[0], r[1]): r[2] for r in labelled.groupBy("held", "toxic").count().collect()}
    fit = np.array([texts.get((False, 0), 0), texts.get((False, 1), 0)])
    every = fit + [texts.get((True, 0), 0), texts.get((True, 1), 0)]
    nothing = Lexicon(np.zeros(0, np.uint64), np.zeros(0), 1.0)
    if not fit.all():
        return nothing, nothing
    toxic, clean = F.col("toxic") + F.col("toxic_held"), F.col("clean") + F.col("clean_held")
    more_often = toxic * int(every[0]) > clean * int(every[1])
    table = _labelled_units(labelled).where((toxic >= MIN_TEXTS) & more_often).toPandas()
    if not len(table):
        return nothing, nothing
    units = table["unit"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(units)
    units, table = units[order], table.iloc[order]

    def count(batches: Iterator[list[str | None]]) -> list:
        lookup = _Lookup(units)
        seen = np.zeros(len(units) + 2, dtype=np.int64)
        for texts in batches:
            seen[-1] += len(texts)
            for _, found, parts in _word_blocks(texts):
                for _, hashes in parts:
                    seen += np.bincount(lookup(hashes)[1], minlength=len(seen))
        used = np.flatnonzero(seen)
        return [used, seen[used]]

    corpus = summed(docs, text, "slot int, n long", count).groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(len(units) + 2)
    seen[corpus["slot"]] = corpus["n"]
    used = seen[:-2] / max(seen[-1], 1)
    fitted, held = table[["clean", "toxic"]].to_numpy().T, table[["clean_held", "toxic_held"]].to_numpy().T
    return _odds(units, fitted, fit, used, prior), _odds(units, fitted + held, every, used, prior)


def _extreme_values(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """``decay`` and ``rate`` of P(best > x) = 1 - exp(-rate * words * exp(-decay * x))."""
    words = np.maximum(words, 1)
    real = best > 0
    if not real.any():
        return 1.0, 1e-4
    fits = []
    for decay in np.geomspace(0.05, 5, 80):
        weight = words * np.exp(-decay * best)
        rate = real.sum() / weight.sum()
        gain = np.log(rate * decay * words[real]) - decay * best[real]
        fits.append((gain.sum() - rate * weight.sum(), decay, rate))
    return max(fits)[1:]


def _excess(found: list[Segment], words: int, decay: float, rate: float) -> float:
    floor = np.log(max(rate * words, 1e-9))
    return float(sum(max(0.0, decay * s[2] - max(floor, 0.0)) for s in found))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    w = np.zeros(2)
    rows = np.column_stack((np.ones(len(x)), x))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (y - p) - 1e-2 * w
        w = w + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
    return float(w[0]), float(max(w[1], 0.0))


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = SAMPLE,
) -> ToxicityModel:
    """Learn from about ``sample`` rows of ``labels``, whose column ``label`` is 1 for
    toxic texts and 0 for others: a third of them to calibrate."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy(doc_id).agg(F.max(label).cast("int").alias("toxic"))
    chosen = F.broadcast(sample_of(known, doc_id, sample))
    rows = docs.select(F.col(doc_id), F.col(text).alias("text")).join(chosen, doc_id)
    rows = rows.withColumn("held", F.pmod(F.xxhash64(F.col(doc_id), F.lit(5)), F.lit(3)) == 0)
    first, lexicon = learn_lexicons(docs, text, rows)

    def measure(texts: list[str | None]) -> list:
        found, words = segments(texts, first)
        return [words, [[float(s[2]) for s in f] for f in found]]

    held = map_texts(rows.where("held"), ["toxic"], "text", "words long, scores array<double>", measure).collect()
    y = np.array([r[0] for r in held], dtype=np.float64)
    if not y.any() or y.all():
        return ToxicityModel(lexicon, 1.0, 1e-4, -3.0, 1.0)
    clean = [r for r in held if r[0] == 0]
    decay, rate = _extreme_values(np.array([max(r[2], default=0.0) for r in clean]), np.array([r[1] for r in clean]))
    x = [_excess([Segment((0, 0, s)) for s in r[2]], r[1], decay, rate) for r in held]
    return ToxicityModel(lexicon, decay, rate, *_logistic(np.minimum(x, 20.0), y))


def score(
    docs: DataFrame, model: ToxicityModel, *, keep: list[str], text: str = "text"
) -> DataFrame:
    """The columns ``keep`` with ``score``, the probability that the text is toxic, and
    ``passages``, its toxic segments as word positions with their scores."""

    def body(texts: list[str | None]) -> list:
        found, words = segments(texts, model.lexicon)
        x = np.array([_excess(f, int(n), model.decay, model.rate) for f, n in zip(found, words, strict=True)])
        p = 1 / (1 + np.exp(-(model.bias + model.slope * np.minimum(x, 20.0))))
        spans = [[{"start": s[0], "end": s[1], "score": s[2]} for s in f] for f in found]
        return [p, spans]

    return map_texts(
        docs, keep, text, "score double, passages array<struct<start: int, end: int, score: double>>", body
    )
