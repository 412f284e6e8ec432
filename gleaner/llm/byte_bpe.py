"""Byte-level BPE encoding and decoding of texts of any length.

A long text is halved until the parts are short. The parts are encoded on their own, those of
very long texts in parallel tasks, and joined again pair by pair. Tokens next to a cut may
be wrong, so a window around it is encoded anew and grows until both of its ends agree with
the tokens outside: an end agrees if it lies where the vocabulary's word pattern splits any
text, or if the window yields the same token there as the part does. Overlapping encodings that
share a token form the encoding of the whole, so the result equals that of the undivided text.

A null text is an empty one and has no tokens. Special tokens that occur in a text are
recognised. Repeated rows are encoded one by one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.tables import map_texts, runs

LEAF_CHARS = 1 << 14
TASK_CHARS = 1 << 20
MARGIN = 32

#: How byte-level vocabularies of this family split a text into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Codec:
    """Encodes and decodes by a tokenizer description in JSON, with a byte-level
    vocabulary whose ids follow the order of its merges."""

    def __init__(self, description: str):
        content = json.loads(description)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {
            bytes(byte[c] for c in token): i
            for token, i in content["model"]["vocab"].items()
            if token not in self.special
        }
        self.bytes = [b""] * (max([*ranks.values(), *self.special.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes[i] = token
        self.engine = tiktoken.Encoding(
            "byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special
        )

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, by halves if it is long."""
        if len(text) <= LEAF_CHARS:
            return self.engine.encode_to_numpy(text, allowed_special="all")
        half = len(text) // 2
        return self.join(self.encode(text[:half]), self.encode(text[half:]))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two adjacent texts together, from the ids of each."""
        if not len(left) or not len(right):
            return np.concatenate((left, right))
        width = MARGIN
        while True:
            start, start_fixed = self._end(left[::-1], width, backwards=True)
            stop, stop_fixed = self._end(right, width, backwards=False)
            start = len(left) - start
            window = self._decoded(left[start:]) + self._decoded(right[:stop])
            middle = self._whole(window)
            agrees_left = start_fixed or start == 0 or middle[0] == left[start]
            agrees_right = stop_fixed or stop == len(right) or middle[-1] == right[stop - 1]
            if agrees_left and agrees_right:
                return np.concatenate((left[:start], middle, right[stop:]))
            width *= 4

    def _whole(self, text: str) -> np.ndarray:
        return self.engine.encode_to_numpy(text, allowed_special="all")

    def _decoded(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8")

    def _end(self, ids: np.ndarray, width: int, backwards: bool) -> tuple[int, bool]:
        """How many tokens from the cut outwards the window takes on one side, and whether
        the word pattern splits any text there. At least ``width`` tokens and characters
        lie within, if there are as many; a character is never cut."""
        held = [self.bytes[i] for i in ids[: 8 * width].tolist()]
        loose = 0
        size = 0
        for n in range(1, len(held)):
            size += len(held[n - 1])
            if n < width or size < 4 * MARGIN:
                continue
            before, after = (held[n], held[n - 1]) if backwards else (held[n - 1], held[n])
            if 0x80 <= after[0] < 0xC0:
                continue
            loose = loose or n
            if _splits(before[-1], after[0]):
                return n, True
        return (loose, False) if loose else (len(ids), False)


def _splits(before: int, after: int) -> bool:
    """Whether every text is split between these two ASCII bytes: between kinds of signs,
    but not after white space or an apostrophe, which may belong to the next word."""
    kinds = [
        "letter" if chr(b).isalpha() else "digit" if chr(b).isdigit() else "space" if b in b" \n" else "sign"
        for b in (before, after)
    ]
    known = before < 0x80 and after < 0x80 and min(before, after) >= 0x20 or after == 0x0A and 0x20 < before < 0x80
    return known and kinds[0] != kinds[1] and kinds[0] != "space" and before != 0x27


@lru_cache(maxsize=2)
def _codec(description: str) -> Codec:
    return Codec(description)


def read_description(path: str) -> str:
    """The content of a tokenizer file, which is then sent to the tasks with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, *, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``ids``, the token ids of the whole text.

    ``tokenizer`` is the content of a tokenizer file. Texts of over :data:`TASK_CHARS`
    characters are encoded in parts by many tasks.
    """
    long = F.coalesce(F.length(text), F.lit(0)) > TASK_CHARS
    short_ones = map_texts(
        docs.where(~long), keep, text, "ids array<int>", lambda texts: [[_codec(tokenizer).encode(t or "") for t in texts]]
    )
    rows = docs.where(long).select(
        *[F.col(f"`{c}`") for c in keep], F.col(text).alias("long_text"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), F.col(text)).alias("h2")
    )
    encoded = _encode_in_parts(rows.select("h1", "h2", "long_text"), tokenizer)
    joined = rows.drop("long_text").join(encoded, ["h1", "h2"]).select(*[F.col(f"`{c}`") for c in keep], "ids")
    return short_ones.unionByName(joined)


def _encode_in_parts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``h1, h2, ids`` for each different text, whose hashes are ``h1, h2``."""
    size = TASK_CHARS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h1, h2, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for part, at in enumerate(range(0, len(text), size)):
                    piece = text[at : at + size]
                    yield pa.RecordBatch.from_pylist(
                        [{"h1": h1, "h2": h2, "part": part, "piece": piece}],
                        pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("part", pa.int32()), ("piece", pa.string())]),
                    )

    parts = texts.mapInArrow(cut, "h1 long, h2 long, part int, piece string")
    parts = parts.repartition("h1", "h2", "part").dropDuplicates(["h1", "h2", "part"])
    encoded = map_texts(
        parts, ["h1", "h2", "part"], "piece", "ids array<int>", lambda pieces: [[_codec(tokenizer).encode(p) for p in pieces]]
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["h1", "h2"]):
            level = [np.asarray(x.values, dtype=np.uint32) for x in group["ids"]]
            while len(level) > 1:
                level = [
                    _codec(tokenizer).join(*level[i : i + 2]) if i + 1 < len(level) else level[i]
                    for i in range(0, len(level), 2)
                ]
            yield pa.RecordBatch.from_arrays(
                [group["h1"][:1].combine_chunks(), group["h2"][:1].combine_chunks(), pa.array([level[0]], pa.list_(pa.int32()))],
                names=["h1", "h2", "ids"],
            )

    ordered = encoded.repartition("h1", "h2").sortWithinPartitions("h1", "h2", "part")
    return ordered.mapInArrow(merge, "h1 long, h2 long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str, *, keep: list[str], ids: str = "ids") -> DataFrame:
    """The columns ``keep`` with ``decoded``, the text of the token ids. Null ids give an
    empty text; bytes that are no UTF-8 are replaced as usual."""

    def body(rows: list[np.ndarray | None]) -> list:
        codec = _codec(tokenizer)
        return [[codec.decode([] if r is None else r.tolist()) for r in rows]]

    return map_texts(encoded, keep, ids, "decoded string", body)
