"""Texts as numpy arrays: tokens and their hashes without a Python loop per word.

Many texts are laid end to end in one array of code points, so that the cost per text is
small for short texts, while long ones are cut at white space into pieces of bounded size.
Whatever is counted per piece adds up to the count of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

SPACE, LETTER, DIGIT, OTHER = 0, 1, 2, 3
PIECE_CHARS = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Pieces of texts end to end; piece ``i`` is ``codes[starts[i]:starts[i + 1]]`` and
    belongs to text ``owners[i]``. A space follows every piece."""

    codes: np.ndarray
    starts: np.ndarray
    owners: np.ndarray


class Tokens(NamedTuple):
    """Runs of letters, of digits and (if asked for) of other signs, in text order."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray


@cache
def char_classes() -> np.ndarray:
    """The class of every code point; combining marks count as letters."""
    import unicodedata

    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for i in range(0x110000):
        kind = unicodedata.category(chr(i))[0]
        if kind in "LM":
            table[i] = LETTER
        elif kind == "N":
            table[i] = DIGIT
        elif kind in "ZC":
            table[i] = SPACE
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int) -> np.ndarray:
    out = np.full(3 * PIECE_CHARS, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _pieces(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PIECE_CHARS:
        cut = max(text.rfind(" ", at, at + PIECE_CHARS), text.rfind("\n", at, at + PIECE_CHARS))
        cut = cut + 1 if cut > at else at + PIECE_CHARS
        yield text[at:cut]
        at = cut
    yield text[at:]


def blocks(texts: list[str | None]) -> Iterator[Block]:
    """All texts in blocks of at most about twice :data:`PIECE_CHARS` characters; a null
    text is an empty one."""
    held: list[str] = []
    owners: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        for piece in _pieces(text or ""):
            if size + len(piece) > PIECE_CHARS and held:
                yield _block(held, owners)
                held, owners, size = [], [], 0
            held.append(piece)
            owners.append(i)
            size += len(piece) + 1
    if held:
        yield _block(held, owners)


def _block(held: list[str], owners: list[int]) -> Block:
    raw = (" ".join(held) + " ").encode("utf-32-le", "surrogatepass")
    starts = np.zeros(len(held) + 1, dtype=np.int64)
    np.cumsum([len(x) + 1 for x in held], out=starts[1:])
    return Block(np.frombuffer(raw, dtype="<u4"), starts, np.array(owners, dtype=np.int64))


class Hasher:
    """Hashes of any span of a block, from one running sum over its code points."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        if n + 1 > len(_powers(_BASE)):
            raise ValueError("block too long")
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE)[:n], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers(_INVERSE)[starts])


def tokens(block: Block, signs: bool = False, hasher: Hasher | None = None) -> Tokens:
    """The words and numbers of a block, with runs of other signs if ``signs``."""
    kind = char_classes()[block.codes]
    edge = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    starts = np.concatenate(([0], edge))
    ends = np.concatenate((edge, [len(kind)]))
    keep = kind[starts] != SPACE
    if not signs:
        keep &= kind[starts] != OTHER
    starts, ends = starts[keep], ends[keep]
    hashes = (hasher or Hasher(block.codes)).spans(starts, ends)
    piece = np.searchsorted(block.starts, starts, side="right") - 1
    return Tokens(starts, ends, hashes, piece)
