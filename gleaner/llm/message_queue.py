"""A priority queue for passing messages forward in time that may outgrow memory."""

from __future__ import annotations

import os
import tempfile
from typing import BinaryIO

import numpy as np

LIMIT = 1 << 20
READ_ROWS = 1 << 14


def _scratch() -> str:
    """The disk that Spark gave this executor for spilling, as its own sorts use it."""
    return os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")[0]


def _due(rows: np.ndarray, time: tuple[int, int]) -> int:
    """How many of the sorted ``rows`` are due at ``time``."""
    first = np.searchsorted(rows[:, 0], time[0], side="left")
    last = np.searchsorted(rows[:, 0], time[0], side="right")
    return int(first + np.searchsorted(rows[first:last, 1], time[1], side="right"))


class _Run:
    """Sorted messages in an unnamed file, read from the front; gone when it is closed."""

    def __init__(self, rows: np.ndarray):
        self.width = rows.shape[1]
        self.file: BinaryIO = tempfile.TemporaryFile(dir=_scratch())
        self.file.write(np.ascontiguousarray(rows).data)
        self.file.seek(0)
        self.block = self._next()

    def _next(self) -> np.ndarray:
        raw = self.file.read(READ_ROWS * self.width * 8)
        return np.frombuffer(raw, dtype=np.int64).reshape(-1, self.width)

    def take(self, time: tuple[int, int]) -> list[np.ndarray]:
        taken = []
        while len(self.block):
            due = _due(self.block, time)
            taken.append(self.block[:due])
            self.block = self.block[due:]
            if len(self.block):
                break
            self.block = self._next()
        else:
            self.file.close()
        return taken


class MessageQueue:
    """Rows of whole numbers whose first two columns are the time at which they are due.

    Up to ``limit`` rows wait in memory; more are sorted and spilled to disk.
    """

    def __init__(self, width: int, limit: int = LIMIT):
        self.limit = limit
        self.fresh: list[np.ndarray] = []
        self.waiting = 0
        self.sorted = np.zeros((0, width), dtype=np.int64)
        self.runs: list[_Run] = []

    def _sort(self) -> None:
        rows = np.concatenate([self.sorted, *self.fresh])
        self.sorted, self.fresh, self.waiting = rows[np.lexsort((rows[:, 1], rows[:, 0]))], [], 0

    def push(self, rows: np.ndarray) -> None:
        self.fresh.append(rows)
        self.waiting += len(rows)
        if self.waiting + len(self.sorted) > self.limit:
            self._sort()
            self.runs.append(_Run(self.sorted))
            self.sorted = self.sorted[:0]

    def take(self, time: tuple[int, int]) -> np.ndarray:
        """Remove and return all messages due at ``time`` or before, in no order."""
        if any(len(f) and tuple(f[np.lexsort((f[:, 1], f[:, 0]))[0], :2]) <= time for f in self.fresh):
            self._sort()
        due = _due(self.sorted, time)
        taken, self.sorted = [self.sorted[:due]], self.sorted[due:]
        for run in self.runs:
            taken += run.take(time)
        self.runs = [r for r in self.runs if len(r.block)]
        return np.concatenate(taken)
