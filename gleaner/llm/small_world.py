"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Nodes of the upper layers come first in the order of insertion, so layer ``l`` holds the
first ``sizes[l]`` nodes. Searches run for many queries at once, step by step.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 48
BATCH = 512


def _diverse(near: np.ndarray, pairs: np.ndarray, count: int) -> np.ndarray:
    """Which candidates (columns, nearest first) each row links to: those nearer to the row's
    node than to any candidate chosen before, then the nearest of the others."""
    rows, width = near.shape
    chosen = np.zeros((rows, width), dtype=bool)
    blocked = np.full((rows, width), -np.inf, dtype=np.float32)
    for c in range(width):
        take = (near[:, c] > blocked[:, c]) & (chosen.sum(axis=1) < count) & np.isfinite(near[:, c])
        chosen[:, c] = take
        blocked[take] = np.maximum(blocked[take], pairs[take, c])
    order = np.argsort(~chosen * 2 * width + np.arange(width), axis=1, kind="stable")[:, :count]
    return order


class SmallWorld:
    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        n = len(vectors)
        sizes = [n]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        self.layers = layers or [
            np.full((size, LINKS * (2 if i == 0 else 1)), -1, dtype=np.int32) for i, size in enumerate(sizes)
        ]
        if layers is None:
            self._build()

    def _build(self) -> None:
        at = 1
        while at < len(self.vectors):
            stop = min(len(self.vectors), at + min(BATCH, max(1, at)))
            for size in (len(x) for x in self.layers):
                if at < size < stop:
                    stop = size
            self._insert(at, stop)
            at = stop

    def _insert(self, start: int, stop: int) -> None:
        new = np.arange(start, stop)
        queries = self.vectors[new]
        entry = np.zeros(len(new), dtype=np.int64)
        for layer in range(len(self.layers) - 1, -1, -1):
            if start >= len(self.layers[layer]):
                entry = self._beam(queries, layer, entry, 1)[0][:, 0]
                continue
            found, near = self._beam(queries, layer, entry, BUILD_BEAM)
            entry = found[:, 0]
            among = queries @ queries.T
            np.fill_diagonal(among, -np.inf)
            k = min(BUILD_BEAM, len(new))
            top = np.argpartition(-among, k - 1, axis=1)[:, :k]
            found = np.concatenate((found, new[top]), axis=1)
            near = np.concatenate((near, np.take_along_axis(among, top, axis=1)), axis=1)
            self._link(layer, new, found, near)

    def _link(self, layer: int, nodes: np.ndarray, found: np.ndarray, near: np.ndarray, back: bool = True) -> None:
        links = self.layers[layer]
        order = np.argsort(-near, axis=1)[:, : 2 * BUILD_BEAM]
        found, near = np.take_along_axis(found, order, axis=1), np.take_along_axis(near, order, axis=1)
        near = np.where(found < 0, -np.inf, near)
        for at in range(0, len(nodes), 128):
            f, s = found[at : at + 128], near[at : at + 128]
            v = self.vectors[f]
            pick = _diverse(s, v @ v.transpose(0, 2, 1), links.shape[1])
            chosen = np.where(np.isfinite(np.take_along_axis(s, pick, axis=1)), np.take_along_axis(f, pick, axis=1), -1)
            links[nodes[at : at + 128], : chosen.shape[1]] = chosen
            links[nodes[at : at + 128], chosen.shape[1] :] = -1
        if back:
            self._link_back(layer, nodes)

    def _link_back(self, layer: int, nodes: np.ndarray) -> None:
        """Let the nodes that ``nodes`` link to link back, giving up their worst links."""
        links = self.layers[layer]
        source, target = np.repeat(nodes, links.shape[1]), links[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0].astype(np.int64)
        near = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target, near = source[order], target[order], near[order]
        hit, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        kept = rank < links.shape[1]
        added = np.full((len(hit), links.shape[1]), -1, dtype=np.int64)
        added[np.searchsorted(hit, target[kept]), rank[kept]] = source[kept]
        old = links[hit].astype(np.int64)
        added[(added[:, :, None] == old[:, None, :]).any(axis=2)] = -1
        found = np.concatenate((old, added), axis=1)
        near = np.einsum("ijk,ik->ij", self.vectors[found], self.vectors[hit])
        self._link(layer, hit, found, np.where(found < 0, -np.inf, near), back=False)

    def _beam(self, queries: np.ndarray, layer: int, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found per query, nearest first; -1 where there are
        fewer."""
        links, rows = self.layers[layer], np.arange(len(queries))
        found = np.full((len(queries), width), -1, dtype=np.int64)
        near = np.full((len(queries), width), -np.inf, dtype=np.float32)
        seen = np.zeros((len(queries), len(links)), dtype=bool)
        fresh = np.zeros((len(queries), width), dtype=bool)
        found[:, 0], near[:, 0], fresh[:, 0] = entry, np.einsum("ij,ij->i", queries, self.vectors[entry]), True
        seen[rows, entry] = True
        while len(rows):
            best = np.where(fresh[rows], near[rows], -np.inf).argmax(axis=1)
            alive = fresh[rows, best]
            rows, best = rows[alive], best[alive]
            if not len(rows):
                break
            fresh[rows, best] = False
            next_ones = links[found[rows, best]].astype(np.int64)
            known = (next_ones < 0) | seen[rows[:, None], next_ones]
            seen[rows[:, None], np.where(known, found[rows, best][:, None], next_ones)] = True
            value = np.einsum("ijk,ik->ij", self.vectors[next_ones], queries[rows])
            value = np.where(known, -np.inf, value)
            all_near = np.concatenate((near[rows], value), axis=1)
            top = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[rows] = np.take_along_axis(all_near, top, axis=1)
            found[rows] = np.take_along_axis(np.concatenate((found[rows], next_ones), axis=1), top, axis=1)
            fresh[rows] = np.take_along_axis(np.concatenate((fresh[rows], ~known), axis=1), top, axis=1)
        found[~np.isfinite(near)] = -1
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(found, order, axis=1), np.take_along_axis(near, order, axis=1)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes of each query found with a beam of ``width``, and their
        cosines."""
        entry = np.zeros(len(queries), dtype=np.int64)
        for layer in range(len(self.layers) - 1, 0, -1):
            entry = self._beam(queries, layer, entry, 1)[0][:, 0]
        return self._beam(queries, 0, entry, width)
