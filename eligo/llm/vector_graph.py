"""Hierarchical navigable small-world graphs over unit vectors, for many searches at once.

Nodes come in random order, and every layer holds the first sixteenth of the one
below, so a node's number tells its layers.  A search walks down from the top
layer and keeps the ``width`` best nodes seen for each query; all queries of a
block take their steps together, which keeps the work in numpy.
"""

from __future__ import annotations

import numpy as np

THINNING = 16    # a layer's nodes for each one of the layer above
CHOSEN = 12      # links that a new node opens
SLOTS = 32       # links that a node keeps
CANDIDATES = 32  # nodes that a new node chooses its links from
BATCH = 1024     # nodes added at once
SEEN = 1 << 24   # marks of visited nodes held for a block of queries


def layer_sizes(count: int) -> list[int]:
    sizes = [count]
    while sizes[-1] > 2 * THINNING:
        sizes.append(sizes[-1] // THINNING)
    return sizes


def _choose(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, keep: int) -> np.ndarray:
    """For each row of ``own``, up to ``keep`` of its candidates (-1: none), near
    ones first, passing over those nearer to one already chosen than to the row."""
    rows = np.arange(len(own))[:, None]
    near = vectors[candidates]
    likeness = np.where(candidates >= 0, np.matmul(near, own[:, :, None])[:, :, 0], -2)
    order = np.argsort(-likeness, axis=1)
    candidates, likeness, near = candidates[rows, order], likeness[rows, order], near[rows, order]
    between = np.matmul(near, near.transpose(0, 2, 1))
    taken = np.zeros(candidates.shape, bool)
    for c in range(candidates.shape[1]):
        hidden = ((between[:, c] > likeness[:, c, None]) & taken).any(axis=1)
        taken[:, c] = (candidates[:, c] >= 0) & ~hidden
    order = np.argsort(~taken, axis=1, kind="stable")[:, :keep]  # the passed ones fill up what is left
    return candidates[rows, order]


class Graph:
    """``links[layer][node]`` lists a node's neighbours in a layer, -1 where it has fewer."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        if links is not None:
            self.links = links
            return
        sizes = layer_sizes(len(vectors))
        self.links = [np.full((size, SLOTS), -1, np.int32) for size in sizes]
        for layer in reversed(range(len(sizes))):
            known = sizes[layer + 1] if layer + 1 < len(sizes) else sizes[layer]
            for at in range(0, known, BATCH):
                self._connect(layer, at, min(at + BATCH, known), self._nearest(at, min(at + BATCH, known), 0, known))
            while known < sizes[layer]:
                stop = min(known + BATCH, 2 * known, sizes[layer])
                found, _ = self.search(self.vectors[known:stop], CANDIDATES, layer)
                self._connect(layer, known, stop, np.concatenate([found, self._nearest(known, stop, known, stop)], axis=1))
                known = stop

    def _nearest(self, start: int, stop: int, low: int, high: int) -> np.ndarray:
        """The nodes of [low, high) most like each node of [start, stop), itself left out."""
        likeness = self.vectors[start:stop] @ self.vectors[low:high].T
        own = np.arange(start, stop)
        likeness[own - start, own - low] = -2
        count = min(CHOSEN, high - low)
        best = np.argpartition(-likeness, count - 1, axis=1)[:, :count] + low
        best[best == own[:, None]] = -1
        return best

    def _connect(self, layer: int, start: int, stop: int, candidates: np.ndarray) -> None:
        """Link the nodes of [start, stop) with some of their candidates, in both directions."""
        own, ends = np.arange(start, stop), []
        for at in range(0, stop - start, 256):
            part = slice(at, at + 256)
            chosen = _choose(self.vectors, self.vectors[own[part]], candidates[part], CHOSEN)
            self._add(layer, own[part], chosen)
            ends.append(chosen)
        ends = np.concatenate(ends)
        to, source = ends[ends >= 0], np.broadcast_to(own[:, None], ends.shape)[ends >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        for at in range(0, len(nodes), 256):
            part = slice(at, at + 256)
            places = first[part, None] + np.arange(int(counts[part].max()))
            inside = places < first[part, None] + counts[part, None]
            self._add(layer, nodes[part], np.where(inside, source[np.minimum(places, len(source) - 1)], -1))

    def _add(self, layer: int, nodes: np.ndarray, new: np.ndarray) -> None:
        """Give each node more links (-1: none); one that has too many chooses anew."""
        old = self.links[layer][nodes]
        new = np.where((new[:, :, None] == old[:, None, :]).any(axis=2), -1, new)
        both = np.concatenate([old, new], axis=1)
        both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
        full = both[:, SLOTS:].max(axis=1, initial=-1) >= 0
        kept = both[:, :SLOTS].copy()
        if full.any():
            kept[full] = _choose(self.vectors, self.vectors[nodes[full]], both[full], SLOTS)
        self.links[layer][nodes] = kept

    def search(self, queries: np.ndarray, width: int, layer: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``width`` best nodes found in a layer, best first (-1: none), and their cosines."""
        queries = queries.astype(np.float32)
        found = [np.zeros((0, width), np.int64)], [np.zeros((0, width), np.float32)]
        block = max(16, SEEN // max(len(self.links[layer]), 1))
        for at in range(0, len(queries), block):
            part = queries[at: at + block]
            entry = np.zeros((len(part), 1), np.int64)
            for upper in range(len(self.links) - 1, layer, -1):
                entry = self._beam(upper, part, entry, 4)[0][:, :2]
            ids, likeness = self._beam(layer, part, entry, width)
            found[0].append(ids)
            found[1].append(likeness)
        return np.concatenate(found[0]), np.concatenate(found[1])

    def _beam(self, layer: int, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        links, count = self.links[layer], len(queries)
        every = np.arange(count)
        seen = np.zeros((count, len(links) + 1), bool)  # the last column takes the missing links
        seen[:, -1] = True
        ids = np.full((count, width), -1, np.int64)
        likeness = np.full((count, width), -2, np.float32)
        fresh = np.zeros((count, width), bool)
        entry = np.where((entry[:, :1] == entry) & (np.arange(entry.shape[1]) > 0), -1, entry)[:, :width]
        ids[:, : entry.shape[1]] = entry
        likeness[:, : entry.shape[1]] = np.where(entry >= 0, np.matmul(self.vectors[entry], queries[:, :, None])[:, :, 0], -2)
        fresh[:, : entry.shape[1]] = entry >= 0
        seen[every[:, None], entry] = True
        while len(every):
            best = np.argmax(np.where(fresh[every], likeness[every], -3), axis=1)
            more = fresh[every, best]
            every, best = every[more], best[more]
            fresh[every, best] = False
            near = links[ids[every, best]]
            new = ~seen[every[:, None], near]
            seen[every[:, None], near] = True
            close = np.where(new, np.matmul(self.vectors[near], queries[every][:, :, None])[:, :, 0], -2)
            gain = (close > likeness[every].min(axis=1)[:, None]).any(axis=1)
            rows = every[gain]
            if len(rows):
                all_likeness = np.concatenate([likeness[rows], close[gain]], axis=1)
                best = np.argpartition(-all_likeness, width - 1, axis=1)[:, :width]
                likeness[rows] = np.take_along_axis(all_likeness, best, axis=1)
                ids[rows] = np.take_along_axis(np.concatenate([ids[rows], near[gain]], axis=1), best, axis=1)
                fresh[rows] = np.take_along_axis(np.concatenate([fresh[rows], new[gain]], axis=1), best, axis=1)
        order = np.argsort(-likeness, axis=1)
        likeness = np.take_along_axis(likeness, order, axis=1)
        return np.where(likeness > -2, np.take_along_axis(ids, order, axis=1), -1), likeness
