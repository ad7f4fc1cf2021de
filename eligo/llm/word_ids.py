"""Ids of words that are worked out once and then looked up."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from eligo.llm.words import Words

KEPT_WORDS = 1_400_000  # beyond that the store starts anew, so that its memory is bounded


class Places:
    """A hash table from 64-bit keys to small numbers, read and filled by whole arrays."""

    def __init__(self, most: int) -> None:
        """``most``: keys it has to hold; at least half of its slots stay free."""
        bits = (2 * most - 1).bit_length()
        self.shift, self.slots, self.count = np.uint64(64 - bits), 1 << bits, 0
        self.keys, self.values = np.zeros(self.slots, np.uint64), np.full(self.slots, -1, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        found = np.full(len(keys), -1, np.int32)
        open_, slots = np.arange(len(keys)), (keys >> self.shift).astype(np.int64)
        while len(open_):
            values = self.values[slots]
            hit = (values >= 0) & (self.keys[slots] == keys[open_])
            found[open_[hit]] = values[hit]
            further = (values >= 0) & ~hit
            open_, slots = open_[further], (slots[further] + 1) % self.slots
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number distinct new keys on from those there are."""
        numbers = np.arange(self.count, self.count + len(keys), dtype=np.int32)
        slots = (keys >> self.shift).astype(np.int64)
        self.count += len(keys)
        while len(keys):
            free = self.values[slots] < 0
            self.values[slots[free]], self.keys[slots[free]] = numbers[free], keys[free]
            placed = self.values[slots] == numbers  # of several keys for one slot, one got it
            keys, numbers, slots = keys[~placed], numbers[~placed], (slots[~placed] + 1) % self.slots


def flattened(found: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of lists of ids, and the ids of all of them."""
    lengths = np.fromiter(map(len, found), np.int32, len(found))
    return lengths, np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum()))


class WordIds:
    """Keeps the ids that ``encode`` gives to words, and puts texts together from them.

    ``encode`` returns how many ids each word has, and all ids in one array.
    ``kept``: words after which the store starts anew.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], kept: int = KEPT_WORDS):
        self.encode, self.kept = encode, kept
        self.clear(kept)

    def clear(self, most: int) -> None:
        self.places = Places(most)
        self.lengths, self.starts = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64)
        self.ids, self.used = np.zeros(1 << 18, np.int32), 0

    def learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        lengths, flat = self.encode(words)
        n = self.places.count
        while n + len(keys) > len(self.lengths):
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.lengths[n: n + len(keys)] = lengths
        self.starts[n: n + len(keys)] = self.used + np.cumsum(lengths) - lengths
        self.ids[self.used: self.used + len(flat)] = flat
        self.used += len(flat)
        self.places.add(keys)

    def assemble(self, words: Words, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the texts' bounds in them; ``end`` closes each text if given."""
        hashes = words.hashes
        places = self.places.get(hashes)
        new = np.flatnonzero(places < 0)
        keys, first, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
        if self.places.count + len(keys) > self.kept:
            new = np.arange(len(hashes))
            keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            self.clear(max(self.kept, len(keys)))  # one very long text may hold more words than are kept
        if len(keys):
            raw, base, first = words.data.tobytes(), self.places.count, new[first]
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
            self.learn(keys, [raw[a:b] for a, b in spans])
            places[new] = base + inverse
        count, rows = len(words.hashes), len(words.first) - 1
        closers = int(end is not None)
        lengths, sources = np.ones(count + closers * rows, np.int64), np.zeros(count + closers * rows, np.int64)
        spots = np.arange(count) + closers * np.repeat(np.arange(rows), np.diff(words.first))
        lengths[spots], sources[spots] = self.lengths[places], self.starts[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        take = np.arange(ends[-1]) + np.repeat(sources - ends[:-1], lengths)
        ids = self.ids[take]
        bounds = ends[words.first + closers * np.arange(rows + 1)]
        if closers:
            ids[bounds[1:] - 1] = end
        return ids, bounds
