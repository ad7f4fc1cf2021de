"""Words of whole Arrow text columns as numpy arrays of 64-bit hashes.

Texts stay UTF-8 bytes.  A word's hash is a polynomial over its bytes, taken
for all words of a slice at once from one weighted sum per word, so that no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # text bytes worked on at once; one longer text is its own slice

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

#: Bytes that stand in a word: everything but ASCII white space.
NOT_SPACE = ~_SPACE
#: Letters and digits of ASCII, and every byte of other characters.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

_ASCII_ALPHANUMERIC = ALPHANUMERIC & (np.arange(256) < 128)

_powers: dict[str, np.ndarray] = {}


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..n-1 and their inverses modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring members of ``hashes``."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    up, down = _weights(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    return mix((sums[size:] - sums[:-size]) * down[: len(hashes) - size + 1])


@dataclass
class Words:
    """Words of a slice of texts, in text order."""

    data: np.ndarray     # the slice's bytes
    bounds: np.ndarray   # byte bounds of the texts, one more than there are texts
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    hashes: np.ndarray   # one uint64 for each word
    first: np.ndarray    # index of each text's first word, one more than there are texts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the bounds of its rows; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if len(texts) == 0 or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]: bounds[-1]]
    return data, bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64()))
    ends = np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def hash_runs(data: np.ndarray, starts: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """One hash for each run of bytes from a start to the next, or to the end of ``data``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _weights(len(data))
    return mix(np.add.reduceat(values[data] * up[: len(data)], starts) * down[starts])


def find_words(texts: pa.Array, inside: np.ndarray = NOT_SPACE, fold_case: bool = True,
               marks: np.ndarray | None = None) -> Words:
    """All words of the texts: longest runs of bytes for which ``inside`` holds.

    ``marks``: bytes that become a word of their own where one ends a word and
    follows an ASCII letter or digit, as the comma of ``end,`` does.
    """
    data, bounds = text_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(data, bounds, none, none, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    word = inside[data]
    opens = np.empty(n, bool)
    opens[0] = True
    np.logical_not(word[:-1], out=opens[1:])
    opens[bounds[:-1][bounds[:-1] < n]] = True
    opens &= word
    closes = np.empty(n, bool)
    closes[-1] = True
    np.logical_not(word[1:], out=closes[:-1])
    closes[bounds[1:][bounds[1:] > 0] - 1] = True
    closes &= word
    if marks is not None:
        last = np.flatnonzero(closes & ~opens & marks[data])
        last = last[_ASCII_ALPHANUMERIC[data[last - 1]]]
        opens[last] = True
        closes[last - 1] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = _BYTE_VALUE.copy()
    if fold_case:
        values[65:91] = values[97:123]
    values[~inside] = 0
    hashes = hash_runs(data, starts, values)  # the bytes between words count nothing
    return Words(data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))


def hash_of(word: str, fold_case: bool = True) -> int:
    """The hash that ``find_words`` gives one word."""
    every = np.ones(256, bool)
    return int(find_words(pa.array([word]), every, fold_case).hashes[0])
