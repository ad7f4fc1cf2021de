"""Periodic stretches of texts: words that repeat with a short period, such as
menus, refrains and stuck generators leave behind.

A run is a stretch of words with smallest period ``q`` that no neighbouring
word extends.  Every run holds a Lyndon word of length ``q`` that is the
longest Lyndon word where it starts, under the alphabet's order or its reverse.
Both tables of longest Lyndon words come from the grouping phase of a linear
suffix sorter: positions are grouped by the longest Lyndon word known to start
there, and the greatest group left extends the words in front of its members.
Two neighbouring equal roots are then extended to both sides as far as words
``q`` apart agree, which gives the run's exact bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eligo.llm.words import Words, find_words, hash_windows, slices

LEAST_WORDS = 24    # words in a run
LEAST_REPEATS = 3   # periods in a run
WINDOW = LEAST_WORDS // LEAST_REPEATS  # a run repeats every window of so many words one period on


def lyndon_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position of ``text`` (numbers), the length of the longest Lyndon
    word that starts there, and a label that equal words share.

    ``order`` holds the positions by group, groups ascending; ``head`` gives a
    position's group by the group's first index in ``order``.  The greatest
    group left is final.  Each member's word w belongs to the nearest position
    before it that lies in a lower group: that position's word u becomes u w, or
    u w w ... where several members follow each other.  The longer ones move
    behind the rest of their group, so that groups stay in order.
    """
    n = len(text)
    by_value = np.argsort(text, kind="stable")
    first = np.searchsorted(text[by_value], text)
    order, head = by_value.tolist(), first.tolist()
    place = np.empty(n, np.int64)
    place[by_value] = np.arange(n)
    place = place.tolist()
    size = np.bincount(first, minlength=n).tolist()
    length = [1] * n
    before = [-1] * n  # nearest position in front whose group was lower when this one became final
    end = n
    while end > 0:
        start = head[order[end - 1]]
        word = length[start]
        repeats: dict[int, int] = {}
        for at in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            near = at - 1
            while near >= 0 and head[near] > start:
                near = before[near]
            if near >= 0 and head[near] == start:
                near = before[near]
            before[at] = near
            if near >= 0:
                repeats[near] = repeats.get(near, 0) + 1
        end = start
        many = max(repeats.values(), default=0)
        levels = [list(repeats)] if many == 1 else [[p for p, c in repeats.items() if c == k] for k in sorted(set(repeats.values()), reverse=True)]
        for moved in levels:
            count = repeats[moved[0]] if moved else 0
            touched = set()
            for at in moved:
                group = head[at]
                size[group] -= 1
                to, here = group + size[group], place[at]
                other = order[to]
                order[here], order[to] = other, at
                place[other], place[at] = here, to
                touched.add(group)
            sizes = {}
            for at in moved:
                group = head[at]
                sizes[group] = sizes.get(group, 0) + 1
                head[at] = group + size[group]
            for group in touched:
                new = group + size[group]
                length[new] = length[group] + count * word
                size[new] = sizes[group]
    label = np.array(head, np.int64)
    return np.array(length, np.int64)[label], label


def _agreeing(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on (``step`` 1) or back (-1) equal those a period later."""
    most = len(words) - period - at if step > 0 else at + 1
    done, reach = 0, 32
    while done < most:
        reach = min(reach, most - done)
        a = at + done if step > 0 else at - done - reach + 1
        differ = np.flatnonzero(words[a: a + reach] != words[a + period: a + period + reach])
        if len(differ):
            return done + int(differ[0] if step > 0 else reach - 1 - differ[-1])
        done, reach = done + reach, 2 * reach
    return done


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words`` (numbers), by start and period."""
    found = set()
    values = np.unique(words, return_inverse=True)[1]
    for text in (values, -values):
        length, label = lyndon_words(text)
        here = np.arange(len(text))
        after = here + length
        here = here[after < len(text)]
        roots = here[label[here + length[here]] == label[here]]
        ahead = roots - length[roots]
        roots = roots[(ahead < 0) | (label[ahead] != label[roots])]  # the first of a chain stands for it
        for at, period in zip(roots.tolist(), length[roots].tolist()):
            left = _agreeing(words, at - 1, period, -1) if at else 0
            total = left + _agreeing(words, at, period, 1) + period
            if total >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.add((at - left, total, period))
    return sorted((start, total, period) for start, total, period in found)


def _stretches(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end indexes of the longest stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def repetitive_stretches(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of stretches of words that hold every run; most texts have none.

    Within a run, each window of WINDOW words stands a second time at most a
    period away, and a period is at most a third of the stretch.
    """
    windows = hash_windows(hashes, WINDOW)
    if not len(windows):
        return []
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(windows, kind="stable")
    same = (windows[order[1:]] == windows[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    gap = np.where(same, order[1:] - order[:-1], len(hashes))
    nearest = np.full(len(windows), len(hashes))
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    nearest[text[: len(windows)] != text[WINDOW - 1:]] = len(hashes)  # windows that reach into the next text
    inside = nearest < len(hashes)
    while True:
        starts, ends = _stretches(inside)
        room = np.zeros(len(inside), np.int64)
        reach = np.where(ends - starts + WINDOW - 1 >= LEAST_WORDS, ends - starts + WINDOW - 1, 0) // LEAST_REPEATS
        room[inside] = np.repeat(reach, ends - starts)
        kept = inside & (nearest <= room)
        if (kept == inside).all():
            return list(zip(starts.tolist(), (ends + WINDOW - 1).tolist()))
        inside = kept


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, one space between them."""
    counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
    starts, ends = words.starts[kept], words.ends[kept]
    last = np.zeros(len(starts), bool)
    last[counts[1:][np.diff(counts) > 0] - 1] = True
    data = np.append(words.data, np.uint8(32))
    data[ends[~last]] = 32
    marks = np.zeros(len(data) + 1, np.int8)
    marks[starts] += 1
    np.subtract.at(marks, ends + ~last, 1)
    inside = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    sizes = np.concatenate([[0], np.cumsum(ends - starts + ~last)])[counts]
    return pa.LargeStringArray.from_buffers(len(counts) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[inside]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists the runs of at least LEAST_WORDS words and LEAST_REPEATS
    periods by start, then period: number of the first word (from 0), length and
    period in words.  Words lie between ASCII white space and compare exactly, by
    64-bit hashes.  ``collapsed`` is the text with each run cut to its first
    period, its words joined by single spaces.  Null and empty texts have no runs
    and an empty ``collapsed``.  Rows are worked on one by one, so repeated or
    null ids stay as they are; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), fold_case=False)
                kept = np.ones(len(words.hashes), bool)
                runs: list[list] = [[] for _ in range(len(part))]
                for a, b in repetitive_stretches(words.hashes, words.first):
                    row = int(np.searchsorted(words.first, a, "right")) - 1
                    for start, length, period in runs_of(words.hashes[a:b]):
                        runs[row].append({"start": a + start - int(words.first[row]), "length": length, "period": period})
                        kept[a + start + period: a + start + length] = False
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "runs": pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                    "collapsed": _joined(words, kept).cast(pa.string()),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
