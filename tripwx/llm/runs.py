"""Periodic runs: stretches of words that repeat with a fixed period.

Every new word makes all suffixes of the text so far end here.  In the suffix
tree they are one path to the root, which a link-cut tree recolours with the
new position in a few segments, each holding suffixes with the same previous
end.  Where the distance to that end fits the lengths of its segment, the
suffix of that length stands twice in a row: a square.  Squares extend to runs,
and every run is found by its first square.

A run of E periods holds each three-word sequence E - 1 times or more, so the
automaton reads only stretches whose sequences all repeat that often; vectorised
counts find them.  Memory grows with the longest such stretch, about 1 KB a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwx.llm.common import blocks

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, text: string>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of every state, and the state of every prefix."""
    length, link, follow, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            there = follow[at][word]
            if length[there] > length[at] + 1:
                part = len(length)
                length.append(length[at] + 1)
                link.append(link[there])
                follow.append(follow[there].copy())
                while at >= 0 and follow[at].get(word) == there:
                    follow[at][word] = part
                    at = link[at]
                link[there] = there = part
            link[new] = there
        prefixes.append(new)
        last = new
    return length, link, prefixes


class LastEnds:
    """A link-cut tree over suffix links that knows where the suffixes of each state ended last.

    Each preferred path is a splay tree ordered by depth and has one last end,
    kept at the splay tree's root.  State 0, the root, stands for "none".
    """

    def __init__(self, length: list[int], link: list[int]):
        self.length, self.up = length, [max(0, x) for x in link]
        self.left, self.right, self.ended = [0] * len(link), [0] * len(link), [-1] * len(link)

    def _rotate(self, x: int, p: int, left: list[int], right: list[int]) -> None:
        """Lifts ``x`` over its parent ``p``, whose ``left`` child it is; the mirrored case swaps the lists."""
        up = self.up
        above, inner = up[p], right[x]
        if left[above] == p:
            left[above] = x
        elif right[above] == p:
            right[above] = x
        up[x], up[p], left[p], right[x] = above, x, inner, p
        if inner:
            up[inner] = p
        self.ended[x] = self.ended[p]

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while p := up[x]:
            if left[p] == x:
                near, far = left, right
            elif right[p] == x:
                near, far = right, left
            else:
                return
            above = up[p]
            if above and near[above] == p:
                self._rotate(p, above, near, far)
                self._rotate(x, p, near, far)
            else:
                self._rotate(x, p, near, far)
                if above and far[above] == x:
                    self._rotate(x, above, far, near)

    def access(self, state: int, end: int) -> Iterator[int]:
        """Makes all suffixes of ``state`` end at ``end``; yields the periods of squares that end there."""
        up, right, ended, length = self.up, self.right, self.ended, self.length
        x, lower = state, 0
        while x:
            self._splay(x)
            before = ended[x]
            ended[right[x]] = before
            right[x] = lower
            lower, x = x, up[x]
            if before >= 0 and length[x] < end - before <= length[lower]:
                yield end - before
        self._splay(state)
        ended[state] = end


def runs_in(words: list[int], least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words and ``periods`` (2 or more) periods."""
    length, link, prefixes = suffix_automaton(words)
    ends, known, found = LastEnds(length, link), {}, []
    for end, state in enumerate(prefixes):
        for period in ends.access(state, end):
            if known.get(period, -1) >= end:
                continue
            first, last = end - 2 * period + 1, end + 1
            while first and words[first - 1] == words[first - 1 + period]:
                first -= 1
            while last < len(words) and words[last] == words[last - period]:
                last += 1
            known[period] = last - 1
            if last - first >= max(least, periods * period):
                found.append((first, last - first, period))
    return found


def _stretches(words: np.ndarray, document: np.ndarray, often: int) -> list[tuple[int, int]]:
    """Ranges of words within one document whose three-word sequences all occur in it ``often`` times."""
    if len(words) < 3:
        return []
    mixed = document.astype(np.uint64)[:-2]
    for part in (words[:-2], words[1:-1], words[2:]):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64)
    order = np.argsort(mixed)
    new = np.append(True, np.diff(mixed[order]) != 0)
    group = np.cumsum(new) - 1
    repeats = np.zeros(len(mixed) + 2, bool)
    repeats[1:-1][order] = np.bincount(group)[group] >= often
    repeats[1:-1] &= document[:-2] == document[2:]
    edges = np.flatnonzero(np.diff(repeats))
    return [(a, b + 2) for a, b in edges.reshape(-1, 2).tolist()]


def _runs_of_texts(texts: list[str | None], least: int, periods: int) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """The runs of every text, and its words without the repeats."""
    split = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(own) for own in split], np.int64)
    first = np.cumsum(sizes) - sizes
    number = defaultdict(count().__next__)
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
    document = np.repeat(np.arange(len(texts)), sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for a, b in _stretches(words, document, min(periods - 1, max(least, periods) - 2)):
        if b - a >= max(least, periods):
            own = document[a]
            runs[own] += [(int(a - first[own]) + start, length, period) for start, length, period in runs_in(words[a:b].tolist(), least, periods)]
    for own, found in enumerate(runs):
        if found:
            found.sort(key=lambda run: (run[0], run[2]))
            stays = np.ones(sizes[own], bool)
            for start, length, period in found:
                stays[start + period : start + length] = False
            split[own] = [split[own][k] for k in np.flatnonzero(stays)]
    return runs, [b" ".join(own).decode() for own in split]


def periodic_runs(text: Column, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> Column:
    """struct<runs, text> of a text column.

    ``runs`` holds (start, length, period) of every stretch of at least
    ``least`` words and ``periods`` (3 or more) times its smallest period that no neighbouring
    word continues, by start, then period; words are separated by ASCII white
    space and counted from 0.  ``text`` has the words joined by single spaces,
    without those that a run holds after its first period.  Null and empty
    texts have no words: no runs and an empty text.
    """

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        whole, runs, kept = texts.to_pylist(), [], []
        for a, b in blocks(whole):
            found, collapsed = _runs_of_texts(whole[a:b], least, periods)
            runs += found
            kept += collapsed
        flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
        each = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], ["start", "length", "period"])
        ends = pa.array(np.append(0, np.cumsum([len(own) for own in runs])), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, each), pa.array(kept, pa.string())], ["runs", "text"])

    return find(text)
