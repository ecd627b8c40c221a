"""Byte-level BPE encoding and decoding by speculation and verification.

Greedy longest match proposes the tokens of a word.  Byte-pair merging would
give the same tokens exactly when no two neighbours would have merged across
their boundary on the way, and that is a property of each adjacent pair alone,
so all pairs of a batch are tested at once in numpy.  Only words with a failing
pair are merged step by step.

The vocabulary file is read once where the job starts and travels with the
tasks, so executors need no file of their own.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwx.llm.common import blocks, ragged

#: How byte-level tokenizers cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of ASCII characters alone, where the standard module is faster.
ASCII_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
#: Words whose tokens a worker keeps; when full it starts afresh.
CACHED_WORDS = 400_000
#: Words up to this many bytes are merged together in numpy, longer ones alone.
SHORT = 48
#: Stands between words where many are matched at once; no byte maps to it.
BREAK = chr(256)
NEVER = np.iinfo(np.int64).max


def vocabulary(path: str | None = None) -> str:
    """Text of a tokenizer file; the default is byte_bpe_50k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The printable letter by which tokenizer files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Known(dict):
    """Numbers words in the order they are first seen and lists those not yet encoded."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = k = len(self)
        self.fresh.append(word)
        return k


class Encoder:
    """Encodes and decodes texts with one tokenizer file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.ids = {to_bytes(t): i for t, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.texts = [b""] * size
        for token, i in self.ids.items():
            self.texts[i] = token
        for token, i in self.added.items():
            self.texts[i] = token.encode()
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.words, self.ascii_words = regex.compile(WORDS), re.compile(ASCII_WORDS)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.born = np.full(size, -1)
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = (to_bytes(t) for t in (pair if isinstance(pair, list) else pair.split(" ")))
            i, j, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.ranks[i, j] = rank, whole
            self.left[whole], self.right[whole], self.born[whole] = i, j, rank
        keys = np.array([(i << 32) | j for i, j in self.ranks], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], NEVER)
        self.pair_ranks = np.append(np.array([r for r, _ in self.ranks.values()], np.int64)[order], NEVER)
        self.made = np.array([whole for _, whole in self.ranks.values()], np.int64)
        # A token that merging would not rebuild from its own bytes is never proposed.
        self.proposed = {t: i for t, i in self.ids.items() if len(t) == 1 or self.merged(t) == [i]}
        self.matcher = ahocorasick.Automaton()
        for token, i in self.proposed.items():
            self.matcher.add_word(token.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known = Known()
        self.flat = np.zeros(0, np.int32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merged(self, word: bytes) -> list[int]:
        """Exact merging: always the earliest-learned pair, leftmost first."""
        ids = [self.ids[bytes([b])] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*self.ranks[p], k) for k, p in enumerate(zip(ids, ids[1:])) if p in self.ranks]
        heap = [(rank, k, whole) for rank, whole, k in heap]
        heapq.heapify(heap)
        while heap:
            rank, k, whole = heapq.heappop(heap)
            n = after[k]
            if ids[k] < 0 or n >= len(ids) or self.ranks.get((ids[k], ids[n])) != (rank, whole):
                continue
            ids[k], ids[n] = whole, -1
            after[k] = after[n]
            if after[k] < len(ids):
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < len(ids) and (found := self.ranks.get((ids[a], ids[b]))):
                    heapq.heappush(heap, (found[0], a, found[1]))
        return [i for i in ids if i >= 0]

    def greedy(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest tokens from left to right of all words, and each token's word."""
        line = BREAK.join(w.decode("latin-1") for w in words)
        found = np.array(list(self.matcher.iter_long(line)), np.int64).reshape(-1, 2)
        ends = np.cumsum([len(w) + 1 for w in words])
        return found[:, 1], np.searchsorted(ends, found[:, 0], side="right")

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = (a << 32) | b
        found = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], NEVER)

    def merged_together(self, words: list[bytes]) -> list[list[int]]:
        """Exact merging of many short words at once, one merge per word and step."""
        sizes = np.array([len(w) for w in words])
        grid = np.full((len(words), sizes.max() + 1), -1, np.int64)
        inside = np.arange(grid.shape[1]) < sizes[:, None]
        grid[inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        rank = np.full(grid.shape, NEVER)
        both = inside[:, :-1] & inside[:, 1:]
        rank[:, :-1][both] = self.rank_of(grid[:, :-1][both], grid[:, 1:][both])
        out: list[list[int]] = [[]] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            at = rank.argmin(axis=1)
            k = np.arange(len(rows))
            open_ = rank[k, at] < NEVER
            for row, ids in zip(rows[~open_], grid[~open_].tolist()):
                out[row] = ids[: ids.index(-1)]
            rows, grid, rank, at = rows[open_], grid[open_], rank[open_], at[open_]
            k = np.arange(len(rows))
            grid[k, at] = self.made[rank[k, at]]
            rest = np.arange(grid.shape[1] - 1) > at[:, None]
            grid[:, :-1] = np.where(rest, grid[:, 1:], grid[:, :-1])
            rank[:, :-1] = np.where(rest, rank[:, 1:], rank[:, :-1])
            for left in (at - 1, at):
                j = np.flatnonzero((left >= 0) & (grid[k, left + 1] >= 0))
                rank[j, left[j]] = self.rank_of(grid[j, left[j]], grid[j, left[j] + 1])
            last = np.flatnonzero(grid[k, at + 1] < 0)
            rank[last, at[last]] = NEVER
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves each boundary between tokens a and b alone.

        Before a exists, its last part x stands at the boundary until the merge
        that uses it, and so does b's first part y.  The boundary breaks if some
        such x and y can merge while both stand; of equal merges the left one
        comes first.
        """
        good = np.ones(len(a), bool)
        row, x, x_until = np.arange(len(a)), a.astype(np.int64), np.full(len(a), NEVER)
        while len(row):
            at, y, y_until = np.arange(len(row)), b[row].astype(np.int64), np.full(len(row), NEVER - 1)
            while len(at):
                rank = self.rank_of(x[at], y)
                good[row[at[(rank < x_until[at]) & (rank <= y_until)]]] = False
                y_until, y = self.born[y], self.left[y]
                on = (y >= 0) & good[row[at]]
                at, y, y_until = at[on], y[on], y_until[on]
            x_until, x = self.born[x], self.right[x]
            on = (x >= 0) & good[row]
            row, x, x_until = row[on], x[on], x_until[on]
        return good

    def tokens_of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in one array, and how many each word has."""
        flat, word = self.greedy(words)
        covered = np.bincount(word, self.sizes[flat], len(words))
        bad = covered != np.array([len(w) for w in words])
        inner = np.flatnonzero(word[1:] == word[:-1])
        bad[word[inner[~self.compatible(flat[inner], flat[inner + 1])]]] = True
        failing = np.flatnonzero(bad)
        if len(failing):
            short = [k for k in failing if len(words[k]) <= SHORT]
            long = [k for k in failing if len(words[k]) > SHORT]
            exact = self.merged_together([words[k] for k in short]) if short else []
            exact += [self.merged(words[k]) for k in long]
            kept = ~bad[word]
            flat = np.concatenate([flat[kept], np.array([i for ids in exact for i in ids], np.int64)])
            word = np.concatenate([word[kept], np.repeat(short + long, [len(ids) for ids in exact])])
            order = np.argsort(word, kind="stable")
            flat, word = flat[order], word[order]
        return flat, np.bincount(word, minlength=len(words))

    def pieces(self, text: str) -> list[str]:
        """The text's words; added tokens stand alone."""
        find = (self.ascii_words if text.isascii() else self.words).findall
        if self.cut is None or not any(t in text for t in self.added):
            return find(text)
        out: list[str] = []
        for part in self.cut.split(text):
            out += [part] if part in self.added else find(part)
        return out

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's end in it."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        known, which, ends = self.known, [], []
        for text in texts:
            if text:
                which += map(known.__getitem__, self.pieces(text))
            ends.append(len(which))
        fresh, known.fresh = known.fresh, []
        if fresh:
            flat, lengths = self.tokens_of([b"" if w in self.added else w.encode() for w in fresh])
            for k in [k for k, w in enumerate(fresh) if w in self.added]:
                flat, lengths[k] = np.insert(flat, int(lengths[:k].sum()), self.added[fresh[k]]), 1
            self.starts = np.append(self.starts, len(self.flat) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.flat = np.append(self.flat, flat.astype(np.int32))
        which = np.array(which, np.int64)
        lengths = self.lengths[which]
        ids = self.flat[ragged(self.starts[which], lengths)]
        return ids, np.append(0, np.cumsum(lengths))[np.array(ends, np.int64)]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    return Encoder(spec)


def _encoded(texts: pa.Array, own: Encoder) -> pa.ListArray:
    whole, ids, ends = texts.to_pylist(), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for a, b in blocks(whole):
        some, stops = own.encode(whole[a:b])
        ids.append(some)
        ends.append(ends[-1][-1] + stops)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))


def _decoded(arrays: pa.ListArray, own: Encoder) -> pa.Array:
    return pa.array([own.decode(x.values.to_numpy()) if x.is_valid else "" for x in arrays], pa.string())


def token_ids(text: Column, spec: str) -> Column:
    """Token ids (array<int>) of a text column; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, encoder(spec))

    return encode(text)


def text_of(ids: Column, spec: str) -> Column:
    """The text that token ids stand for, special tokens included; null gives an empty text.

    Bytes that form no valid UTF-8 become replacement characters.
    """

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return _decoded(arrays, encoder(spec))

    return decode(ids)


def round_trip(text: Column, spec: str) -> Column:
    """struct<ids, text>: the token ids of a text, and the text decoded from them.

    Does both in one pass, which reads each text once and keeps one Python
    worker to a core.
    """

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, encoder(spec))
        return pa.StructArray.from_arrays([ids, _decoded(ids, encoder(spec))], ["ids", "text"])

    return both(text)
