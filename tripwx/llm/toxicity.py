"""Toxicity scores from a small convolutional text classifier trained in numpy.

Every word is the sum of three hashed embeddings: the whole word and its first
four and five bytes, so inflected forms share what their stem has taught.
Filters over one, two and three neighbouring words are max-pooled over the
whole text, however long, and a logistic layer reads the pooled values.

A score of 0.7 means "toxic" in every language: the threshold of each language
is calibrated on held-back training rows, and scores are shifted to it.  The
language comes from the words themselves, never from a column.
"""

from __future__ import annotations

import functools
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwx.llm.common import blocks

BUCKETS, DEPTH, FILTERS, WIDTHS = 1 << 16, 12, 4, (1, 2, 3)
#: Labelled rows that the classifier learns from, at most.
TRAINING_ROWS = 6000
THRESHOLD = 0.7

_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE)
    up[0] = 1
    down = np.full(size, np.uint64(pow(int(_BASE), -1, 1 << 64)))
    down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _buckets(hashes: np.ndarray, salt: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(salt)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(48)).astype(np.int64) % BUCKETS


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets (words x 3) of all words in reading order, and each word's text number."""
    raw = [(t or "").lower().encode() + b"\n" for t in texts]
    ends = np.cumsum([len(r) for r in raw])
    data = np.frombuffer(b"".join(raw), np.uint8)
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    inside = np.concatenate([[False], _IS_WORD[data], [False]])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * up[: len(data)]))
    part = lambda stop: (sums[stop] - sums[start]) * down[start]
    columns = [_buckets(part(end), 1), _buckets(part(np.minimum(end, start + 4)), 2), _buckets(part(np.minimum(end, start + 5)), 3)]
    return np.stack(columns, axis=1), np.searchsorted(ends, start, side="right")


def _all_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """As ``hashed_words``, block by block and in small numbers, for many texts at once."""
    found = [(a, *hashed_words(texts[a:b])) for a, b in blocks(texts)]
    none = [np.zeros((0, 3), np.uint16)], [np.zeros(0, np.int32)]
    return np.concatenate(none[0] + [w.astype(np.uint16) for _, w, _ in found]), np.concatenate(none[1] + [(a + t).astype(np.int32) for a, _, t in found])


@dataclass
class Classifier:
    embeddings: np.ndarray  # 3 x buckets x depth
    filters: list[np.ndarray]  # per width: width x depth x filters
    weights: np.ndarray
    bias: float
    languages: np.ndarray  # buckets x languages: log frequency of whole words
    thresholds: np.ndarray  # per language, on the raw output
    spread: float

    def tables(self) -> np.ndarray:
        """What each bucket adds to every filter at every place in its window."""
        kernel = np.concatenate([f[j] for f in self.filters for j in range(len(f))], axis=1)
        return np.stack([e @ kernel for e in self.embeddings]).astype(np.float32)

    def pooled(self, tables: np.ndarray, words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Largest value of every filter per text (0 at least), and the word where it stands (-1: none)."""
        out, place = np.zeros((n, len(WIDTHS) * FILTERS), np.float32), np.full((n, len(WIDTHS) * FILTERS), -1)
        if not len(words):
            return out, place
        parts = tables[0][words[:, 0]] + tables[1][words[:, 1]] + tables[2][words[:, 2]]
        column = 0
        for k, width in enumerate(WIDTHS):
            values = parts[:, column : column + FILTERS].copy()
            for j in range(1, width):
                column += FILTERS
                shifted = parts[j:, column : column + FILTERS] * (text[j:] == text[:-j])[:, None]
                values[: len(values) - j] += shifted
            column += FILTERS
            first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            best = np.maximum.reduceat(values, first, axis=0)
            out[text[first], own] = np.maximum(best, 0)
            if self.training:
                top = np.repeat(best, np.diff(np.append(first, len(text))), axis=0) == values
                at, which = np.nonzero(top & (values > 0))
                place[text[at], k * FILTERS + which] = at
        return out, place

    training = False

    def raw(self, texts: list[str | None], tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Raw output and most likely language of each text."""
        output, language = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for a, b in blocks(texts):
            words, text = hashed_words(texts[a:b])
            output[a:b] = self.pooled(tables, words, text, b - a)[0] @ self.weights + self.bias
            likely = np.stack([np.bincount(text, column[words[:, 0]], b - a) for column in self.languages.T], axis=1)
            language[a:b] = likely.argmax(axis=1)
        return output, language

    def scores(self, texts: list[str | None], tables: np.ndarray) -> np.ndarray:
        output, language = self.raw(texts, tables)
        shifted = (output - self.thresholds[language]) / self.spread + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _cut(output: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest errors of both classes, in the middle of the widest gap."""
    order = np.argsort(output)
    values, labels = output[order], toxic[order]
    missed = np.append(0, np.cumsum(labels)) / max(1, labels.sum())
    false = 1 - np.append(0, np.cumsum(1 - labels)) / max(1, (1 - labels).sum())
    wrong = missed + false
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    gaps = np.concatenate([[0], np.diff(values), [0]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float(edges[best[gaps[best].argmax()]])


def fit(texts: list[str | None], toxic: list[int], langs: list[str | None], passes: int = 5, seed: int = 7) -> Classifier:
    """Trains on labelled texts; one in five only calibrates the thresholds.

    With labels of one class alone, or no rows, every score stays below 0.7 or
    above it, as that class says.
    """
    rng = np.random.default_rng(seed)
    toxic = np.array(toxic, np.int64)
    names = sorted({x for x in langs if x}) or [""]
    words, text = _all_words(texts)
    language = np.array([names.index(x) if x else 0 for x in langs], np.int64)
    counts = np.full((BUCKETS, len(names)), 0.1)
    np.add.at(counts, (words[:, 0], language[text]), 1)
    model = Classifier(
        rng.normal(0, 0.05, (3, BUCKETS, DEPTH)),
        [rng.normal(0, 0.3, (w, DEPTH, FILTERS)) for w in WIDTHS],
        rng.normal(0, 0.3, len(WIDTHS) * FILTERS),
        0.0,
        np.log(counts / counts.sum(axis=0)).astype(np.float32),
        np.zeros(len(names)),
        1.0,
    )
    if len(set(toxic)) < 2:
        model.bias = 20.0 if len(toxic) and toxic[0] else -20.0
        model.weights[:] = 0
        return model
    held = np.arange(len(texts)) % 5 == 4
    if min(toxic[held].sum(), (1 - toxic[held]).sum()) < 3:
        held[:] = False
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    share = np.where(toxic == 1, 0.5 / toxic[~held].mean(), 0.5 / (1 - toxic[~held].mean()))
    learnt = [model.embeddings, *model.filters, model.weights]
    squares = [np.full(x.shape, 1e-3) for x in learnt]
    model.training = True
    for _ in range(max(passes, -(-4000 // max(1, len(texts))))):
        for batch in np.array_split(rng.permutation(np.flatnonzero(~held)), -(-int((~held).sum()) // 64)):
            pieces = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            own, at = words[pieces], np.repeat(np.arange(len(batch)), first[batch + 1] - first[batch])
            kernel = np.concatenate([f[j] for f in model.filters for j in range(len(f))], axis=1)
            used, inverse = np.unique(own + np.arange(3, dtype=np.int64) * BUCKETS, return_inverse=True)
            rows = model.embeddings.reshape(-1, DEPTH)[used]
            local = (rows @ kernel).astype(np.float32)
            hidden, place = model.pooled(np.stack([local] * 3), inverse.reshape(own.shape), at, len(batch))
            error = (1 / (1 + np.exp(-np.clip(hidden @ model.weights + model.bias, -30, 30))) - toxic[batch]) * share[batch] / len(batch)
            model.bias -= 0.5 * error.sum()
            back = error[:, None] * model.weights
            steps = [np.zeros_like(rows), *[np.zeros_like(f) for f in model.filters], hidden.T @ error]
            for k, width in enumerate(WIDTHS):
                for f in range(FILTERS):
                    doc = np.flatnonzero(place[:, k * FILTERS + f] >= 0)
                    for j in range(width):
                        there = place[doc, k * FILTERS + f] + j
                        ok = (there < len(at)) & (at[np.minimum(there, len(at) - 1)] == doc)
                        ids, push = inverse.reshape(own.shape)[there[ok]], back[doc[ok], k * FILTERS + f]
                        steps[1 + k][j, :, f] += (rows[ids].sum(axis=1) * push[:, None]).sum(axis=0)
                        np.add.at(steps[0], ids, (push[:, None] * model.filters[k][j, :, f])[:, None, :])
            sums = squares[0].reshape(-1, DEPTH)
            sums[used] += steps[0] ** 2
            model.embeddings.reshape(-1, DEPTH)[used] -= 0.1 * steps[0] / np.sqrt(sums[used])
            for x, step, total in zip(learnt[1:], steps[1:], squares[1:]):
                total += step**2
                x -= 0.05 * step / np.sqrt(total)
    model.training = False
    output, guess = model.raw(texts, model.tables())
    judged = held if held.any() else ~held
    every = _cut(output[judged], toxic[judged])
    for k in range(len(names)):
        mine = judged & (guess == k)
        enough = min(toxic[mine].sum(), (1 - toxic[mine]).sum()) >= 5
        model.thresholds[k] = _cut(output[mine], toxic[mine]) if enough else every
    model.spread = float(max(output.std(), 1e-3)) / 2
    return model


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic", lang: str = "lang", key: str = "doc_id", rows: int = TRAINING_ROWS) -> Classifier:
    """Fits on at most ``rows`` labelled rows, chosen by a hash of their key."""
    chosen = labelled.filter(F.col(toxic).isNotNull()).select(
        F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"), F.col(lang).alias("lang"), F.xxhash64(key).alias("place"), F.col(key).alias("key")
    )
    table = chosen.orderBy("place", "key").limit(rows).toArrow()
    return fit(table["text"].to_pylist(), table["toxic"].to_pylist(), table["lang"].to_pylist())


@functools.lru_cache(maxsize=1)
def _loaded(packed: bytes) -> tuple[Classifier, np.ndarray]:
    model = pickle.loads(packed)
    return model, model.tables()


def toxicity(text: Column, model: Classifier) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts score as texts without words."""
    small = Classifier(model.embeddings.astype(np.float32), model.filters, model.weights, model.bias, model.languages, model.thresholds, model.spread)
    packed = pickle.dumps(small)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own, tables = _loaded(packed)
        return pa.array(own.scores(texts.to_pylist(), tables), pa.float64())

    return score(text)
