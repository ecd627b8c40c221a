"""SimHash near-duplicates, found exactly with vantage-point trees.

A tree cuts the fingerprints by their Hamming distance to one vantage point
after another, near half and far half.  By the triangle inequality two
fingerprints within the radius can lie in different halves only when both are
close to the cut.  So every fingerprint is stored in the one shard it falls
into, and is also sent as a query to those shards that its radius overlaps.
Inside a shard the tree goes on until few candidates are left to compare.

The top of the tree is fitted on a bounded sample, which decides how even the
shards are and never what is found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwx.llm.common import saved
from tripwx.llm.components import components

WORDS, RADIUS, SEED = 3, 3, 42
#: Fingerprints the top of the tree is fitted on, at most, and those a shard should store.
SAMPLE, SHARD_ROWS = 1 << 17, 1 << 17
#: Levels of the top of the tree.  More levels send a fingerprint to more shards, about 5 with the fewest and 350 with the most,
#: which suffice for 4 billion distinct fingerprints.
LEVELS = 5, 15
#: Stored fingerprints that are compared one by one.
LEAF = 512


def fingerprint_of(text: str | None, size: int = WORDS) -> int:
    """64-bit SimHash over runs of ``size`` words, repeats included; a text without words has zero."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(size, len(words))
    starts = np.append(0, ends[:-1] + 1)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[k : k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, size: int = WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t, size) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return hashed(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


@dataclass
class Top:
    """The upper levels of the tree: node k has the halves 2k + 1 (near) and 2k + 2 (far)."""

    levels: int
    vantage: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int) -> Top:
        rng = np.random.default_rng(SEED)
        inner = (1 << levels) - 1
        vantage, cut = rng.integers(0, 1 << 63, inner, np.uint64) * np.uint64(2), np.full(inner, 32)
        node = np.zeros(len(sample), np.int64)
        for k in range(inner):
            own = sample[node == k]
            if len(own):
                vantage[k] = own[rng.integers(len(own))] ^ np.uint64(0xFFFFFFFF)
                cut[k] = np.median(distance(own, vantage[k]))
            node[node == k] = 2 * k + 1 + (distance(own, vantage[k]) > cut[k])
        return cls(levels, vantage, cut)

    def places(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows (point number, shard, stored): its own shard, and others as a query.

        A stored point asks only the far half, which is enough to meet every
        pair once; a query goes wherever its radius reaches.
        """
        point, node, stored = np.arange(len(points)), np.zeros(len(points), np.int64), np.ones(len(points), bool)
        for _ in range(self.levels):
            off = distance(points[point], self.vantage[node]).astype(np.int64) - self.cut[node]
            far = off > 0
            to_far = ~far & (off + radius > 0)
            to_near = far & ~stored & (off - radius <= 0)
            both = to_far | to_near
            other = 2 * node[both] + 1 + ~far[both]
            point, node = np.append(point, point[both]), np.append(2 * node + 1 + far, other)
            stored = np.append(stored, np.zeros(both.sum(), bool))
        return point, node, stored


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of linked rows; every label is the first row of its group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(further := labels[labels], labels):
            labels[:] = further


def link_within(points: np.ndarray, stored: np.ndarray, radius: int) -> np.ndarray:
    """For every row the first row of its group, where stored rows link to all rows within ``radius``."""
    labels = np.arange(len(points))

    def search(own: np.ndarray, asking: np.ndarray) -> None:
        if not len(own) or not len(asking):
            return
        if len(own) > LEAF:
            vantage = points[own[len(own) // 2]] ^ np.uint64(0xFFFFFFFF)
            to_own, to_asking = distance(points[own], vantage).astype(int), distance(points[asking], vantage).astype(int)
            cut = int(np.median(to_own))
            if (to_own > cut).any():
                search(own[to_own <= cut], asking[to_asking - radius <= cut])
                search(own[to_own > cut], asking[to_asking + radius > cut])
                return
        for k in range(0, len(asking), 2048):
            some = asking[k : k + 2048]
            a, b = np.nonzero(distance(points[some][:, None], points[own][None, :]) <= radius)
            _join(labels, some[a], own[b])

    search(np.flatnonzero(stored), np.arange(len(points)))
    return labels


def near_links(points: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints differ in at most ``radius`` bits.

    ``points`` has one row (fingerprint, id) per distinct fingerprint.  Each
    shard returns a spanning forest of the pairs it finds, so a large group of
    near copies yields as many links as members.
    """
    n = points.count()
    levels = int(np.clip(np.ceil(np.log2(max(1, n) / SHARD_ROWS)), *LEVELS))
    sample = points.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toArrow()["fingerprint"].to_numpy()
    top = Top.fit(sample.view(np.uint64), levels)

    def deal(batches):
        for batch in batches:
            point, shard, stored = top.places(batch.column(0).to_numpy().view(np.uint64), radius)
            prints, ids = batch.column(0).take(pa.array(point)), batch.column(1).take(pa.array(point))
            yield pa.RecordBatch.from_arrays([pa.array(shard), prints, ids, pa.array(stored)], ["shard", "fingerprint", "id", "stored"])

    def link(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        labels = link_within(shard["fingerprint"].to_numpy().view(np.uint64), shard["stored"].to_numpy(), radius)
        linked = labels != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[labels[linked]]})

    dealt = points.select("fingerprint", "id").mapInArrow(deal, "shard long, fingerprint long, id long, stored boolean")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", size: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    component_id is the smallest id that links of at most ``radius`` differing
    bits reach.  Null and empty texts share the fingerprint zero.  Rows without
    an id belong to the component of their fingerprint.
    """
    prints = saved(documents.select(F.col(key), fingerprint(F.col(text), size).alias("fingerprint")), "fingerprints")
    points = saved(prints.groupBy("fingerprint").agg(F.min(F.col(key).cast("long")).alias("id")), "distinct-fingerprints")
    found = components(near_links(points.filter(F.col("id").isNotNull()), radius))
    classes = points.join(found, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint").select(key, "fingerprint", "component_id")


def keep_first(documents: DataFrame, text: str = "text", key: str = "doc_id", size: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """``documents`` with only the first document of every near-duplicate group.

    Rows that repeat an id count as one document, of which one row stays.  Rows
    without an id cannot be told apart and all stay.
    """
    found = near_duplicates(documents, text, key, size, radius).filter(F.col(key).isNotNull())
    later = F.every(F.col(key) != F.col("component_id"))
    gone = saved(found.groupBy(key).agg(later.alias("later"), F.count("*").alias("rows")).filter("later or rows > 1"), "near-duplicates")
    kept = documents.join(gone.select(key).hint("shuffle_hash"), key, "left_anti")
    repeated = gone.filter("not later").select(key)
    if repeated.isEmpty():
        return kept
    return kept.unionByName(documents.join(repeated.hint("shuffle_hash"), key, "left_semi").dropDuplicates([key]))
