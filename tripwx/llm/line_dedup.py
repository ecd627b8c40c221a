"""Incremental, reversible line deduplication.

Three tables describe which lines repeat across documents:

* references: one row for every document and line key it holds;
* exact reference counts: how many documents hold each key, and the last of them;
* a cuckoo filter per shard of keys over those that repeat often enough to be
  dropped.  Fingerprints can be deleted again, so deleting documents undoes
  exactly what inserting them did.

Probing a filter costs a few bytes per line and turns away nearly all lines;
only likely repeats are joined with the exact counts, which have the last word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwx.llm.common import saved

BLANK = " \t\n\v\f\r"
LEAST_CHARACTERS, LEAST_DOCUMENTS = 20, 3
#: Filters that the keys are dealt to, at least, and keys that a new filter holds, about.
SHARDS, FILTER_KEYS = 8, 200_000
#: References of one shard are probed in this many parts (fewer with more shards), which spreads out a frequent line, and in parts of about this many rows.
PARTS, PART_ROWS = 64, 500_000
SLOTS = 4


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; each key may lie in either of two buckets."""

    def __init__(self, keys: int, table: bytes | None = None):
        if table is None:
            buckets = 1 << max(1, int(np.ceil(keys / SLOTS / 0.85)).bit_length())
            self.table = np.zeros((buckets, SLOTS), np.uint16)
        else:
            self.table = np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        prints = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def insert(self, keys: np.ndarray) -> bool:
        """Adds keys; where both buckets are full, others move on.  False if there is no room left."""
        prints, first, second = self._places(keys)
        rng = np.random.default_rng(len(keys))
        for p, a, b in zip(prints.tolist(), first.tolist(), second.tolist()):
            for bucket in (a, b):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = p
                    break
            else:
                bucket = a
                for _ in range(2000):
                    slot = int(rng.integers(SLOTS))
                    p, self.table[bucket, slot] = int(self.table[bucket, slot]), p
                    bucket = int(self._other(np.array(bucket), np.array(p, np.uint16)))
                    free = np.flatnonzero(self.table[bucket] == 0)
                    if len(free):
                        self.table[bucket, free[0]] = p
                        break
                else:
                    return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Takes out keys that were inserted before."""
        for p, a, b in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (a, b):
                there = np.flatnonzero(self.table[bucket] == p)
                if len(there):
                    self.table[bucket, there[0]] = 0
                    break

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that are not in the filter."""
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)


def _hashes(keys: pd.Series) -> np.ndarray:
    """The first eight bytes of each line key."""
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _keys(texts: pa.Array) -> tuple[np.ndarray, list[str], list[bytes | None]]:
    """First line of every text among all lines, the lines, and the key of each line long enough to be dropped."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    flat = lines.flatten()
    normal = pc.ascii_lower(pc.ascii_trim(flat, characters=BLANK))
    long = pc.greater_equal(pc.utf8_length(normal), LEAST_CHARACTERS).to_pylist()
    keys = [xxhash.xxh3_128_digest(line) if ok else None for line, ok in zip(normal.to_pylist(), long)]
    first = np.append(0, np.cumsum(pc.list_value_length(lines).to_numpy(zero_copy_only=False)))
    return first, flat.to_pylist(), keys


def references(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row (line, doc) for every document and distinct line key it holds.

    Rows that repeat an id are one document.  Documents without an id refer to
    nothing, and so keep all their lines.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, _, keys = _keys(batch.column(1))
            own = [{k for k in keys[a:b] if k} for a, b in zip(first, first[1:])]
            lines = [k for document in own for k in document]
            docs = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(x) for x in own])
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.array(docs, pa.int64())], ["line", "doc"])

    known = documents.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), text)
    refer = lambda rows: rows.mapInArrow(split, "line binary, doc long")
    repeated = known.groupBy("doc").count().filter("count > 1").select("doc")
    if repeated.isEmpty():
        return refer(known)
    return refer(known.join(repeated, "doc", "left_anti")).unionByName(refer(known.join(repeated, "doc", "left_semi")).distinct())


def count_references(refs: DataFrame) -> DataFrame:
    """Exact reference counts (line, n_docs, last_doc)."""
    return refs.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc").alias("last_doc"))


FILTERS = "shard int, filter binary"


def with_shard(keys: DataFrame, shards: int) -> DataFrame:
    """Line keys with the number of their filter."""
    return keys.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int"))


def shards_for(repeated: DataFrame) -> int:
    """Filters that ``repeated`` keys need, so that building one is bounded work."""
    return max(SHARDS, -(-repeated.count() // FILTER_KEYS))


def build_filters(repeated: DataFrame) -> DataFrame:
    """A new cuckoo filter for every shard of repeated keys (shard, line), with room for half as many again."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        room = 1.5 * len(keys)
        while not (own := CuckooFilter(room)).insert(_hashes(keys["line"])):
            room *= 2
        return pd.DataFrame({"shard": keys["shard"].iloc[:1], "filter": [own.table.tobytes()]})

    return repeated.select("shard", "line").groupBy("shard").applyInPandas(build, FILTERS)


def change_filters(filters: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``filters`` of the repeated keys ``before``, brought up to those ``after``.

    A shard that is new or has run out of room is built anew.
    """
    own = ["shard", "line"]
    gained = after.select(own).join(before.select(own), own, "left_anti").withColumn("gained", F.lit(True))
    lost = before.select(own).join(after.select(own), own, "left_anti").withColumn("gained", F.lit(False))

    def change(table: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        filled = None
        if len(table):
            own = CuckooFilter(0, table["filter"].iloc[0])
            own.delete(_hashes(keys["line"][~keys["gained"]]))
            if own.insert(_hashes(keys["line"][keys["gained"]])):
                filled = own.table.tobytes()
        return pd.DataFrame({"shard": [*table["shard"], *keys["shard"]][:1], "filter": [filled]})

    changed = saved(filters.groupBy("shard").cogroup(gained.unionByName(lost).groupBy("shard")).applyInPandas(change, FILTERS), "line-filters")
    full = changed.filter(F.col("filter").isNull()).select("shard")
    return changed.filter(F.col("filter").isNotNull()).unionByName(build_filters(after.join(F.broadcast(full), "shard", "left_semi")))


@dataclass
class LineIndex:
    """Which lines the documents inserted so far share."""

    refs: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    least: int = LEAST_DOCUMENTS

    @classmethod
    def of(cls, documents: DataFrame, text: str = "text", key: str = "doc_id", least: int = LEAST_DOCUMENTS) -> LineIndex:
        refs = saved(references(documents, text, key), "line-references")
        counts = saved(count_references(refs), "line-counts")
        repeated = counts.filter(F.col("n_docs") >= least)
        shards = shards_for(repeated)
        return cls(refs, counts, saved(build_filters(with_shard(repeated, shards)), "line-filters"), shards, least)

    @property
    def repeated(self) -> DataFrame:
        return with_shard(self.counts.filter(F.col("n_docs") >= self.least), self.shards)

    def _with(self, refs: DataFrame, counts: DataFrame) -> LineIndex:
        after = LineIndex(refs, saved(counts, "line-counts"), self.filters, self.shards, self.least)
        needed = shards_for(after.repeated)
        if needed > 2 * self.shards:
            # The filters have outgrown their number, so the keys are dealt anew.
            after.shards = needed
            after.filters = saved(build_filters(after.repeated), "line-filters")
        else:
            after.filters = saved(change_filters(self.filters, self.repeated, after.repeated), "line-filters")
        return after

    def insert(self, documents: DataFrame, text: str = "text", key: str = "doc_id") -> LineIndex:
        """With more documents, whose ids are new; only their lines are counted."""
        new = saved(references(documents, text, key), "line-references")
        both = self.counts.unionByName(count_references(new))
        counts = both.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        return self._with(self.refs.unionByName(new), counts)

    def delete(self, ids: DataFrame) -> LineIndex:
        """Without the documents whose ids are in the first column; only lines they hold are counted again."""
        gone = ids.select(F.col(ids.columns[0]).cast("long").alias("doc")).distinct()
        touched = self.refs.join(gone, "doc", "left_semi").select("line").distinct()
        left = saved(self.refs.join(gone, "doc", "left_anti"), "line-references")
        again = count_references(left.join(touched, "line", "left_semi"))
        return self._with(left, self.counts.join(touched, "line", "left_anti").unionByName(again))

    def likely_repeats(self) -> DataFrame:
        """References (line, doc) whose key the filter of their shard may hold."""
        parts = max(-(-PARTS * SHARDS // self.shards), self.refs.count() // (self.shards * PART_ROWS), 1)
        dealt = with_shard(self.refs, self.shards).withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(parts)).cast("int"))
        tables = self.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

        def probe(own: pa.Table, table: pa.Table) -> pa.Table:
            own = own.select(["line", "doc"])
            if not len(own) or not len(table):
                return own.slice(0, 0)
            keys = np.frombuffer(b"".join(own["line"].to_pylist()), np.uint64)[::2]
            return own.filter(pa.array(CuckooFilter(0, table["filter"][0].as_py()).maybe(keys)))

        return dealt.groupBy("shard", "part").cogroup(tables.groupBy("shard", "part")).applyInArrow(probe, "line binary, doc long")

    def dropped(self) -> DataFrame:
        """Line keys (doc, lines) that each document loses: repeated ones of which it isn't the last holder."""
        exact = self.likely_repeats().join(self.repeated.select("line", "last_doc"), "line")
        return exact.filter(F.col("doc") < F.col("last_doc")).groupBy("doc").agg(F.collect_list("line").alias("lines"))


REWRITTEN = "struct<text: string, n_lines: long, n_dropped: long>"


def _rewrite(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = pc.fill_null(texts, "").to_pylist()
    n_lines = [text.count("\n") + 1 for text in kept]
    n_dropped = [0] * len(kept)
    some = np.flatnonzero(dropped.is_valid().to_numpy(zero_copy_only=False))
    first, lines, keys = _keys(texts.take(pa.array(some)))
    for k, a, b in zip(some.tolist(), first, first[1:]):
        gone = set(dropped[k].as_py())
        stay = [line for line, own in zip(lines[a:b], keys[a:b]) if own not in gone]
        kept[k], n_dropped[k] = "\n".join(stay), int(b - a) - len(stay)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(documents: DataFrame, index: LineIndex, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``documents`` without lines that repeat in the index, except in the last document that holds them.

    ``text`` is rewritten, null as empty, and n_lines (before) and n_dropped
    are added, in place of columns of those names.  Other columns stay.
    """
    lines = index.dropped().select(F.col("doc").alias("_doc"), F.col("lines").alias("_lines"))
    joined = documents.join(lines.hint("shuffle_hash"), F.col(key).cast("long") == F.col("_doc"), "left")
    done = joined.withColumn("_new", F.arrow_udf(_rewrite, REWRITTEN)(F.col(text), F.col("_lines")))
    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    columns = [F.col("_new.text").alias(text) if c == text else F.col(c) for c in names]
    return done.select(*columns, "_new.n_lines", "_new.n_dropped")
