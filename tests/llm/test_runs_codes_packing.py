"""Periodic runs, vector codes and packing against brute force on small rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwx.llm import bpe, compression, packing, queries, runs

ODD = [None, "", " \n\t\n", "é" * 5, "x" * 30_000, "\U0001f600 ok", "a\r\nb\x0bc", "a a a a a", "<|endoftext|>"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def all_runs(words, least, periods):
    """Every stretch with a period, tested for each period in turn."""
    found = []
    for q in range(1, len(words) // periods + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            length, part = end - start + q, words[start : end + q]
            shorter = any(all(part[k] == part[k + p] for k in range(length - p)) for p in range(1, q))
            if end > start and length >= max(least, periods * q) and not shorter:
                found.append((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating(rng, size):
    words = []
    while len(words) < size:
        part = [rng.choice("abc") for _ in range(rng.randint(1, 5))]
        words += (part * rng.randint(1, 7))[: rng.randint(1, 40)]
    return words


@pytest.mark.parametrize("least, periods", [(2, 2), (6, 3), (6, 4)])
def test_runs_by_brute_force(least, periods):
    rng = random.Random(least * periods)
    for _ in range(400):
        words = repeating(rng, rng.choice([5, 20, 60]))
        found = sorted(runs.runs_in(words, least, periods), key=lambda run: (run[0], run[2]))
        assert found == all_runs(words, least, periods)


def test_runs_of_documents_with_every_column(spark):
    rng = random.Random(5)
    rows = [*ODD, *(" ".join(repeating(rng, 50)) for _ in range(40)), "same words " * 3000, "b b b b b b b c c c c c c c"]
    documents = spark.createDataFrame([(k, t, "clash") for k, t in enumerate([*rows, rows[-1]])], "doc_id long, text string, runs string")
    found = {row["doc_id"]: row for row in queries.find_runs(documents).collect()}
    assert len(found) == len(rows) + 1
    for k, text in enumerate(rows):
        words = (text or "").encode().split()
        every = [(0, 6000, 2)] if len(words) == 6000 else all_runs(words, 6, 4)
        gone = {w for start, length, period in every for w in range(start + period, start + length)}
        best = min(every, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert tuple(found[k]) == (
            k, len(every), *best, 1000 * best[1] // best[2] if every else None,
            sha("".join("%d,%d,%d\n" % run for run in every)), sha(b" ".join(w for n, w in enumerate(words) if n not in gone).decode()),
        )
    assert queries.find_runs(documents.limit(0)).collect() == []


def expected_codes(rows):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    vectors = np.array([[math.floor(4096 * x) for x in r[1]] for r in rows]).reshape(len(rows), 8, -1)
    books = vectors[:16].transpose(1, 0, 2).copy()
    nearest = lambda k: ((vectors[:, k][:, None] - books[k]) ** 2).sum(2)
    for _ in range(6):
        for k in range(8):
            entry = nearest(k).argmin(1)
            for e in set(entry.tolist()):
                books[k, e] = vectors[entry == e, k].sum(0) // (entry == e).sum()
    codes = np.stack([nearest(k).argmin(1) for k in range(8)], axis=1)
    errors = sum(nearest(k).min(1) for k in range(8))
    totals = defaultdict(int)
    for row, error in zip(rows, errors):
        totals[row[2]] += int(error)
    numbers = sha(",".join(map(str, books.ravel().tolist())))
    return [(r[0], bytes(c.tolist()).hex(), int(e), totals[r[2]], numbers) for r, c, e in zip(rows, codes, errors)]


@pytest.mark.parametrize("size", [3, 300])
def test_vector_codes_by_brute_force(spark, tmp_path, size):
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(size, 16)).round(3).tolist()
    odd = [None, [math.nan] * 16, [math.inf] * 16, [None] + [0.0] * 15, [0.0] * 16]
    # A third of all vectors are equal, which makes one entry hot.
    rows = [(k, v, None if k % 5 == 0 else k % 3) for k, v in enumerate(vectors + odd + [vectors[0]] * (size // 2))]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    tables = len(spark.catalog.listTables())
    assert sorted(map(tuple, queries.compress_vectors(spark, str(tmp_path)).collect())) == sorted(expected_codes(rows))
    assert len(spark.catalog.listTables()) == tables


def test_vectors_of_odd_lengths(spark):
    rows = [(k, [float(k), 1.0, 2.0]) for k in range(9)] + [(9, [1.0]), (10, []), (11, None)]
    vectors = compression.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert vectors.count() == 9
    books = compression.learn(vectors, parts=2, entries=9)
    coded = vectors.select("embedding", compression.encode("embedding", books).alias("coded"))
    for row in coded.select("embedding", "coded.error", compression.decode("coded.code", books).alias("back")).collect():
        assert row["error"] == 0
        assert np.abs(np.array(row["back"][:3]) - row["embedding"]).max() <= 1 / compression.SCALE
    assert compression.learn(vectors.limit(0)).shape == (8, 0, 0)


def test_only_parts_that_change_are_shuffled(spark):
    rng = np.random.default_rng(2)
    rows = [(k, p, rng.integers(0, 99, 2).tolist()) for k in range(200) for p in range(2)]
    parts = spark.createDataFrame(rows, "key long, position int, part array<long>")
    members = compression.Members(parts, np.array([[[0, 0], [50, 50]]] * 2))
    try:
        members.assign(np.array([[[0, 0], [60, 60]]] * 2))
        plan = members.settled().groupBy(compression.OWNER).count()._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan
        assert members.settled().count() == 400
    finally:
        members.forget()


def test_group_sums_with_frequent_and_rare_groups(spark):
    rows = [(k, None if k % 3 == 0 else "big" if k % 3 == 1 else f"own{k}") for k in range(3300)]
    summed = compression.with_group_sum(spark.createDataFrame(rows, "value long, name string"), "name", "value", "total").collect()
    totals = defaultdict(int)
    for value, name in rows:
        totals[name] += value
    assert sorted(r["value"] for r in summed) == list(range(3300))
    assert all(r["total"] == totals[r["name"]] for r in summed)


def fewest(items, capacity):
    """The least number of sequences, by trying every packing."""
    items, best = sorted(items, reverse=True), len(items)

    def put(k, room):
        nonlocal best
        if len(room) >= best:
            return
        if k == len(items):
            best = len(room)
            return
        for left in {x for x in room if x >= items[k]}:
            at = room.index(left)
            put(k + 1, [*room[:at], left - items[k], *room[at + 1 :]])
        put(k + 1, [*room, capacity - items[k]])

    put(0, [])
    return best


def test_fixed_fillings_keep_the_optimum():
    rng = random.Random(3)
    for _ in range(500):
        capacity = rng.choice([10, 17, 30])
        items = [rng.randint(rng.choice([1, capacity // 4 + 1]), capacity) for _ in range(rng.randint(1, 9))]
        counts, fixed = np.bincount(items, minlength=capacity + 1), 0
        while counts.any():
            filling = next((f for n in np.flatnonzero(counts)[::-1].tolist() if (f := packing.dominating(counts, n, capacity))), None)
            if filling is None:
                break
            assert sum(filling) <= capacity
            np.subtract.at(counts, list(filling), 1)
            fixed += 1
        assert fixed + fewest(np.repeat(np.arange(capacity + 1), counts).tolist(), capacity) == fewest(items, capacity)


@pytest.mark.parametrize("copies", [1, 50])
def test_packed_pieces_lie_side_by_side(spark, copies):
    rng = random.Random(copies)
    rows = [(k % 7 or None, rng.randint(1, 100)) for k in range(300)] * copies
    pieces = spark.createDataFrame(rows, "key long, length int")
    inside = defaultdict(list)
    for row in packing.pack(pieces, ["key"], capacity=100).collect():
        inside[row["sequence_id"]].append((row["offset"], row["length"]))
    assert sorted(n for own in inside.values() for _, n in own) == sorted(n for _, n in rows)
    for own in inside.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 100
    # No two pieces over half a sequence can share one, so neither bound can be undercut.
    least = max(-(-sum(n for _, n in rows) // 100), sum(n > 50 for _, n in rows))
    assert least <= len(inside) <= 1.02 * least + 1


def test_packed_documents_keep_their_tokens(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    spec = bpe.vocabulary()
    library = tokenizers.Tokenizer.from_str(spec)
    rng = random.Random(8)
    texts = [*ODD, " " * 9000, *(" ".join(rng.choice(["tree", "ünï", "12,5%", "it's", "\n\n"]) for _ in range(rng.choice([5, 900, 5000]))) for _ in range(20))]
    spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, length int").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        start = piece = 0
        while start < len(ids):
            end = start + (2048 if start else (len(ids) - 1) % 2048 + 1)
            expected.append((k, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())))
            start, piece = end, piece + 1
    assert sorted(tuple(r)[:5] for r in queries.pack_documents(spark, str(tmp_path)).collect()) == expected

    packed = packing.packed_documents(spark.read.parquet(f"{tmp_path}/documents.parquet"), spec, with_ids=True)
    rows = packing.sequences(packed).collect()
    ids = [i for row in rows for i in row["ids"]]
    assert len(ids) == sum(e[3] for e in expected) and max(len(row["ids"]) for row in rows) <= 2048
    assert queries.pack_documents(spark, str(tmp_path)).filter(F.col("offset") == 0).count() == len(rows)


def test_packing_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(empty, bpe.vocabulary()).collect() == []
