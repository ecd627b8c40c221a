"""Approximate nearest neighbours by shifted Hilbert curves.

Every curve projects all vectors to a few random directions, shifts them and
orders them along a Hilbert curve, which keeps near vectors near each other.
The order is cut into blocks; a query is compared with its own block and those
around it, and the best of all curves are merged.  Other curves cut elsewhere,
so a neighbour missed by one is found by another.

The blocks a query visits are a share of each curve, not a number of rows:
recall then stays the same as the table grows.  Vectors with clear clusters
need a smaller share.

Equal vectors take one place on the curves, however many there are, and are
told apart again in the answers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwx.llm.common import saved, with_rank

CURVES, DIRECTIONS, BITS = 8, 6, 5
#: Share of a curve that a query sees on either side of its block, and blocks per curve at least.
REACH, BLOCKS = 0.1, 40
BLOCK_ROWS = 20_000
#: Queries that are compared with a block at once, about; more are dealt to several tasks.
QUERY_ROWS = 20_000
#: Vectors from which centre and spread of the projections are taken, at most.
SAMPLE = 10_000


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of every row of cell numbers below 2**bits."""
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | ((axis >> level) & 1)
    return place


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    own = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = own.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    # Adding zero turns -0.0 into 0.0, so that equal vectors are equal in every comparison.
    return own.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))


def _distinct(sound: DataFrame, most: int) -> DataFrame:
    """(seat, vector, ids): every distinct vector under a number of its own, with its ``most`` smallest ids."""
    nth = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    few = sound.withColumn("_nth", nth).filter(F.col("_nth") <= most)
    found = few.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return saved(found.select(F.monotonically_increasing_id().alias("seat"), "vector", "ids"), "vectors")


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _meetings(ranked: DataFrame, k: int) -> DataFrame:
    """Stored vectors and the queries (``asked``) that meet them, by curve, block and part of the queries."""
    total = max(1, ranked.filter("curve = 0").count())
    blocks = min(total, max(BLOCKS, -(-total // BLOCK_ROWS)))
    # In a small table the share may hold fewer than k vectors; the blocks on either side always hold k, or all there are.
    reach = max(int(np.ceil(REACH * blocks)), -(-k // (total // blocks)))
    block = F.expr(f"cast((_rank % {total}) * {blocks} div {total} as int)")
    dealt = ranked.select("curve", block.alias("block"), "seat", "id", "asked", "vector")
    around = F.sequence(F.greatest(F.lit(0), F.col("block") - reach), F.least(F.lit(blocks - 1), F.col("block") + reach))
    # A query visits 2 * reach + 1 blocks, so a block is visited by the queries of as many.
    most = dealt.filter("asked").groupBy("curve", "block").count().agg(F.max("count")).first()[0] or 0
    parts = max(1, -(-most * (2 * reach + 1) // QUERY_ROWS))
    columns = ["seat", "id", "asked", "vector"]
    asking = dealt.filter("asked").select("curve", F.explode(around).alias("block"), F.pmod(F.xxhash64("seat"), F.lit(parts)).cast("int").alias("part"), *columns)
    stored = dealt.withColumn("asked", F.lit(False)).select("curve", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), *columns)
    return stored.unionByName(asking)


def nearest(vectors: DataFrame, k: int = 20, every: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products found for each query: (query_id, rank, vec_id, score).

    Queries are the vectors whose id is divisible by ``every``; a query is not
    its own neighbour, ties go to the smaller id.  Vectors that are null, zero
    or hold null or non-finite components take no part, nor do those of another
    length than most have (of equally frequent lengths, the longest).
    """
    sound = _usable(vectors, key, vector)
    length = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    width = length["length"] if length else 1
    sound = sound.filter(F.size("vector") == width)
    seen = np.array(sound.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()["vector"].to_pylist()).reshape(-1, width)
    rng = np.random.default_rng(11)
    directions = rng.normal(size=(CURVES, width, DIRECTIONS))
    shifts = rng.uniform(-0.5, 0.5, (CURVES, DIRECTIONS))
    centre = seen.mean(axis=0) if len(seen) else np.zeros(width)
    spread = np.maximum(((seen - centre) @ directions).std(axis=1), 1e-12) if len(seen) else np.ones((CURVES, DIRECTIONS))

    # No answer needs more than k + 1 ids of one vector: k, and the query's own.
    distinct = _distinct(sound, k + 1)
    queries = sound.filter(F.col("id") % every == 0).join(distinct.select("vector", "seat"), "vector")
    queries = saved(queries.select(F.col("id").alias("query_id"), F.col("seat").alias("asked")).distinct(), "queries")
    asked = queries.select(F.col("asked").alias("seat"), F.lit(True).alias("asked")).distinct()
    seats = distinct.join(asked, "seat", "left").select("seat", F.col("ids")[0].alias("id"), F.col("asked").isNotNull().alias("asked"), "vector")

    def place(batches):
        for batch in batches:
            own = _rows(batch.column(3))
            for curve in range(CURVES):
                at = (own - centre) @ directions[curve] / spread[curve] + shifts[curve]
                cells = np.clip((at + 3.5) / 7 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
                curves = pa.array(np.full(len(own), curve, np.int32))
                yield pa.RecordBatch.from_arrays([curves, pa.array(hilbert(cells, BITS)), *batch.columns], ["curve", "place", "seat", "id", "asked", "vector"])

    placed = seats.mapInArrow(place, "curve int, place long, seat long, id long, asked boolean, vector array<double>")
    ranked = with_rank(placed, ["curve", "place", "seat"], "_rank")
    def compare(block: pa.Table) -> pa.Table:
        asks = block["asked"].to_numpy()
        stored, asking = block.filter(pa.array(~asks)).sort_by("id"), block.filter(pa.array(asks))
        seats, ids, own, wanted = stored["seat"].to_numpy(), stored["id"].to_numpy(), _rows(stored["vector"]), asking["seat"].to_numpy()
        out = []
        for first in range(0, len(asking) if len(ids) else 0, 512):
            scores = _rows(asking["vector"].slice(first, 512)) @ own.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            found = np.take_along_axis(scores, best, axis=1)
            out.append((np.repeat(wanted[first : first + 512], best.shape[1]), seats[best].ravel(), ids[best].ravel(), found.ravel()))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        return pa.table(dict(zip(("asked", "seat", "id", "score"), columns)))

    def best(found: DataFrame, query: str, key: str, most: int) -> DataFrame:
        order = Window.partitionBy(query).orderBy(F.desc("score"), key)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    met = _meetings(ranked, k).groupBy("curve", "block", "part").applyInArrow(compare, "asked long, seat long, id long, score double")
    # The query's own vector is among them, because copies of it are neighbours too.
    merged = best(met.groupBy("asked", "seat", "id").agg(F.max("score").alias("score")), "asked", "id", k + 1)
    copies = merged.join(distinct.select("seat", "ids"), "seat").select("asked", F.explode("ids").alias("vec_id"), "score")
    answers = best(copies.groupBy("asked", "vec_id").agg(F.max("score").alias("score")), "asked", "vec_id", k + 1)
    own = queries.join(answers, "asked").filter(F.col("query_id") != F.col("vec_id"))
    own = own.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best(own, "query_id", "vec_id", k).select("query_id", "rank", "vec_id", "score")
