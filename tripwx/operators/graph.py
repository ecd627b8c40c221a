"""Zone importance in the trip-flow graph: weighted PageRank.

Nodes are zone ids, edges carry trip counts.  The iteration runs on Spark:
each step joins the rank vector to the normalised edges and sums the
contributions per destination.  Each step's ranks are checkpointed to the
shared checkpoint folder: a step's plan refers to the previous ranks twice,
so without cutting the lineage the plan would double with every step, and a
lost executor recomputes only the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def flow_edges(clean: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w): trips from pickup to dropoff zone."""
    both = clean.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return both.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10, max_iter: int = 1000,
             max_broadcast_rows: int = 500_000) -> DataFrame:
    """PageRank scores (id, score) of a weighted directed graph.

    Dangling nodes spread their score evenly over all nodes; the teleport
    term is (1 - damping) / N.  Iterates until the largest change of a score
    is below ``tol`` and raises if ``max_iter`` steps don't get there.  The
    rank vector has exactly N rows, so once N is counted it is broadcast when
    N is within ``max_broadcast_rows``; the action that checks convergence also returns the next step's dangling
    mass, one number.  ``edges`` is read several times; pass it checkpointed
    when it is costly to compute.
    """
    spark = edges.sparkSession
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")).checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    sources = out_w.select(F.col("src").alias("id"), F.lit(True).alias("_has_out"))
    nodes = nodes.join(sources, "id", "left").select("id", F.coalesce("_has_out", F.lit(False)).alias("has_out"))
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id int, score double")
    small = n <= max_broadcast_rows

    def shipped(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    rank = nodes.select("id", "has_out", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    dangling = rank.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = trans.join(shipped(rank.select(F.col("id").alias("src"), "score")), "src").groupBy("dst").agg(
            F.sum(F.col("score") * F.col("p")).alias("c")
        )
        base = (1 - damping) / n + damping * dangling / n
        updated = F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
        new = rank.join(shipped(contrib), rank["id"] == contrib["dst"], "left").select(
            "id", "has_out", updated.alias("score"), F.abs(F.col("score") - updated).alias("_delta")
        ).checkpoint(eager=True)
        stats = new.agg(F.max("_delta"), F.sum(F.when(~F.col("has_out"), F.col("score")))).first()
        change, dangling = stats[0], stats[1] or 0.0
        rank = new.drop("_delta")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change:g} after {max_iter} steps")
    return rank.select("id", "score")


def zone_flow_rank(clean: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Zones with PageRank score and exact weighted out- and in-degree."""
    edges = flow_edges(clean).checkpoint(eager=True)
    scores = pagerank(edges, damping)
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("out_trips"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.sum("w").alias("in_trips"))
    joined = scores.join(out_deg, "id", "left").join(in_deg, "id", "left")
    return joined.select(
        F.col("id").alias("zone_id"),
        "score",
        F.coalesce("out_trips", F.lit(0)).cast("long").alias("out_trips"),
        F.coalesce("in_trips", F.lit(0)).cast("long").alias("in_trips"),
    )
