"""Even shards that keep linked documents together, by balanced label propagation.

Linked documents share a hub, such as the checksum of equal texts.  Hubs that
outgrow a shard come first and fill whole neighbouring shards.  In every round
the documents of each other hub ask to move together: first to the shard that
holds most of them, later to one drawn by the room left; a shard admits as many
as its quota leaves room for.  Then all documents are lined up by shard,
unlinked ones at both ends, and cut into shards of equal length.  So the cuts
fall among unlinked documents where there are enough of them, and elsewhere a
cut parts one hub at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwx.llm.common import saved, with_rank

ROUNDS = 3
#: Share by which a shard may outgrow its quota while documents still move.
SLACK = 0.05
#: Steps to a shard in which documents are first dealt out, so that a shard with less room gets fewer.
STEPS = 100


def propagate(cells: DataFrame, quotas: list[float], rounds: int = ROUNDS) -> DataFrame:
    """One shard label for every hub of ``cells`` (hub, label, n): n documents of a hub that start in one shard.

    The documents of a cell move together, so a hub of any size counts as one
    row per shard at most.  Returns (hub, label), with about ``quotas[label]``
    documents to a shard at most; hubs that are still refused after the last
    round join their largest part all the same.
    """
    now = cells
    for turn in range(rounds):
        most = F.max_by("label", F.struct("n", -F.col("label"))).alias("wish")
        parted = now.groupBy("hub").agg(most, F.count("*").alias("parts")).filter(F.col("parts") > 1)
        draw = lambda use: F.pmod(F.xxhash64("hub", F.lit(f"{use} {turn}")), F.lit(1 << 20)) / F.lit(1 << 20)
        sizes = {r[0]: r[1] for r in now.groupBy("label").agg(F.sum("n")).collect()}
        spare = [max(0.0, float(most - sizes.get(k, 0))) for k, most in enumerate(quotas)]
        if turn and sum(spare):
            ends = F.lit([sum(spare[: k + 1]) / sum(spare) for k in range(len(spare) - 1)] + [1.0])
            parted = parted.withColumn("wish", F.size(F.filter(ends, lambda end: end <= draw("wish"))))
        asking = now.join(parted.select("hub", "wish"), "hub").filter(F.col("label") != F.col("wish"))
        into = {r[0]: r[1] for r in asking.groupBy("wish").agg(F.sum("n")).collect()}
        if not into:
            break
        out = {r[0]: r[1] for r in asking.groupBy("label").agg(F.sum("n")).collect()}
        room = [max(0.0, most - sizes.get(k, 0) + out.get(k, 0)) / into.get(k, 1) for k, most in enumerate(quotas)]
        admitted = parted.filter(draw("admission") < F.lit(room)[F.col("wish")]).select("hub", "wish")
        moved = now.join(admitted, "hub", "left").groupBy("hub", F.coalesce("wish", "label").alias("label"))
        now = saved(moved.agg(F.sum("n").alias("n")), "labels")
    return now.groupBy("hub").agg(F.max_by("label", F.struct("n", -F.col("label"))).alias("label"))


def balanced_shards(documents: DataFrame, shards: int, key: str = "doc_id", hub: str = "hub") -> DataFrame:
    """``documents`` with shard (0 to shards - 1) and slot (its gapless position there).

    Shard sizes differ by one row at most.  ``key`` must be unique; documents
    of one ``hub`` are linked, and those with a null hub stand alone.
    """
    started = documents.withColumn("_start", F.pmod(F.xxhash64(key), F.lit(shards * STEPS)).cast("int"))
    cells = saved(started.groupBy(F.col(hub).alias("hub"), F.col("_start").alias("start")).agg(F.count("*").alias("n")), "cells")
    total = max(1, cells.agg(F.sum("n")).first()[0] or 0)
    quota = total / shards
    members = cells.filter(F.col("hub").isNotNull()).groupBy("hub").agg(F.sum("n").alias("members")).filter(F.col("members") > 1)
    # Fewer hubs than shards can be larger than a shard.
    large = {r["hub"]: r["members"] for r in members.filter(F.col("members") > quota).collect()}
    taken = sum(large.values())
    quotas = [min(quota, max(0.0, (k + 1) * quota - taken)) * (1 + SLACK) for k in range(shards)]
    label = lambda start: F.least(F.lit(shards - 1), F.floor((taken + (F.col(start) + 0.5) * ((total - taken) / (shards * STEPS))) / quota).cast("int"))
    linked = cells.join(members.filter(F.col("members") <= quota).select("hub"), "hub", "left_semi")
    labels = propagate(saved(linked.groupBy("hub", label("start").alias("label")).agg(F.sum("n").alias("n")), "labels"), quotas)
    # Joined by start too, so that the documents of one hub, or of none, are spread over many tasks.
    labels = linked.join(labels, "hub").select(F.col("hub").alias("_hub"), F.col("start").alias("_from"), F.col("label").alias("_label"))
    marked = started.join(labels, (F.col(hub) == F.col("_hub")) & (F.col("_start") == F.col("_from")), "left")
    ahead = F.coalesce(F.col(hub).isin(list(large)), F.lit(False))
    end = F.when(ahead | F.col("_label").isNotNull(), 1).otherwise(2 * F.pmod(F.xxhash64(key, F.lit("end")), F.lit(2)))
    marked = marked.withColumn("_end", end).withColumn("_label", F.when(ahead, -1).otherwise(F.coalesce("_label", label("_start"))))
    ranked = with_rank(marked.drop("_hub", "_from", "_start"), ["_label", "_end", hub, key], "_rank")
    shard = F.expr(f"_rank * {shards} div {total}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).withColumn("slot", F.col("_rank") - first).withColumn("shard", F.col("shard").cast("int")).drop("_label", "_end", "_rank")
