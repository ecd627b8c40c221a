"""Comparing two deliveries of the same data.

Rows have no id and come in any order, so deliveries are compared as bags of
rows.  Checksums keep the work close to what differs: rows are dealt to leaves
by their hash, and each leaf has a row count and two sums of hashes.  Leaves
with equal checksums are cut off, and only rows of the others are shuffled and
compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwx.operators.joins import broadcast_if_small

#: Leaves that rows are dealt to, about; the more there are, the fewer rows share one with a changed row.
LEAVES = 1 << 18


def _hashed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with their leaf and two independent hashes, which agree for equal values (0.0 and -0.0, NaN and NaN).

    A hash skips NULLs, so which columns are NULL is hashed as well.
    """
    nulls = F.concat_ws("", *(F.col(c).isNull().cast("int") for c in columns))
    hashes = df.select(*columns, F.xxhash64(*columns, nulls).alias("_h1"), F.xxhash64(F.lit(1), nulls, *columns).alias("_h2"))
    return hashes.withColumn("_leaf", F.pmod("_h1", F.lit(LEAVES)).cast("int"))


def _checksums(rows: DataFrame, key: Column, sign: int) -> DataFrame:
    wide = lambda c: F.sum(F.col(c).cast("decimal(20,0)")) * sign
    return rows.groupBy(key.alias("_leaf")).agg((F.count("*") * sign).alias("n"), wide("_h1").alias("s1"), wide("_h2").alias("s2"))


def differing_leaves(old: DataFrame, new: DataFrame) -> DataFrame:
    """Leaves whose checksums differ."""
    both = _checksums(old, F.col("_leaf"), -1).unionByName(_checksums(new, F.col("_leaf"), 1))
    differs = " OR ".join(f"sum({c}) != 0" for c in ("n", "s1", "s2"))
    return both.groupBy("_leaf").agg(F.expr(differs).alias("_differs")).where("_differs").select("_leaf")


def delivery_changes(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows that don't occur equally often in both, with ``change`` ('added' or 'removed') and the difference ``n_rows``."""
    old, new = _hashed(old, columns), _hashed(new, columns)
    leaves = broadcast_if_small(differing_leaves(old, new), LEAVES)
    left = lambda rows, sign: rows.join(leaves, "_leaf", "left_semi").select(*columns, F.lit(sign).alias("_n"))
    counted = left(old, -1).unionByName(left(new, 1)).groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return counted.select(*columns, change.alias("change"), F.abs("_n").alias("n_rows"))
