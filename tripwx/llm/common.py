"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwx.sources.storage import checkpoint_root, fresh_path


#: Characters of text that a task works on at once.
BLOCK = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts lineage like a checkpoint, survives lost executors and keeps the
    columnar format, so later readers load only the columns they use.
    """
    spark = df.sparkSession
    path = fresh_path(checkpoint_root(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about BLOCK bytes each; a longer text stands alone."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK:
            yield first, k + 1
            first, size = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every (start, length) piece, in one array."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def with_rank(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df`` with its gapless position (from 0) in the order of ``keys``.

    The keys must be unique together.  Rows are sorted in range partitions, so
    no task holds more than its share; only one count per partition reaches the
    driver.  The sorted rows are saved, because both passes must see the same
    partitions.
    """
    place = "_place"
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = saved(ordered.withColumn(place, F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(place, 33)
    counts = {r[0]: r[1] for r in ordered.groupBy(part).count().collect()}
    offsets, total = [], 0
    for k in range(max(counts, default=0) + 1):
        offsets.append(total)
        total += counts.get(k, 0)
    offset = F.lit(offsets).cast("array<bigint>")[part.cast("int")]
    return ordered.withColumn(name, offset + F.col(place).bitwiseAND((1 << 33) - 1)).drop(place)
