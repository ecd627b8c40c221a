"""Exactly-once upkeep of streaming aggregates as current tables.

After every micro-batch the whole aggregate, taken from Spark's state store,
becomes a new dataset in its own ``batch_id=N`` folder, and the catalog table
moves to it.  So the table is current after each batch, and reading it never
depends on how many batches there were.  A restart that replays a batch
replaces the same folder.  Writes per batch grow with the table, which is why
this suits aggregates whose keys are bounded by zones and calendar.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripwx.sources.sinks import point_table

BATCH = "batch_id"


def start_table(aggregate: DataFrame, table: str, folder: str, checkpoint: str, available_now: bool = True,
                derive: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start a streaming aggregate that keeps ``table`` current, with its data in ``folder``.

    ``derive`` turns the whole aggregate into the rows of the table; without it they are the same.

    The session that starts it always sees the newest data; sessions that have
    read the table before must refresh it.
    """
    spark = aggregate.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{folder}/{BATCH}={batch_id}"
        (derive(batch) if derive else batch).write.mode("overwrite").parquet(path)
        point_table(spark, table, path)

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(publish).start()


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches written to ``folder``."""
    if not path_exists(spark, folder):
        return []
    fs, hpath = _file_system(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(name.partition("=")[2]) for name in names if name.startswith(f"{BATCH}="))


def current_table(spark: SparkSession, table: str, folder: str, schema) -> DataFrame:
    """The aggregate after the last batch, also where a new session's catalog lacks ``table``.

    ``schema`` is the aggregate's schema; without any batch the result is empty.
    """
    done = batches(spark, folder)
    if not done:
        return spark.createDataFrame([], schema)
    path = f"{folder}/{BATCH}={done[-1]}"
    point_table(spark, table, path)
    return spark.read.parquet(path)
