"""Alerts for trips that arrive well after newer trips.

Arrival order is the order trips reach the stream: micro-batch by
micro-batch, and inside a batch by file (modification time, then path) and
by row position in the file.  A clean trip is late when its pickup time lies
more than ``delay_minutes`` before the newest pickup time among clean trips
that arrived before it.

The running newest pickup is computed without ordering a whole batch in one
task: rows are cut into chunks of consecutive rows of a file; the newest
pickup before a chunk comes from a window over the per-chunk maxima (one row
per chunk), and the newest before a row inside its chunk from a window over
that chunk alone.  The newest pickup of all earlier batches is kept as one
small mark per batch, so a replayed batch reads exactly the marks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwx.config import DEFAULTS, JobSettings
from tripwx.operators import cleaning
from tripwx.operators.joins import broadcast_if_small
from tripwx.streaming.updates import path_exists

CHUNK_ROWS = 65_536


def with_arrival(stream: DataFrame) -> DataFrame:
    """Add the file and row position each trip arrived at."""
    return stream.select(
        "*",
        F.col("_metadata.file_path").alias("arrival_file"),
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.row_index").alias("arrival_row"),
    )


def late_in_batch(batch: DataFrame, newest_before: object, delay_minutes: float,
                  settings: JobSettings = DEFAULTS) -> DataFrame:
    """Late clean trips of one batch, given the newest pickup of earlier batches."""
    kept = cleaning.with_outcome(batch, settings).where(F.col("outcome") == cleaning.KEPT)
    kept = cleaning.with_duration(kept.drop("trip_duration_min"), settings)
    files = kept.select("_file_time", "arrival_file").distinct().withColumn(
        "_file_rank", F.dense_rank().over(Window.orderBy("_file_time", "arrival_file"))
    )
    files = broadcast_if_small(files, settings.max_broadcast_rows)
    rows = kept.join(files, ["_file_time", "arrival_file"]).withColumn(
        "_chunk", F.floor(F.col("arrival_row") / CHUNK_ROWS)
    )
    chunk_max = rows.groupBy("_file_rank", "_chunk").agg(F.max("pickup_datetime").alias("_cmax"))
    before_chunk = Window.orderBy("_file_rank", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prev = chunk_max.withColumn("_prev_chunks", F.max("_cmax").over(before_chunk)).drop("_cmax")
    in_chunk = Window.partitionBy("_file_rank", "_chunk").orderBy("arrival_row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = rows.join(chunk_prev, ["_file_rank", "_chunk"]).withColumn(
        "_prev_rows", F.max("pickup_datetime").over(in_chunk)
    )
    earlier = F.lit(newest_before).cast("timestamp_ntz") if newest_before is not None else F.lit(None).cast("timestamp_ntz")
    newest = F.greatest(earlier, F.col("_prev_chunks"), F.col("_prev_rows"))
    lag = F.timestamp_diff("SECOND", F.col("pickup_datetime"), newest) / F.lit(60.0)
    flagged = ranked.withColumn("newest_pickup_before", newest).withColumn("lag_minutes", lag)
    return flagged.where(F.col("lag_minutes") > F.lit(float(delay_minutes))).select(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "pickup_datetime", "arrival_file", "arrival_row", "newest_pickup_before", "lag_minutes",
    )


def start_late_alerts(spark: SparkSession, stream: DataFrame, alerts_path: str, marks_path: str,
                      checkpoint: str, delay_minutes: float = 60.0, available_now: bool = True,
                      settings: JobSettings = DEFAULTS) -> StreamingQuery:
    """Write late-trip alerts per micro-batch to ``alerts_path``, exactly once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest_before = None
        if path_exists(spark, marks_path):
            marks = spark.read.parquet(marks_path).where(F.col("batch_id") < batch_id)
            newest_before = marks.agg(F.max("newest")).first()[0]
        late_in_batch(batch, newest_before, delay_minutes, settings).write.mode("overwrite").parquet(
            f"{alerts_path}/batch_id={batch_id}"
        )
        kept = cleaning.clean_trips(batch.drop("arrival_file", "_file_time", "arrival_row"), settings)
        mark = kept.agg(F.max("pickup_datetime").alias("newest"))
        if newest_before is not None:
            mark = mark.select(F.greatest("newest", F.lit(newest_before).cast("timestamp_ntz")).alias("newest"))
        mark.write.mode("overwrite").parquet(f"{marks_path}/batch_id={batch_id}")

    writer = with_arrival(stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
