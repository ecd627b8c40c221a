"""Watching whether the trips of rides booked by phone arrive.

Trips come in any order and weeks late, so a join of the two streams would have
to keep both in memory for good.  Instead each stream is reduced to what the
check needs and kept as a table, exactly once: where and when trips began, and
the rides to look for.  The open rides are then one join away at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwx.config import DEFAULTS
from tripwx.functions.timefns import epoch_seconds, wall_seconds
from tripwx.operators.cleaning import pickup_time
from tripwx.operators.linkage import close_pairs
from tripwx.schemas import DISPATCH_SCHEMA, TRIP_SCHEMA

SAME = ["VendorID", "PULocationID", "DOLocationID"]
RIDE = ["log_id", "VendorID", "pickup_utc", "PULocationID", "DOLocationID"]


def _append(stream: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Adds every micro-batch under its number; a repeated batch replaces itself."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_watch(spark: SparkSession, trips_path: str, rides_path: str, folder: str, checkpoint: str,
                available_now: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start reading both streams into ``folder``."""
    from tripwx.streaming.jobs import FILES_PER_BATCH, stream_path, trip_stream

    files = max_files_per_trigger or FILES_PER_BATCH
    trips = trip_stream(spark, trips_path, files, TRIP_SCHEMA)
    started = trips.select(*SAME, epoch_seconds(pickup_time(trips), DEFAULTS.local_tz).alias("started")).dropna()
    rides = spark.readStream.schema(DISPATCH_SCHEMA).option("maxFilesPerTrigger", files).parquet(stream_path(rides_path))
    return [
        _append(started, f"{folder}/trips", f"{checkpoint}/trips", available_now),
        _append(rides.select(*RIDE).dropna(subset=[*SAME, "pickup_utc"]), f"{folder}/rides", f"{checkpoint}/rides", available_now),
    ]


def missing_rides(spark: SparkSession, folder: str, seconds: int = 120) -> DataFrame:
    """Rides without a trip of the same vendor and zones that began at most ``seconds`` before or after them."""
    from tripwx.streaming.updates import path_exists

    schema = {"trips": "VendorID int, PULocationID int, DOLocationID int, started bigint", "rides": "log_id bigint, VendorID int, pickup_utc timestamp_ntz, PULocationID int, DOLocationID int"}
    trips, rides = (
        spark.read.schema(kind).parquet(f"{folder}/{name}").select(*(c.split()[0] for c in kind.split(", ")))
        if path_exists(spark, f"{folder}/{name}") else spark.createDataFrame([], kind)
        for name, kind in schema.items()
    )
    timed = rides.select("log_id", *SAME, wall_seconds(F.col("pickup_utc")).alias("booked"))
    arrived = close_pairs(trips.distinct(), timed, SAME, {"started": "booked"}, seconds).select("log_id").distinct()
    return rides.join(arrived, "log_id", "left_anti").select(*RIDE)
