"""Run one job from the command line.

    spark-submit --py-files tripwx.zip tripwx/__main__.py JOB DATA_DIR [--output PATH] [--show N]
    python -m tripwx demand_by_borough /data/taxi/2024 --show 20

DATA_DIR holds trip_records, taxi_zones and weather_feed.  With --output the
result is written there as Parquet (replacing what is there); otherwise the
first rows are shown.  The session is taken from the environment
(``getOrCreate``), so master, memory and checkpoint folder come from the
cluster configuration.  Sample rows and other reports of a job are logged.

    python -m tripwx partitioned_refresh /data/taxi/2024 --dates 2024-03-01,2024-03-02
    python -m tripwx export_compacted /data/taxi/2024 --n-files 4
    python -m tripwx streaming_location_summary /data/taxi/2024 --run nightly
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys

JOB_MODULES = (
    "tripwx.plans.core",
    "tripwx.plans.reports",
    "tripwx.plans.checks",
    "tripwx.plans.publishing",
    "tripwx.plans.analytics",
    "tripwx.streaming.jobs",
)


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module_name:
            return job
    return None


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tripwx", description="Run one trip-and-weather job.")
    parser.add_argument("job", help="job name, such as enrich_trips or demand_by_borough")
    parser.add_argument("data_dir", help="folder holding trip_records, taxi_zones and weather_feed")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing (default 20)")
    parser.add_argument("--dates", help="comma-separated pickup dates, for jobs that rebuild single dates")
    parser.add_argument("--n-files", type=int, help="number of files, for jobs that export")
    parser.add_argument("--run", help="name of a streaming run, which goes on where its last call stopped")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripwx").setLevel(logging.INFO)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    options = {"dates": args.dates.split(",") if args.dates else None, "n_files": args.n_files, "run": args.run}
    options = {name: value for name, value in options.items() if value is not None}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tripwx-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
