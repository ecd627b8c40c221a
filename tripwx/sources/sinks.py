"""Writers of curated outputs: datasets, catalog tables and compacted exports.

Paths are folders on shared storage.  Replacing an output uses Spark's
overwrite mode, whose commit protocol only makes a task's files visible at
job commit, so a reader sees the previous output, none, or the new one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripwx.sources.storage import fresh_path

log = logging.getLogger(__name__)


def publish_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write ``df`` once as a new dataset in ``folder`` and make it table ``name``.

    The table moves to the new dataset when that is complete, so a run that
    stops earlier leaves the old table readable.  Earlier datasets stay in
    ``folder`` for readers still at work, until the storage's retention rule
    removes them.
    """
    path = fresh_path(folder, "version")
    df.write.parquet(path)
    return point_table(df.sparkSession, name, path)


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make table ``name`` show the dataset at ``path``."""
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, "parquet")
    return spark.table(name)


def show_partitions(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make table ``name`` show the partitioned dataset at ``path``, with the partitions that it has now.

    The table's description holds the path, so a table of another folder is
    made anew and a known one only gains and loses partitions.
    """
    known = spark.catalog.tableExists(name) and spark.catalog.getTable(name).description == path
    if not known or spark.table(name).schema != spark.read.parquet(path).schema:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, "parquet", description=path)
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def show_sample(df: DataFrame, n: int = 5) -> list:
    """Log and return ``n`` sample rows; the scan stops once it has them."""
    rows = df.take(n)
    for row in rows:
        log.info("sample row: %s", row)
    return rows


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A published table or registered view by name."""
    return spark.table(name)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the Parquet data files directly under ``path`` on any file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(".parquet"):
            names.append(name)
    return names


def export_files(df: DataFrame, path: str, n_files: int = 1) -> int:
    """Rewrite ``df`` as exactly ``n_files`` Parquet files at ``path``.

    Round-robin repartitioning keeps the upstream work fully parallel and
    gives every file an equal share of rows; only the final write runs as
    ``n_files`` tasks.  Returns the number of rows written.  They are counted
    after the shuffle, where a rerun of an upstream task cannot count twice.
    """
    seen = Observation("export")
    observed = df.repartition(n_files).observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])
