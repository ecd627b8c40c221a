"""Where jobs keep their outputs and checkpoints.

On a cluster these locations must be shared storage.  Checkpoints go to the
folder the cluster names in ``spark.checkpoint.dir``; published datasets and
tables go under ``spark.tripwx.output.dir`` when it is set, else under the
session's warehouse folder.  Nothing here ever falls back to a machine-local temp folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.tripwx.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for staged datasets, exports and published tables."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tripwx"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, as in a local test session, a folder under the output root
    is registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = output_root(spark) + "/_checkpoints"
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(parent: str, prefix: str) -> str:
    """A new, never-used folder name under ``parent``."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
