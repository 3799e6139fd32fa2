"""Session settings and the shared folders jobs write to.

On a cluster the session comes from the platform and already names a shared
checkpoint folder (``spark.checkpoint.dir``); jobs read it from there. Only
when nothing is set, as in a local run, do they fall back to a folder under
the session's warehouse, which is where managed tables live anyway.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession

# Runtime settings the jobs rely on: adaptive execution coalesces small
# shuffle partitions and splits skewed join partitions at run time.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def local_session(app: str = "chartwright", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for development and tests: UTC clock, no web UI."""
    builder = (SparkSession.builder
               .master(f"local[{cores}]")
               .appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Turn on the adaptive features the jobs count on, leaving other settings alone."""
    for key, value in RUNTIME_CONF.items():
        if key == "spark.sql.sources.partitionOverwriteMode":
            continue
        spark.conf.set(key, value)


def warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The stable shared checkpoint folder: the session's setting; in local mode, else one under the warehouse.

    Streaming queries keep their progress in fixed sub-folders of it, so a
    restarted query finds its offsets again. When the context has no
    checkpoint directory yet, this folder is registered for
    ``DataFrame.checkpoint`` too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = root or os.path.join(warehouse_dir(spark), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root
