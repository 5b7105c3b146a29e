"""Spark session settings for the retail build.

The defaults favour large inputs: adaptive query execution re-plans joins at
run time (a side that turns out small after its shuffle is broadcast, skewed
partitions are split), shuffle partitions are coalesced, and every timestamp is
read and written in UTC so dates never depend on the machine's zone.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tillbook",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the build's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Stream checkpoints, lineage cuts and written intermediate tables all go
    below it, so they survive the loss of an executor. It must be set by the
    deployment (``spark.checkpoint.dir``); there is no local fallback.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


WAREHOUSE_CONF = "spark.tillbook.warehouse.dir"


def warehouse_root(spark: SparkSession, base: str) -> str:
    """Where the lasting tables built from the sources under ``base`` live, so that
    later sessions find them: ``spark.tillbook.warehouse.dir``, or a folder named after
    ``base`` in the warehouse of the cluster (so two source folders never share tables)."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    name = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillbook/{name}"
