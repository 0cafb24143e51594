"""Spark session settings and the shared work folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. UTC makes instants and dates print the same on
# every executor; AQE re-plans joins and partition counts at run time and splits
# skewed join partitions and skewed rebalanced writes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tradebook", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; ``conf`` overrides it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only when
    it is unset (a local session, as in tests) is a fresh local folder used.
    The checkpoint directory of the context is set once, on first use.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not (configured or spark.sparkContext.getCheckpointDir() or spark.sparkContext.master.startswith("local")):
        raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tradebook-"))
    return (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def utc_today() -> dt.date:
    """Today's date in UTC, the default report date of a run."""
    return dt.datetime.now(dt.timezone.utc).date()
