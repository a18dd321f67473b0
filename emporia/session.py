"""Spark session settings and where jobs write their results.

Jobs never write into their input folder: each run takes a fresh folder under the cluster's shared
checkpoint directory (``spark.checkpoint.dir``), which also holds the checkpoints that cut long
lineages. The session is expected to name that directory; :func:`build_session` sets one only when
the caller passes it (as tests do).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are planned for: adaptive execution re-plans joins from runtime sizes,
# splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "emporia",
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return the session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint directory, registering ``fallback`` only if none is set.

    A local session, whose executors share the machine, gets a new temporary folder as its fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not fallback and spark.sparkContext.master.startswith("local"):
            fallback = tempfile.mkdtemp(prefix="emporia-")
        if not fallback:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job, under the shared checkpoint directory."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/emporia-runs/{label}-{uuid.uuid4().hex[:12]}"
