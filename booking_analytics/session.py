"""Spark session settings for the jobs.

Adaptive execution re-plans joins and coalesces partitions from runtime
sizes (aiming at 256 MB per reducer rather than at maximum parallelism), and
splits skewed shuffle partitions (a hot lab, customer or test). Stream state
lives in RocksDB, off the JVM heap, since the streams keep one entry per
booking. Set ``spark.sql.shuffle.partitions`` high enough for the largest
shuffle (for instance a few thousand on a large cluster); adaptive
execution merges the small ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    # Recording the Python call site of every DataFrame call only enriches error
    # messages, and costs a stack inspection per call while plans are built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "booking-analytics", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the job settings plus any ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    In local mode, when neither is set, a fresh folder is created and set as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        value = tempfile.mkdtemp(prefix="booking-analytics-")
        spark.sparkContext.setCheckpointDir(value)
        return value
    raise RuntimeError("spark.checkpoint.dir must name a shared folder")
