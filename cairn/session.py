"""Session construction and cluster settings shared by every job."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of landed instants, and adaptive
# execution so that join strategies, partition counts and skewed partitions
# are decided from runtime statistics instead of guesses.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    # Checkpoint files of frames no longer referenced are removed by Spark itself.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def scale_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle settings sized for a run over ``input_bytes`` of landed data.

    The initial shuffle partition count gives each reducer about
    ``partition_bytes`` of input (and at least three tasks per core);
    adaptive execution then coalesces small partitions and splits skewed
    ones, so the count only needs to be large enough, not exact.
    """
    parts = max(total_cores * 3, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 4),
    }


def build_session(master: str | None = None, app_name: str = "cairn",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and cut lineage.

    It is read from ``spark.checkpoint.dir``; the SparkContext is pointed at it
    so that ``DataFrame.checkpoint()`` writes there.  Jobs that cut lineage or
    keep streaming state fail early when it is not configured, rather than
    falling back to a folder that only one machine can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if not path and current.isDefined():
        path = current.get()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not current.isDefined():
        sc.setCheckpointDir(path)
    return path.rstrip("/")
