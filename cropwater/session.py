"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, AQE for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast by
# measured size) and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than to the
    # core count, so large jobs run with partitions of a predictable size.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cropwater",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store tables, logs or stream checkpoints put them below this
    folder so that every executor (and a restarted driver) sees them.  When
    a local session names no checkpoint folder, the SQL warehouse folder is
    used instead; on a cluster that could be one machine's own disk, so it is an
    error there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        base = spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a mounted network path)")
    return base.rstrip("/")


def work_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder for one job's outputs below :func:`shared_dir`.

    With ``unique`` each call gets a fresh folder, so repeated runs never
    clobber each other; pass ``unique=False`` for state that must survive a
    restart (stores, logs, checkpoints).
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{shared_dir(spark)}/cropwater/{name}{suffix}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``checkpoint()`` write to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/cropwater/rdd-checkpoints")
