"""Session helpers: building a session for command-line use and locating shared folders."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app: str = "barwise", master: str | None = None, shuffle_partitions: int | None = None, work_dir: str | None = None
) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster, pass no ``master`` and let the submitter decide; shuffle partitions then
    come from the cluster's defaults, which AQE coalesces at runtime. ``work_dir`` is the shared
    folder for written tables where the deployment sets no ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if work_dir:
        builder = builder.config("spark.checkpoint.dir", work_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming progress and lineage cuts go here. It must be set by the deployment; the
    library never falls back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")
