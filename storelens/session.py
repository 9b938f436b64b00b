"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "storelens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for this library's jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    runtime sizes; the session time zone is pinned to UTC because the feeds
    carry UTC load times.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream state.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    folder given to ``setCheckpointDir``), which every executor can reach.
    A single-machine (``local``) session without one gets a fresh scratch
    folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if not folder and context.master.startswith("local"):
        import tempfile
        context.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-"))
        folder = context.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write tables.")
    return folder.rstrip("/")
