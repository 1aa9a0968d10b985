"""Session helpers: a tuned session builder and the shared work folder.

Jobs never depend on session settings for their results: casts are explicit about
failure, timestamps are zone-free and divisions are guarded.  The settings below
only affect speed and robustness.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the mart jobs at any scale: adaptive execution re-plans joins
# and coalesces small shuffle partitions at run time, and splits skewed join
# partitions (one seller holds about a tenth of all items).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "martlane",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session may do without: it gets one under the SQL warehouse
    folder.  On a cluster that folder could lie on the driver's machine alone, so
    the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/martlane/{label}/{uuid.uuid4().hex}"


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent actions (callables without arguments) at the same time; return their results by key.

    Spark schedules jobs submitted from several threads side by side, so small
    independent writes overlap instead of queueing behind each other.  An
    exception in any task is raised after all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1 or max_workers <= 1:
        return {k: fn() for k, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        return {k: f.result() for k, f in futures.items()}
