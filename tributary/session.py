"""Session settings and shared working folders.

Jobs that write intermediate or output files do so under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be visible to
every executor (HDFS, S3, a shared mount); a machine-local temporary folder
would lose data when an executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session time, adaptive execution with
#: skew splitting, Arrow for the few pandas-backed steps, and the RocksDB state
#: store, which keeps large streaming state (one entry per topic position) off
#: the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tributary", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  Only a local-mode session without
    one (a single machine, as in tests) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not root:
        root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tributary/{label}-{uuid.uuid4().hex[:12]}"


def job_paths(spark: SparkSession, label: str, given: dict[str, str | None]) -> dict[str, str]:
    """The given paths, and new ones where none is given.

    A checkpoint belongs to its target: it is kept inside a given target, so the next run
    of the job goes on where the last one stopped.
    """
    home = given.get("target") or given.get("output") or given.get("archive")
    root = None
    paths = {}
    for name, path in given.items():
        if path is None and name == "checkpoint" and home:
            path = f"{home.rstrip('/')}/_checkpoint"
        elif path is None:
            root = root or fresh_dir(spark, label)
            path = f"{root}/{name}"
        paths[name] = path
    return paths
