"""Session settings and the shared output folder.

Jobs that must write a table (the canonical page store, the crawl frontier,
quarantine tables, model outputs) write it under the folder the cluster names
in ``spark.checkpoint.dir``.  Every run takes a fresh sub-folder, so a job never
removes or overwrites anything it did not make itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "courtline", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if session.sparkContext.master.startswith("local"):
        checkpoint_root(session)  # jobs may checkpoint before they write a table
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from the session.  Only a local-mode session without one gets a
    fresh folder of its own; a cluster session without one is an error, since a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="courtline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for the tables one run of ``job`` writes."""
    root = checkpoint_root(spark)
    return os.path.join(root, "courtline", f"{job}-{uuid.uuid4().hex[:12]}")


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The folder of a table that outlives this run: later runs add to it.

    It is in the folder that ``spark.checkpoint.dir`` names; without that setting, it lasts as long as the session's own folder.
    """
    return os.path.join(spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark), "courtline", name)


#: Tables that this process wrote for later jobs: (application, name, source, its version) to their folder.
_SHARED: dict[tuple[str, str, str, str], str] = {}


def file_version(spark: SparkSession, path: str) -> str:
    """A text that changes when files are added to, removed from or replaced in ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(p)
    return f"{fs.getFileStatus(p).getModificationTime()}-{content.getFileCount()}-{content.getLength()}"


def shared_table(spark: SparkSession, name: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` derives from the files at ``source``, written once for all jobs of the application.

    It is built anew when the source has changed or the written table is gone.
    """
    key = spark.sparkContext.applicationId, name, source, file_version(spark, source)
    if key not in _SHARED or "_SUCCESS" not in list_children(spark, _SHARED[key]):
        path = run_folder(spark, name)
        build().write.parquet(path)
        _SHARED[key] = path
    return spark.read.parquet(_SHARED[key])


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in a folder on any Hadoop file system; [] if absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def snapshot_path(root: str, batch_id: int) -> str:
    """A new folder for the snapshot of a micro-batch.

    A batch that runs again after a crash gets another folder, so it neither
    fails on what the first run left nor has to remove it.
    """
    return os.path.join(root, f"batch={batch_id:09d}-{uuid.uuid4().hex[:12]}")
