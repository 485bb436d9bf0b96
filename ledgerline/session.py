"""Session settings and the shared work folder.

Jobs that write (loads, serving tables, quarantine, stream checkpoints) put
their files under the folder that the cluster names in ``spark.checkpoint.dir``.
That folder is on storage every executor can reach, so a job whose executor
is lost can recompute or re-read what it needs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on. Dates and CSV timestamps are in UTC.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session configured for the library.

    On a cluster, pass the cluster's master and size ``shuffle_partitions`` to
    the data (about 128 MB of shuffle data per partition); AQE coalesces
    partitions that turn out small.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RUNTIME_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Pin the runtime SQL settings the jobs depend on (UTC above all)."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    The folder comes from the session's ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh folder of its own, since a
    local session runs on one machine anyway.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The path of a folder of its own under the shared root for one run of ``job``; the first write creates it."""
    return f"{shared_root(spark)}/ledgerline-runs/{job}-{uuid.uuid4().hex[:12]}"
