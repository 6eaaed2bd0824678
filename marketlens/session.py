"""Session settings and the shared working folder.

Jobs that land datasets (typed copies, quarantines, the wide tables) write
under the shared folder the cluster names in ``spark.checkpoint.dir``; that
folder must be visible to every executor.  Only a local session without one
gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "marketlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and times in UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a new temporary folder only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        # Named as a session setting only: make DataFrame.checkpoint() use it too.
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="marketlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A dataset location under the shared folder."""
    return os.path.join(shared_folder(spark), "marketlens", *parts)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared folder, lineage cut.

    For small results that several later steps read (per-order totals, per
    customer spend): they are computed once instead of once per reader, and
    a lost executor re-reads the saved copy instead of recomputing the joins
    behind it.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
