"""Session helpers: a local session for trying the library, and the checkpoint folder.

On a cluster the session comes from the platform; the library never changes
its settings except to name a checkpoint folder when none is configured in a
local session.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "idresolve", cores: str = "*", extra: dict[str, str] | None = None) -> SparkSession:
    """A ``local[cores]`` session with adaptive execution and the UI off."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in {**LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint`` writes to, set up if needed.

    Uses the session's ``spark.checkpoint.dir`` (a shared folder on a cluster).
    Only a local session without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="idresolve-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder
