"""Where jobs write their tables: fresh folders under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared folder that every
executor can reach; jobs read it from the session and never fall back to a
machine-local folder there. Only a local-mode session with no checkpoint
folder gets a fresh temporary one. Each job run writes into a new, uniquely
named folder, so no run ever overwrites or deletes another run's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleet-triage-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint folder for one run of job ``name``."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/fleet_triage/{name}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet location of table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
