"""Session helpers: column quoting and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Column reference that tolerates dots and dashes in names (``LOS.x``)."""
    return F.col("`" + name.replace("`", "``") + "`")


def shared_dir(spark: SparkSession) -> str:
    """Folder for job outputs and lineage cuts, shared by all executors.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When it is unset and the session runs in local mode, a fresh folder is
    made and set as the context's checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        path = tempfile.mkdtemp(prefix="staylens-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
