"""The shared work folder and materialised intermediate tables.

Jobs that write tables (wide pairs, models, submissions, quarantine tables,
stream sinks and their checkpoints) place them under the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage; a local session without the setting gets a fresh folder of its own.
Each run writes into a new sub-folder, so nothing is ever overwritten or
deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark's setting that deletes a query's shuffle files when the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without either gets a new folder of its own, which is
    then also registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if context is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    root = context.getCheckpointDir()
    if root:
        return root
    master = context.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "written tables and checkpoints survive the loss of an executor"
        )
    root = tempfile.mkdtemp(prefix="bibmatch-")
    context.setCheckpointDir(root)
    return context.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of a job (not created yet)."""
    return os.path.join(checkpoint_root(spark), "bibmatch", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and read it back.

    Cuts the lineage, so later actions (model fitting, several scorings) read
    the stored rows instead of recomputing joins and Python stages, and a lost
    executor costs a re-read rather than a recomputation.  What Spark shuffled
    for the table is freed once it is written, so that a long job holds the disk
    of one step at a time.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        if before is None:
            conf.unset(FREE_SHUFFLES)
        else:
            conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)
