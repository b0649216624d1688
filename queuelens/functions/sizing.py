"""Lineage cuts and scratch folders.

Lineage of iterative jobs is cut with ``checkpoint()``
into the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    When neither is set and the session runs in local mode (one machine), a
    new folder under the system temp folder becomes the context's
    checkpoint folder. On a cluster an unset folder is an error: executors need a
    shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return str(root)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="queuelens-"))
    return str(spark.sparkContext.getCheckpointDir())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the context checkpoint into ``spark.checkpoint.dir`` and return that folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for job output."""
    return f"{checkpoint_root(spark).rstrip('/')}/queuelens/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and restart lineage there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
