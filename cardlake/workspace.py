"""Shared storage for intermediate and published tables.

Jobs that materialise data (curated datasets, lineage cuts, streaming
checkpoints) write under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``.  Every run takes a fresh folder, so
nothing written by another run is ever touched.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A local-mode session without one gets a fresh scratch folder, since its
    executors share the machine.  On a cluster a missing setting is an error:
    a machine-local folder would not be visible to other executors.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        conf_root = context.getConf().get("spark.checkpoint.dir", None)
        if conf_root:
            context.setCheckpointDir(conf_root)
        elif context.master.startswith("local"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="cardlake-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/cardlake/{name}-{uuid.uuid4().hex}"
