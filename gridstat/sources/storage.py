"""Where jobs keep what they write.

Jobs write into the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  Each run takes a fresh sub-folder, so a
rerun never overwrites or deletes anything it did not make itself.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured, a session that runs in this one process gets a
    temporary folder; on a cluster this raises, because a folder local to one
    machine would not reach the others.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[.*\])?", sc.master):
        path = tempfile.mkdtemp(prefix="gridstat-")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/gridstat/{name}-{uuid.uuid4().hex}"
