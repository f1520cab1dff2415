"""Where jobs keep intermediate and output data when the caller names no place.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``. Only
a local session with no such setting gets a fresh private folder, which is
then also set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises on a non-local session without one: a machine-local folder would
    not be visible to the executors.
    """
    root = spark.conf.get(_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="matrika-")
        spark.conf.set(_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
