"""Where jobs keep the data they write, and small helpers around the session.

Jobs write under a *root* folder that the caller passes in. When a caller has no
root of its own, :func:`scratch_root` makes a fresh folder below the cluster's shared
``spark.checkpoint.dir``. Only a local session without that setting gets a folder of
its own (as in tests); on a cluster the setting is required, because a machine-local
folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set up if needed.

    Reads ``spark.checkpoint.dir``. A local session without it gets a new folder,
    registered as the checkpoint folder; any other session must configure it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="carstar-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one job run, below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/carstar/{name}-{uuid.uuid4().hex}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system Hadoop can reach."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
