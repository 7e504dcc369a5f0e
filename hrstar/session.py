"""Session-level helpers: where jobs keep their scratch data and outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    It is the configured folder itself, not the random subfolder that each
    application checkpoints to, so tables and progress kept in it are found
    again after a restart.  A local session without the setting gets a fresh
    folder of its own; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables under the shared root."""
    return "/".join([shared_root(spark), "hrstar", *parts])


def output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for the tables that a job makes from one input folder.

    Jobs over different input folders never write to the same place, and a
    later session finds the same folder again.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, key, *parts)


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique scratch folder name for this run.

    All scratch folders of an application lie in one folder of its own, which
    its file system deletes when the application ends.
    """
    own = job_dir(spark, "_scratch", spark.sparkContext.applicationId)
    folder, fs = hadoop_path(spark, own)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return f"{own}/{label}-{uuid.uuid4().hex}"
