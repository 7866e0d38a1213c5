"""Shared folders for staging, sinks and stream checkpoints.

Jobs that stage intermediate results or run streams need a folder every
executor can reach.  It is taken from the session's ``spark.checkpoint.dir``;
a cluster must set that to shared storage.  Only a local-mode session without
the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs of this package create their folders."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="adwarehouse-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for staging and checkpoints")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path, unique to this call, for ``purpose`` under the shared folder.

    Nothing is created until a job writes there.
    """
    return f"{work_root(spark)}/adwarehouse/{purpose}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this package created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def make_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (empty when it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def broadcast_limit(spark: SparkSession, limit: int | None = None) -> int:
    """Largest estimated in-memory size, in bytes, of a side we broadcast.

    Defaults to the session's ``spark.sql.autoBroadcastJoinThreshold`` so the
    cluster's own setting decides; a negative value disables broadcasting.
    """
    if limit is not None:
        return limit
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)
