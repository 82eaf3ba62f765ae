"""Small file-system queries on the driver (existence, listing), through Hadoop's FileSystem.

Only metadata passes through here; data is always read and written by Spark tasks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def complete_versions(spark: SparkSession, root: str, prefix: str = "v-") -> list[str]:
    """Folders of ``root`` named ``prefix`` and a version whose write committed (they hold ``_SUCCESS``), oldest first."""
    out = []
    for name in list_dirs(spark, root):
        if name.startswith(prefix) and exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            out.append(f"{root.rstrip('/')}/{name}")
    return out
