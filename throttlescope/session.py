"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows per Arrow batch handed to Python: an archive row can hold a large tarball, so
    # the unpacker receives a few archives at a time rather than thousands.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "throttlescope",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job relies on (UTC clock, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is the folder every executor can reach).  Only
    in local mode, where it may be missing, is a private folder created and set.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="throttlescope-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/throttlescope/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers (once per application).

    Functions run by ``mapInPandas`` are pickled by reference to their module, so
    executors need the package; it is zipped into the shared checkpoint folder and
    added with ``addPyFile``.  Nothing happens when workers can already import it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root:
        local_root = tempfile.mkdtemp(prefix="throttlescope-py-")
    os.makedirs(local_root, exist_ok=True)
    base = os.path.join(local_root, f"throttlescope-py-{uuid.uuid4().hex[:8]}")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(pkg_dir),
                                  base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
