"""Session helpers and the shared work folder.

Every job that writes intermediate or output files (sinks, streaming checkpoints, lineage cuts)
writes below one root folder.  On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  Only when it is unset
and Spark runs in local mode does the library choose a local folder of its own.
"""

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
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "kestrel",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Order: the SparkContext's checkpoint folder, then ``spark.checkpoint.dir`` from the
    configuration.  If neither is set and the master is local, a fresh local folder is made and
    registered; on a cluster an unset folder is an error, because executors cannot share a
    machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a folder shared by all executors")
            root = tempfile.mkdtemp(prefix="kestrel-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared root, for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_dir_of(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for a remote file system."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``kestrel`` importable by the Python workers of a local-mode session.

    Jobs that run Python on executors (pandas functions, custom sources, writers) call this first.
    The package is zipped into the shared work folder and added with ``addPyFile`` once per
    application.  On a cluster, ship the package with ``spark-submit --py-files`` instead.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    here = os.path.dirname(os.path.abspath(__file__))
    target = local_dir_of(work_path(spark, "kestrel-package"))
    if target is None:
        return
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "kestrel.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, names in os.walk(here):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(here)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
