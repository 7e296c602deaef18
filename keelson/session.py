"""Spark session defaults and the shared work folder.

Jobs that write intermediate or final tables put them under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must name shared storage (HDFS, S3, ...);
it is only filled in here when it is unset and Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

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


def build_session(app_name: str = "keelson", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output, taken from ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs locally, a fresh folder under the system
    temporary directory is created and registered as the checkpoint folder.  On a cluster an
    unset setting is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application subfolder; the work folder is its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="keelson-work-")
    sc.setCheckpointDir(path)
    return os.path.abspath(path)


def local_path(path: str) -> str:
    """A folder of the work area as a local file-system path (for embedded databases).

    ``file:`` URIs are turned into plain paths; other schemes (HDFS, S3, ...) are refused,
    because an embedded database cannot live there.
    """
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"not a local path: {path}")
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run has used, under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``keelson`` importable in Python workers (like ``--py-files``), once per context.

    Steps that run Python inside tasks (``mapInPandas``) pickle references to this package;
    when it is not installed on the workers, a zip of it is added to the context.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="keelson-pyfiles-"), "keelson.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
