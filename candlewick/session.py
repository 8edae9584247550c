"""Session settings the library relies on, and where jobs keep their state."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All bar times are UTC instants; hour, day, week and month buckets must not
    move with the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def state_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints this library writes.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session with
    no setting gets a fresh private folder (one per application), so tests and
    notebooks work too; ``spark.checkpoint.dir`` itself cannot change at run
    time, so the folder is remembered here and set as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[sc.applicationId]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="candlewick-state-")
    sc.setCheckpointDir(f"{root}/rdd")
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``checkpoint()`` a folder: the configured one, or a private one in a local session.

    A cluster session without ``spark.checkpoint.dir`` is left alone, so jobs
    that never checkpoint still run there.
    """
    if spark.sparkContext.getCheckpointDir():
        return
    if spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.master.startswith("local"):
        state_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the state root for one run of ``job``.

    Each run writes to its own folder, so nothing that exists is overwritten.
    """
    path = f"{state_root(spark)}/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Grouped pandas functions run in executor Python processes; they import
    ``candlewick`` there. The package is zipped on the driver and distributed
    with ``addPyFile``, the same way ``spark-submit --py-files`` ships code.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIP_LOCK:
        if app in _SHIPPED:
            return
        _add_package(sc)
        _SHIPPED.add(app)


def _add_package(sc) -> None:
    """Zip the package on the driver and add it to the session's Python path."""
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="candlewick-code-")
    archive = os.path.join(folder, "candlewick.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
