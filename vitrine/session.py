"""Session-level helpers: where jobs may write, shipping the package to Python workers, and
broadcasting only sides whose size has been checked."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_lock = threading.Lock()
_shipped: set[str] = set()
_chosen: dict[str, str] = {}

#: Rows above which a dimension is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When that setting is absent, a checkpoint folder already set on the context is used. On a
    local master without either a fresh temporary folder is used (tests, laptops). On a cluster the
    setting is required, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    with _lock:
        path = sc.getConf().get("spark.checkpoint.dir", None) or _chosen.get(sc.applicationId) or sc.getCheckpointDir()
        if not path:
            if not sc.getConf().get("spark.master", "").startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running vitrine jobs")
            path = tempfile.mkdtemp(prefix="vitrine-")
        _chosen[sc.applicationId] = path
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/vitrine/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``vitrine`` importable on Python workers whatever their working directory.

    On a local master the package is zipped and added with ``addPyFile``. On a cluster nothing is
    written to a machine-local folder: deploy the package with ``--py-files`` (or install it on the
    executors), as for any PySpark library.
    """
    key = spark.sparkContext.applicationId
    if not spark.sparkContext.getConf().get("spark.master", "").startswith("local"):
        return
    with _lock:
        if key in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="vitrine-pkg-")
        archive = os.path.join(out_dir, "vitrine.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(pkg_dir):
                for fname in files:
                    if fname.endswith((".py", ".sql")):
                        full = os.path.join(base, fname)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(key)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned as is, so the join
    falls back to a shuffle join that AQE may still convert at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def work_partitions(spark: SparkSession) -> int:
    """Partitions for Python-heavy per-group work: at least one per core of the cluster.

    Shuffles sized by bytes would pack small but CPU-heavy inputs (one daily series per product,
    one forest sample per category) into a single task; an explicit partition count keeps them
    spread, and AQE does not coalesce it.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)
