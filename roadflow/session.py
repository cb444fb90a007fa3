"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing of small shuffles, skew-join splitting) and Arrow transfer for the
# few vectorised Python kernels.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "roadflow", driver_memory: str = "8g"
) -> SparkSession:
    """A session for local runs and tests; clusters supply their own settings."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh folder of its own, because a machine-local folder is
    not visible to the executors of a real cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="roadflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder that no earlier run has used, under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/roadflow-runs/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``'s executors.

    Vectorised UDFs and stateful stream functions are pickled by reference, so
    workers import ``roadflow`` themselves.  The package is zipped once per
    application and distributed with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import roadflow

    pkg_dir = os.path.dirname(os.path.abspath(roadflow.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roadflow-pkg-"), "roadflow.zip")
    import zipfile

    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


MAX_BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Hands rows to Python functions at most ``MAX_BATCH_ROWS`` at a time, so that workers don't grow with the input."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= MAX_BATCH_ROWS:
        spark.conf.set(key, str(MAX_BATCH_ROWS))


def active_session() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than cores.

    Small inputs stored as one file arrive as one partition, which would put
    CPU-heavy per-row work (geometry parsing, vertex maths) on one task.  Large
    inputs already have many file splits and pass through unchanged, so this
    adds no shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
