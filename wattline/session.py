"""Session settings the engine relies on.

All periods and days are UTC, so every job pins the session time zone. Adaptive
execution re-plans joins from runtime sizes (broadcasting only what it has
measured) and splits skewed shuffle partitions, which matters because a single
device may send a large share of all traffic.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}
# Bytes of files that one task reads, unless the session says otherwise. Messages compress well and take
# long to parse: with Spark's 128 MB, a few long tasks would keep the other cores of a cluster waiting.
TASK_BYTES = ("spark.sql.files.maxPartitionBytes", "32m")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs to an existing session."""
    for key, value in ENGINE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(TASK_BYTES[0], None) is None:
        spark.conf.set(*TASK_BYTES)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wattline") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", os.environ.get("WATTLINE_DRIVER_MEMORY", "8g")))
    for key, value in ENGINE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare_session(spark)


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Lets the Python workers import this package, wherever they run.

    Sends the package to them as a zip file, once per application. Jobs with Python
    functions need it on clusters, and locally if Spark was not started beside the package.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package, folder = Path(__file__).parent, tempfile.mkdtemp(prefix="wattline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    with zipfile.ZipFile(f"{folder}/wattline.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package.rglob("*.py")):
            archive.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(f"{folder}/wattline.zip")
    _shipped.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="wattline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str = "step") -> DataFrame:
    """Writes an intermediate result to the shared folder and returns a scan of it.

    Later steps then neither repeat the work nor carry its plan, they survive the loss of an
    executor, and joins are planned from true sizes. The files go when the application ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(file)
    return spark.read.schema(df.schema).parquet(path)
