"""Session settings and the shared folder where jobs keep their outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the matcher relies on: UTC timestamps, adaptive execution with skew
# splitting, and Arrow batches bounded in bytes (subscription polygons can be
# tens of kilobytes each).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def build_session(master: str = "local[*]", app: str = "tilewatch", **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables, which every executor can reach.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Where neither is set, a folder in the session's warehouse, which a cluster
    shares as well, becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tilewatch/{job}/{uuid.uuid4().hex}"


def make_dir(spark: SparkSession, path: str) -> str:
    """Create a folder, so that it can be read before anything is written to it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
