"""Session settings and the shared work folder.

Jobs that publish tables, stream checkpoints or table versions write below the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a private folder of its own (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    # Day-partitioned tables hold a few hundred folders; list them on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(master: str = "local[*]", app: str = "crease",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONFIG)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and published tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crease-"))
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``, below the shared root."""
    return f"{shared_root(spark)}/crease/{name}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and read it from there.

    Used where a small derived table feeds several branches of one plan, so
    its (expensive) inputs are computed once and a lost executor does not
    force recomputation from the source.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
