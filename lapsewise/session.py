"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew-join
# splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str = "local[*]", app_name: str = "lapsewise",
                shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster, pass the cluster's master and leave ``shuffle_partitions``
    unset so that adaptive execution sizes the partitions.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, written intermediate tables and saved state go below it. When
    the setting is absent in a local run, a fresh local folder is created and
    registered as the context's checkpoint folder. On a cluster every executor
    would write to a disk of its own there, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="lapsewise-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark)
    return os.path.join(root, "lapsewise", name, uuid.uuid4().hex)


def latest_dir(spark: SparkSession, name: str) -> str | None:
    """The folder that the last finished write of ``name`` made with ``fresh_dir``."""
    context = spark.sparkContext
    done = context._jvm.org.apache.hadoop.fs.Path(
        os.path.join(checkpoint_root(spark), "lapsewise", name, "*", "_SUCCESS"))
    found = done.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(done) or []
    last = max(found, key=lambda f: f.getModificationTime(), default=None)
    return last and last.getPath().getParent().toString()


def materialize(df, name: str, compression: str = "snappy"):
    """Write ``df`` as Parquet in a fresh folder under the checkpoint root and read it back.

    Used where one intermediate feeds several later jobs: the read-back table
    has no lineage to recompute, survives the loss of executors, and is
    columnar and compressed, unlike an RDD checkpoint. Large tables that are read
    once or twice are smaller with ``compression`` "zstd".
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written at ``path``; errors other than absence are raised."""
    context = spark.sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(context._jsc.hadoopConfiguration()).exists(where)
