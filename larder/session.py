"""Session settings and the shared working folder.

Jobs that stage data (loads, rewrites, streams) keep their intermediate tables
under the folder the cluster names in ``spark.checkpoint.dir``, so that a lost
executor never takes the only copy with it. Only when that setting is unset,
as in local tests, is a fresh folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "larder") -> SparkSession:
    """A local session with the settings the jobs assume.

    ANSI mode, adaptive execution with skew-join splitting, UTC session time
    and no web UI. On a cluster, build the session with the same ``spark.sql``
    settings and leave the master to the launcher.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Settings for a large cluster: many shuffle partitions that adaptive
# execution coalesces to about 256 MB each, skewed partitions split, input
# splits of 256 MB, and broadcasts only of sides measured below 64 MB.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Address of the shared folder for intermediate data.

    The setting ``spark.checkpoint.dir`` names it; a folder given through
    ``setCheckpointDir`` comes second. Only a session with neither, as in
    local tests, gets a private folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larder-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from its copy in the shared folder from then on.

    The copy is a Parquet table: small, and later steps read only the columns they need.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The JVM path and file system behind an address."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint folder for one run's output."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    target, fs = hadoop_path(spark, path)
    fs.mkdirs(target)
    return path


_SHIPPED_KEY = "larder.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Functions that run inside tasks (``mapInPandas``) refer to this package,
    so executors must be able to import it. When the workers already can (it
    is installed there, or shipped with ``--py-files``) nothing else is
    needed; this zips the package on the driver and adds it with
    ``addPyFile``, which Spark copies to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import larder

    package_dir = os.path.dirname(os.path.abspath(larder.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="larder-package-"), "larder.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API.

    Works for any store the cluster can read (local, HDFS, object stores),
    not only paths mounted on the driver.
    """
    target, fs = hadoop_path(spark, path)
    return bool(fs.exists(target))
