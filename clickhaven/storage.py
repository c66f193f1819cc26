"""Where jobs keep what they write, and file-system helpers.

Stored tables, checkpoints and staging folders live under the shared folder
the cluster names in ``spark.checkpoint.dir``; a job never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the work root."""
    return f"{work_root(spark)}/clickhaven/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created in the same run (staging only)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def move_own(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder that this job created in the same run, if it exists."""
    fs, p = _fs_and_path(spark, source)
    if fs.exists(p) and not fs.rename(p, _fs_and_path(spark, target)[1]):
        raise OSError(f"{source} can't be moved to {target}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared work folder if it has no folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/clickhaven/_checkpoints")


#: Whether adaptive execution may merge the shuffle partitions of a persisted plan.
_MERGE_PERSISTED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def persisted_merged(df: DataFrame) -> DataFrame:
    """``df`` persisted with neighbouring small shuffle partitions merged.

    Later steps then run as many tasks as the rows need, not one for each shuffle partition.
    """
    conf = df.sparkSession.conf
    previous = conf.get(_MERGE_PERSISTED)
    conf.set(_MERGE_PERSISTED, "true")
    try:
        # The persisted plan copies the session's settings here.
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(_MERGE_PERSISTED, previous)


def checkpointed(df: DataFrame, merge_partitions: bool = False) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    The rows are persisted first, which tells Spark their true size when it plans
    later joins. Partitioning and order within partitions are kept, except that
    ``merge_partitions`` merges neighbouring small shuffle partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if merge_partitions:
        persisted_merged(df)
    else:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint()
    finally:
        df.unpersist()
