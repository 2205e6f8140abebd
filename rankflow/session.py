"""Session-level helpers: the shared work folder and lineage cuts.

Iterative jobs write their intermediate state as Parquet tables into the
shared folder that the cluster names in ``spark.checkpoint.dir``.  A written
table survives the loss of any executor, carries real size statistics for the
optimizer (unlike an RDD checkpoint) and keeps every iteration's plan small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    The folder is taken from the SparkContext or from ``spark.checkpoint.dir``.
    Where neither is set, it lies in the session's warehouse, which all
    executors share as well; a machine-local folder would not be visible to
    the executors of a real cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/rankflow/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library wrote earlier in the same run."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Move a complete folder to ``path``; what lies there is kept beside it, as ``<path>.before-<letters>``."""
    fs, target = _hadoop_path(spark, path.rstrip("/"))
    if fs.exists(target):
        _, aside = _hadoop_path(spark, f"{path.rstrip('/')}.before-{uuid.uuid4().hex[:12]}")
        if not fs.rename(target, aside):
            raise OSError(f"cannot move {path} aside")
    _, source = _hadoop_path(spark, written)
    if not fs.rename(source, target):
        raise OSError(f"cannot move {written} to {path}")


class LineageCutter:
    """Materialises successive states of one iterative job as Parquet tables.

    Each call writes the state to its own sub-folder and returns a DataFrame
    that reads it back, so the next iteration starts from files instead of an
    ever-growing plan.  Older states are deleted once ``keep`` newer ones
    exist; all of them were written by this object in this run.
    """

    def __init__(self, spark: SparkSession, name: str, keep: int = 2):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.keep = keep
        self._written: list[str] = []

    def cut(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{self.root}/{label}"
        df.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        while len(self._written) > self.keep:
            remove_own_folder(self.spark, self._written.pop(0))
        return self.spark.read.parquet(path)
