"""Where jobs keep their own outputs, snapshots and stream checkpoints.

Everything a job writes goes below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a new folder per run, so executors on every
node see it and a lost executor never takes the only copy with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused."""
    return f"{shared_root(spark)}/propflow/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query run inside as soon as it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame, job: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Later stages start from the written files, so a lost executor never forces the
    work before this point to run again, and the plan stays short in loops. The shuffles
    behind ``df`` are of no more use then, and their files go at once.
    """
    return _written(df, new_run_dir(df.sparkSession, job))


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def saved_once(spark: SparkSession, path: str, make: Callable[[], DataFrame], partition_by: tuple[str, ...] = (), **options) -> str:
    """The folder of a table that is computed by the first run that completes it, and only read by
    later ones. A folder that a stopped run left incomplete is passed over: the table then lies in
    the next of ``<path>-0``, ``<path>-1``, ... ``options`` are those of the Parquet writer."""
    for attempt in count():
        folder = f"{path}-{attempt}"
        if _exists(spark, f"{folder}/_SUCCESS"):
            return folder
        if not _exists(spark, folder):
            make().write.partitionBy(*partition_by).options(**options).parquet(folder)
            return folder


class Workspace:
    """The tables that one run of a job writes to cut lineage, by name.

    ``drop`` removes tables that this run wrote and needs no more, so that a long job does not
    hold all its steps on disk together. Do not drop a table that a result still reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._root, self._names = spark, new_run_dir(spark, job), set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under a name not used before, and read it back."""
        table = _written(df, f"{self._root}/{name}")
        self._names.add(name)
        return table

    def drop(self, *names: str) -> None:
        for name in names:
            self._names.remove(name)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
