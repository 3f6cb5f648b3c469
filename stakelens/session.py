"""Session-level helpers: shared folders and lineage cuts.

Iterative plans grow with every round. Where a cut is wanted, it is made with
a reliable ``checkpoint`` in the shared folder named by ``spark.checkpoint.dir``
(a local checkpoint would not survive a lost executor). The library never
invents a checkpoint folder: when the session names none, no cut is made and
Spark recomputes from lineage after a failure.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materializes ``df`` to the shared checkpoint folder, or returns it as is."""
    if checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def shared_root(spark: SparkSession) -> str:
    """A folder every executor can reach: the checkpoint folder, else the warehouse."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return base


def shared_folder(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under ``shared_root``; ``unique=True`` appends a fresh run id."""
    path = os.path.join(shared_root(spark), "stakelens", *parts)
    if unique:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Has Spark remove what each query within the block shuffled as soon as that query ends.

    Otherwise those files stay until the driver next collects garbage, and a
    run of many writes keeps the shuffles of all of them on disk.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


_folders: WeakKeyDictionary = WeakKeyDictionary()


def written(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet in the shared folder and returns the written table.

    For searches whose number of rounds depends on the data: each round reads
    what the last one wrote, so plans don't grow, and a lost executor costs no
    earlier round. Spark removes the files when the application ends, and ``discard``
    does so earlier.
    """
    spark = df.sparkSession
    path = shared_folder(spark, "rounds", unique=True)
    with freeing_shuffles(spark):
        df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(target)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = files, target
    return table


def discard(table: DataFrame) -> None:
    """Removes the files of a table that ``written`` returned; nothing may read it afterwards.

    Any other DataFrame is left alone.
    """
    if table in _folders:
        files, folder = _folders.pop(table)
        files.delete(folder, True)


_materialized: list[DataFrame] = []


def materialize(df: DataFrame) -> DataFrame:
    """Keeps ``df`` once computed (memory, spilling to disk) for plans that read it many times.

    Iterative plans join the same edge set in every round; without this each
    branch would scan and resolve the edges again. Cached blocks lost with an
    executor are recomputed from lineage. Jobs that write their result do so
    within ``releasing``, so that they leave nothing behind.
    """
    if df.storageLevel == StorageLevel.NONE:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        _materialized.append(df)
    return df


@contextmanager
def releasing() -> Iterator[None]:
    """Frees what ``materialize`` keeps within the block once the block is over."""
    before = len(_materialized)
    try:
        yield
    finally:
        while len(_materialized) > before:
            _materialized.pop().unpersist(blocking=False)
