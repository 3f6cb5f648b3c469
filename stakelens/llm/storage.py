"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark removes a query's shuffle files when the query ends, not when it next collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables, which every executor must be able to reach.

    Only a session whose executors run in this process may leave
    ``spark.checkpoint.dir`` unset; it then gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stakelens-llm-"))
    return sc.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet in the shared folder and returns the written table.

    Later steps read the files instead of computing ``df`` again, also after an
    executor is lost. Spark removes the files when the application ends, and what
    it shuffled to compute ``df`` as soon as the table is written.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/stakelens-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)
