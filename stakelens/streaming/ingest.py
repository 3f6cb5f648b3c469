"""Streaming ingest of stake rows: type them, quarantine malformed ones.

Both holdings tables are read as file streams. Rows whose ratio text parses
are typed (null ratio 0.0, null id 0) and appended to a parquet folder
partitioned by ``dt`` and ``kind``; rows with malformed text go to a
quarantine folder and never stop the stream. Each output is written by its
own query through Spark's file sink, whose commit log together with the
query checkpoint gives exactly-once output: a restart after a stop neither
loses nor repeats rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stakelens.functions.ratio import parse_ratio, ratio_text_is_malformed

RAW_SCHEMA = T.StructType([
    T.StructField("srcid", T.LongType()),
    T.StructField("dstid", T.LongType()),
    T.StructField("stock_ratio", T.StringType()),
    T.StructField("gmt_modified", T.LongType()),
    T.StructField("dt", T.StringType()),
])
TYPED_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("dt", T.StringType()),
    T.StructField("kind", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("srcid", T.LongType()),
    T.StructField("dstid", T.LongType()),
    T.StructField("stock_ratio", T.StringType()),
    T.StructField("gmt_modified", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def stream_path(path: str) -> str:
    """A file-stream path for ``path``: a folder as is, a single file as a one-file glob."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, kind: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path)).select(F.lit(kind).alias("kind"), "*")


def typed_rows(rows: DataFrame) -> DataFrame:
    """Rows with parseable ratio text, typed: ``src, dst, ratio, dt, kind``."""
    return rows.where(~ratio_text_is_malformed("stock_ratio")).select(
        F.coalesce(F.col("srcid"), F.lit(0).cast("bigint")).alias("src"),
        F.coalesce(F.col("dstid"), F.lit(0).cast("bigint")).alias("dst"),
        parse_ratio("stock_ratio", on_malformed="null").alias("ratio"),
        "dt", "kind")


def quarantined_rows(rows: DataFrame) -> DataFrame:
    """Rows with malformed ratio text, unchanged, with ``reason``."""
    return rows.where(ratio_text_is_malformed("stock_ratio")).select(
        "kind", "dt", "srcid", "dstid", "stock_ratio", "gmt_modified",
        F.lit("malformed_ratio").alias("reason"))


@dataclass
class IngestRun:
    typed: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self) -> None:
        self.typed.awaitTermination()
        self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.typed.stop()
        self.quarantine.stop()


def start_edge_ingest(spark: SparkSession, sources: dict[str, str], output: str, quarantine: str,
                      checkpoint: str, *, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> IngestRun:
    """Starts the two ingest queries over ``sources`` (``{kind: path}``).

    ``available_now`` processes everything present and stops; otherwise the
    queries keep running and pick up new files. ``checkpoint`` must be a
    shared folder; keep it, ``output`` and ``quarantine`` across restarts.
    """
    streams = [read_stream(spark, path, kind, max_files_per_trigger) for kind, path in sources.items()]
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)

    def start(df: DataFrame, path: str, name: str, partition_by: list[str]) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", path)
                  .option("checkpointLocation", os.path.join(checkpoint, name)))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    return IngestRun(typed=start(typed_rows(rows), output, "typed", ["dt", "kind"]),
                     quarantine=start(quarantined_rows(rows), quarantine, "quarantine", []))


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Committed typed rows of an ingest folder (only files in the sink's commit log)."""
    return spark.read.schema(TYPED_SCHEMA).parquet(output).select(*TYPED_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
