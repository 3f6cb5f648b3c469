"""The valid ratio of every stake, kept up to date while rows arrive.

Rows of both holdings tables are typed and folded into one state per day,
holder and company: the largest ratio so far and the number of registrations.
Each batch writes the stakes that it changed into a folder of its own, which a
repeated batch after a restart replaces, so no row is lost or counted twice.
Both figures only grow, hence the largest of a stake's changes is its present
state, in whatever order rows and batches came.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.streaming.ingest import IngestRun, quarantined_rows, read_stream, typed_rows

CHANGES_SCHEMA = "dt string, src bigint, dst bigint, ratio double, registrations bigint"


def start_edge_resolution(spark: SparkSession, sources: dict[str, str], changes: str, quarantine: str, checkpoint: str, *,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> IngestRun:
    """Starts resolving the stakes of ``sources`` (``{kind: path}``) into ``changes``.

    Rows with malformed ratio text go to ``quarantine`` and count nowhere else.
    ``available_now`` takes in everything present and stops; otherwise the
    queries keep running. Keep all three folders, which executors must share,
    across restarts. The state holds one small row per stake and day; for
    large tables, set Spark's RocksDB state store, which keeps it on disk.
    """
    rows = reduce(DataFrame.unionByName, (read_stream(spark, path, kind, max_files_per_trigger) for kind, path in sources.items()))
    resolved = typed_rows(rows).groupBy("dt", "src", "dst").agg(F.max("ratio").alias("ratio"), F.count("*").alias("registrations"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{changes.rstrip('/')}/batch={batch}")

    write(spark.createDataFrame([], CHANGES_SCHEMA), -1)  # so that there is a table to read from the start
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return IngestRun(
        typed=(resolved.writeStream.outputMode("update").foreachBatch(write).trigger(**trigger)
               .option("checkpointLocation", os.path.join(checkpoint, "resolved")).start()),
        quarantine=(quarantined_rows(rows).writeStream.format("parquet").outputMode("append").trigger(**trigger)
                    .option("path", quarantine).option("checkpointLocation", os.path.join(checkpoint, "quarantine")).start()))


def read_resolved(spark: SparkSession, changes: str) -> DataFrame:
    """The present state of every stake: ``dt, src, dst, ratio, registrations``."""
    return spark.read.schema(CHANGES_SCHEMA).parquet(changes).groupBy("dt", "src", "dst").agg(
        F.max("ratio").alias("ratio"), F.max("registrations").alias("registrations"))
