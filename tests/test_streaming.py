"""Streaming ingest: typed rows, quarantine, and a restart that neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

from stakelens.streaming.ingest import read_ingested, read_quarantine, start_edge_ingest
from stakelens.streaming.resolve import CHANGES_SCHEMA, read_resolved, start_edge_resolution

SCHEMA = "srcid bigint, dstid bigint, stock_ratio string, gmt_modified bigint, dt string"


def test_ingest_restart(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    src = {k: os.path.join(root, k) for k in ("person", "company")}
    # Made-up stake rows, one malformed, written as new files between runs.
    spark.createDataFrame([(1, 2, "0.5", 0, "d1"), (None, 2, None, 0, "d1"), (1, 3, "1/3", 0, "d1")],
                          SCHEMA).write.mode("append").parquet(src["person"])
    spark.createDataFrame([(2, 3, "0.25", 0, "d1")], SCHEMA).write.mode("append").parquet(src["company"])
    out, quarantine, ck = (os.path.join(root, x) for x in ("out", "quarantine", "ck"))
    start_edge_ingest(spark, src, out, quarantine, ck).await_termination()
    assert sorted(tuple(r) for r in read_ingested(spark, out).collect()) == [
        (0, 2, 0.0, "d1", "person"), (1, 2, 0.5, "d1", "person"), (2, 3, 0.25, "d1", "company")]
    spark.createDataFrame([(5, 6, "0.1", 0, "d2")], SCHEMA).write.mode("append").parquet(src["person"])
    start_edge_ingest(spark, src, out, quarantine, ck).await_termination()
    start_edge_ingest(spark, src, out, quarantine, ck).await_termination()
    typed = sorted(tuple(r) for r in read_ingested(spark, out).collect())
    assert len(typed) == 4 and (5, 6, 0.1, "d2", "person") in typed
    q = [tuple(r) for r in read_quarantine(spark, quarantine).collect()]
    assert q == [("person", "d1", 1, 3, "1/3", 0, "malformed_ratio")]


def test_resolved_stakes_survive_restarts_in_any_order(spark):
    root = tempfile.mkdtemp(prefix="resolve-")
    src = {k: os.path.join(root, k) for k in ("person", "company")}
    changes, quarantine, ck = (os.path.join(root, x) for x in ("changes", "quarantine", "ck"))
    # Made-up stake rows that raise, repeat or lower a ratio, written as new files between runs.
    runs = [[("person", 1, 2, "0.5", "d1"), ("person", 1, 2, "0.5", "d1"), ("company", None, 2, None, "d1"), ("company", 1, 2, "x", "d1")],
            [("company", 1, 2, "0.25", "d1"), ("person", 1, 2, "0.9", "d2"), ("person", 3, 2, "NaN", "d1")],
            [("person", 1, 2, "0.75", "d1"), ("company", 3, 2, "5", "d1"), ("company", 1, 2, "1/3", "d2")], []]
    for rows in runs:
        for kind in src:
            own = [(s, d, r, 0, dt) for k, s, d, r, dt in rows if k == kind]
            spark.createDataFrame(own, SCHEMA).write.mode("append").parquet(src[kind])
        start_edge_resolution(spark, src, changes, quarantine, ck, max_files_per_trigger=1).await_termination()
    found = {(r.dt, r.src, r.dst): (str(r.ratio), r.registrations) for r in read_resolved(spark, changes).collect()}
    assert found == {("d1", 1, 2): ("0.75", 4), ("d1", 0, 2): ("0.0", 1), ("d1", 3, 2): ("nan", 2), ("d2", 1, 2): ("0.9", 1)}
    assert read_quarantine(spark, quarantine).count() == 2
    seen = [(r.ratio, r.registrations) for r in spark.read.schema(CHANGES_SCHEMA).parquet(changes).where("dt = 'd1' and src = 1").collect()]
    assert (0.5, 2) in seen and (0.75, 4) in seen
