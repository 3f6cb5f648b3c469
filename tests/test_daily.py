"""The daily job, backfill with resume, and run requests over small made-up tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from stakelens.plans import daily

SCHEMA = "srcid bigint, dstid bigint, stock_ratio string, gmt_modified bigint, dt string"


@pytest.fixture()
def tables(spark):
    # Made-up holdings over three days; 20240102 carries a malformed ratio text.
    person = spark.createDataFrame([
        (100, 1, "0.5", 0, "20240101"), (100, 1, "0.5", 0, "20240101"), (101, 2, None, 0, "20240101"),
        (100, 1, "0.5", 0, "20240102"), (101, 2, "12%", 0, "20240102"),
        (100, 1, " 0.25 ", 0, "20240103"), (100, 1, "0.5", 0, "20240103"),
    ], SCHEMA)
    company = spark.createDataFrame([
        (1, 2, "0.5", 0, "20240101"), (2, 1, "0.25", 0, "20240101"),
        (1, 2, "0.5", 0, "20240102"),
        (1, 2, "5.0E-01", 0, "20240103"), (2, 2, "0.1", 0, "20240103"),
    ], SCHEMA)
    return person, company


def test_malformed_day_fails(spark, tables):
    with pytest.raises(PySparkException):
        daily.ownership_snapshot(*tables, "20240102").collect()


def test_backfill_reports_failed_days_and_resumes(spark, tables):
    first = daily.backfill(spark, *tables, prefix="bf")
    assert first.written == ["20240101", "20240103"] and list(first.failed) == ["20240102"]
    again = daily.backfill(spark, *tables, prefix="bf")
    assert again.written == [] and again.skipped == ["20240101", "20240103"]
    rows = sorted(tuple(r) for r in again.holdings(spark).collect())
    assert rows == sorted(tuple(r) for r in first.holdings(spark).collect())
    assert {r[0] for r in rows} == {"20240101", "20240103"}
    staged = {r.dt for r in spark.table("bf_by_day").select("dt").distinct().collect()}
    assert staged == {"20240101", "20240103"}


def test_backfill_computes_one_day_at_a_time_and_stores_it_once(spark, tables, monkeypatch):
    days = []
    monkeypatch.setattr(daily, "ownership_snapshot", lambda p, c, day, real=daily.ownership_snapshot, **kw: days.append(day) or real(p, c, day, **kw))
    done = daily.backfill(spark, *tables, prefix="single")
    assert days == ["20240101", "20240103"] and done.rows == {"20240101": 4, "20240103": 3}
    assert spark.catalog.getTable("single_by_day").tableType == "VIEW"
    assert {(r.dt, r.n) for r in spark.sql("SELECT dt, count(*) AS n FROM single_by_day GROUP BY dt").collect()} == set(done.rows.items())


def test_requested_days_are_computed_once_each(spark, tables, monkeypatch):
    days = []
    monkeypatch.setattr(daily, "ownership_snapshot", lambda p, c, day, real=daily.ownership_snapshot, **kw: days.append(day) or real(p, c, day, **kw))
    requests = spark.createDataFrame([(i, d, "t", "v1", i) for i, d in enumerate(["20240103", "20240101", "20240103"])],
                                     "request_id bigint, dt string, test string, version string, requested_ms bigint")
    assert daily.run_requests(spark, requests, *tables, prefix="once").where("status = 'written'").count() == 3
    assert days == ["20240103", "20240101"]
    assert not spark.catalog.tableExists("once_by_day") and spark.table("once_20240103").count() == 3


def test_repeated_requests_leave_no_copies(spark, tables, monkeypatch):
    copies = []
    monkeypatch.setattr(daily, "written", lambda df, write=daily.written: copies.append(write(df)) or copies[-1])
    requests = spark.createDataFrame([(i, "20240103", "t", "v1", i) for i in range(3)],
                                     "request_id bigint, dt string, test string, version string, requested_ms bigint")
    daily.run_requests(spark, requests, *tables, prefix="again")
    assert len(copies) == 2 and spark.table("again_20240103").count() == 3
    assert not any(os.path.exists(f.removeprefix("file:").removeprefix("//")) for c in copies for f in c.inputFiles())


def test_run_requests_validate_and_report(spark, tables):
    requests = spark.createDataFrame([
        (1, "20240101", "t", "v1", 0), (2, "20240102", "t", "v1", 1), (3, "2024-01-01", "t", "v1", 2),
        (4, "20240230", "t", "v1", 3), (5, "20240103", None, "v1", 4), (6, "20240103", "t", "", 5),
        (7, "20231231", "t", "v1", 6), (8, "20240103", "t", "v1", 7), (9, "20240103", "t", "v1", 8),
    ], "request_id bigint, dt string, test string, version string, requested_ms bigint")
    got = {r.request_id: (r.day, r.status) for r in daily.run_requests(spark, requests, *tables, prefix="rq").collect()}
    assert got == {1: ("20240101", "written"), 2: ("20240102", "failed"), 3: (None, "rejected"),
                   4: (None, "rejected"), 5: (None, "rejected"), 6: (None, "rejected"),
                   7: ("20231231", "written"), 8: ("20240103", "written"), 9: ("20240103", "written")}
    assert spark.table("rq_20231231").count() == 0
    assert spark.table("rq_20240103").count() == 3


def test_failed_day_keeps_the_earlier_table(spark, tables):
    person, company = tables
    good = person.where("dt = '20240101'").selectExpr(
        "srcid", "dstid", "stock_ratio", "gmt_modified", "'20240102' AS dt")
    daily.run_snapshot(spark, good, company.where("dt = '20240102'"), "20240102", prefix="keep")
    before = spark.table("keep_20240102").count()
    with pytest.raises(ValueError):
        daily.run_snapshot(spark, person, company, "20240102", prefix="keep")
    assert spark.table("keep_20240102").count() == before
