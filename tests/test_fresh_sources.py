"""Replaced source files, near ties, odd text and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stakelens.functions.ratio import ratio_text_is_malformed
from stakelens.operators.lookthrough import _Propagator, circular_holdings, walk_powers
from stakelens.plans import jobs, reports

SCHEMA = "srcid bigint, dstid bigint, stock_ratio string, gmt_modified bigint, dt string"


def write(spark, folder, person, company):
    for kind, rows in (("person", person), ("company", company)):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{kind}_holdings.parquet"))


def test_replaced_files_give_new_figures(spark, tmp_path):
    folder = str(tmp_path)
    # (job, how its rows give the stake of person 100 in company 2)
    stakes = {
        jobs.look_through_job: "owner = 100 and target = 2",
        jobs.total_holdings_job: "owner = 100 and target = 2",
        jobs.publish_holdings_partition_job: "owner = 100 and target = 2 and dt = '20240102'",
        jobs.edge_ingest_stream_job: "src = 100 and dst = 1 and dt = '20240102'",
    }
    for ratio in (0.5, 0.75):
        write(spark, folder, [(100, 1, str(ratio), 0, "20240102")], [(1, 2, "1.0", 0, "20240102")])
        for job, row in stakes.items():
            assert [r.ratio for r in job(spark, folder).where(row).collect()] == [ratio], job.__name__
        snapshot = {r.id: r["values"] for r in jobs.ownership_snapshot_job(spark, folder).collect()}
        assert snapshot[100] == {1: {1: ratio, 2: ratio}}


def test_rounds_leave_out_holders_that_nobody_holds(spark):
    edges = spark.createDataFrame([(100, 1, 0.5), (1, 2, 0.5), (2, 1, 0.5)], "src long, dst long, ratio double")
    inner = _Propagator(edges, None, None).reach(3, held_only=True)
    assert {r.owner for r in inner.collect()} == {1, 2}


def test_powers_and_self_stakes_of_a_small_cycle(spark):
    edges = spark.createDataFrame([(100, 1, 0.5), (1, 2, 0.5), (2, 1, 0.5)], "src long, dst long, ratio double")
    powers = {(r.owner, r.target, r.hops): (r.ratio, r.walks) for r in walk_powers(edges, 4).collect()}
    assert powers[100, 1, 1] == (0.5, 1) and powers[100, 1, 3] == (0.125, 1) and powers[1, 1, 4] == (0.0625, 1)
    assert (100, 1, 2) not in powers
    own = {r.id: (r.self_ratio, r.min_hops) for r in circular_holdings(edges, 4).collect()}
    assert own == {1: (0.3125, 2), 2: (0.3125, 2)}


@pytest.mark.parametrize(("gap", "first"), [(5e-13, 1), (3e-12, 2)])
def test_near_equal_stakes_tie_within_the_bound_only(spark, gap, first):
    totals = spark.createDataFrame([(1, 9, 0.1), (2, 9, 0.1 * (1 + gap)), (3, 9, 0.05)],
                                   "owner long, target long, ratio double")
    top = {r["rank"]: r.owner for r in reports.top_holders(totals, 2).collect()}
    assert top == {1: first, 2: 3 - first}


def test_a_line_terminator_after_a_number_is_malformed_unless_it_is_padding(spark):
    texts = spark.createDataFrame([("0.5\u0085",), ("0.5\n",), ("0.5",)], "t string")
    assert [r[0] for r in texts.select(ratio_text_is_malformed("t")).collect()] == [True, False, False]


def test_days_at_the_end_of_the_calendar_and_empty_tables(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "99991231"), (2, "99991232")], "request_id long, dt string").write.parquet(
        f"{folder}/run_requests.parquet")
    assert jobs.request_day_normalization_job(spark, folder).where(F.col("request_id") == 1).first().day == "99991231"
    assert jobs.request_day_normalization_job(spark, folder).count() == 2
    write(spark, folder, [], [])
    for job in (jobs.partition_health_job, jobs.look_through_job, jobs.holdings_day_over_day_job):
        assert job(spark, folder).count() == 0
