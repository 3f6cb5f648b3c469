"""Plan shape: filters reach the scan, columns are pruned, no Python or cartesian steps."""

from __future__ import annotations

from stakelens.plans import jobs
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_look_through_plan(spark):
    df = jobs.look_through_job(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "EqualTo(dt," in text
    assert "gmt_modified" not in text
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_reports_have_no_python_or_cartesian_steps(spark):
    for name in ("top_holders", "company_holder_counts", "partition_health", "stake_history",
                 "holding_walks", "circular_holdings", "holdings_day_over_day"):
        text = plan_text(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001")))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)


def test_top_holders_limits_groups_before_the_shuffle(spark):
    text = plan_text(jobs.top_holders_job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_comparing_two_days_reads_no_others(spark):
    for job in (jobs.holdings_day_over_day_job, jobs.edge_changes_day_over_day_job):
        scans = [line for line in job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString().splitlines()
                 if "FileScan" in line]
        assert scans and all("In(dt, [20261204,20261205])" in line for line in scans)
