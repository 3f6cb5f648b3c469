"""Runnable jobs over a folder of holdings tables.

Each job takes a session and a folder holding ``person_holdings.parquet``,
``company_holdings.parquet`` (and, for some jobs, ``table_specs.parquet`` or
``run_requests.parquet``) and returns a DataFrame. Jobs that report on "the
day" use the most recent snapshot day present; day-over-day jobs compare it
with the calendar day before. Jobs that publish write to the session's
catalog (databases ``eqg_out`` and those named by the specs).
"""

from __future__ import annotations

import os
from datetime import date, timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions import days as dayf
from stakelens.operators import edges as edge_ops
from stakelens.operators import components, control, converged, history, impact, lookthrough, nesting, quality
from stakelens.operators.tables import (
    TableField,
    align_to_table,
    create_partitioned_table,
    describe_table,
    overwrite_partition,
    replace_table,
    save_snapshot,
)
from stakelens.plans import daily, loads, publish, refresh, reports
from stakelens.session import releasing, shared_folder, written
from stakelens.sources.holdings import (
    COMPANY,
    PERSON,
    holdings_path,
    latest_day,
    read_both,
    scan_edges,
    tagged_union,
)
from stakelens.streaming import ingest, resolve

OUTPUT_DB = "eqg_out"
WALK_DEPTH = 5
DEEP_WALK_DEPTH = 8
TOP_K = 10
MAJORITY = 0.5
SHIFTS = (-30, -1, 0, 1, 7)
#: Days reviewed unless another is given: control and groups, and chains of any length.
REVIEW_DAY, CHAIN_DAY = "20261203", "20261204"


#: Stands for the day where the tables are empty; no row has it.
NO_DAY = "00010102"


def _shift(day: str, days: int) -> str:
    d = date(int(day[:4]), int(day[4:6]), int(day[6:8])) + timedelta(days=days)
    return f"{d.year:04}{d.month:02}{d.day:02}"


def _named(raw: DataFrame) -> DataFrame:
    return raw.where("srcid is not null and dstid is not null")


class _Day:
    """The tables of a folder and the day a job reports on."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.person, self.company = read_both(spark, source_dir)

    @cached_property
    def day(self) -> str:
        return latest_day(self.person, self.company) or NO_DAY

    def edges(self, day: str | None = None) -> DataFrame:
        return daily.day_edges(self.person, self.company, day or self.day)

    def typed(self, day: str | None = None) -> DataFrame:
        d = day or self.day
        return edge_ops.union_edges(edge_ops.parse_edges(scan_edges(self.person, d)),
                                    edge_ops.parse_edges(scan_edges(self.company, d)))

    def named_edges(self, day: str, *, positive: bool = False, companies_only: bool = False) -> DataFrame:
        """Resolved edges of ``day`` without rows that miss an id, which name no one.

        ``positive`` also leaves out rows whose ratio is NaN or not above 0, before one per stake is chosen.
        """
        tables = (self.company,) if companies_only else (self.person, self.company)
        typed = reduce(edge_ops.union_edges, (edge_ops.parse_edges(_named(scan_edges(t, day))) for t in tables))
        return edge_ops.resolve_parallel_edges(typed.where((F.col("ratio") > 0) & ~F.isnan("ratio")) if positive else typed)

    def runnable(self, *, named: bool = False) -> tuple[DataFrame, DataFrame]:
        """The days without malformed ratio text (``dt``), and their resolved edges."""
        tagged = self.tagged()
        listed = [(r["dt"],) for r in quality.runnable_days(tagged).where("dt is not null").orderBy("dt").collect()]
        days = self.spark.createDataFrame(listed, "dt string")
        return days, reports.daily_resolved_edges(_named(tagged) if named else tagged, days)

    def tagged(self) -> DataFrame:
        return tagged_union(self.person, self.company)

    def persons(self) -> DataFrame:
        return reports.person_ids(self.person, self.company, self.day)


# --- reading and typing edges -------------------------------------------------

def scan_person_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw person-to-company stake rows of the day, values untouched."""
    d = _Day(spark, source_dir)
    return scan_edges(d.person, d.day)


def scan_company_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw company-to-company stake rows of the day, values untouched."""
    d = _Day(spark, source_dir)
    return scan_edges(d.company, d.day)


def union_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both tables' raw rows of the day, concatenated with every repeat."""
    d = _Day(spark, source_dir)
    return edge_ops.union_edges(scan_edges(d.person, d.day), scan_edges(d.company, d.day))


def parse_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day's rows typed as ``src, dst, ratio``; malformed ratio text fails the job."""
    return _Day(spark, source_dir).typed()


def resolve_parallel_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day's edge set: one ``src, dst`` with the largest registered ratio."""
    return _Day(spark, source_dir).edges()


def graph_vertices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every id at either end of an edge of the day."""
    return edge_ops.graph_vertices(_Day(spark, source_dir).typed())


def vertex_degrees_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vertex: holdings and holders counted and summed over resolved edges."""
    return edge_ops.vertex_degrees(_Day(spark, source_dir).edges())


# --- look-through holdings ----------------------------------------------------

def direct_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-edge holdings of the day (via = target = the held company)."""
    return lookthrough.direct_holdings(_Day(spark, source_dir).edges())


def propagate_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-edge walks: each holder credited with its companies' direct stakes."""
    return lookthrough.propagate_holdings(_Day(spark, source_dir).edges())


def merge_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct stakes plus one propagation step: holdings over walks of one or two edges."""
    e = _Day(spark, source_dir).edges()
    return lookthrough.merge_holdings(lookthrough.direct_holdings(e), lookthrough.propagate_holdings(e))


def look_through_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look-through holdings of the day within five hops, split by the first held company."""
    return lookthrough.look_through(_Day(spark, source_dir).edges(), WALK_DEPTH)


def look_through_hops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look-through holdings over walks of up to eight edges."""
    return lookthrough.look_through(_Day(spark, source_dir).edges(), DEEP_WALK_DEPTH)


def total_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective stake per owner and company within five hops."""
    return lookthrough.total_holdings(_Day(spark, source_dir).edges(), WALK_DEPTH)


def holdings_by_hop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective stakes split by the number of holdings on the chain, one to five."""
    return lookthrough.holdings_by_hop(_Day(spark, source_dir).edges(), WALK_DEPTH)


def direct_vs_indirect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per owner and reachable company: direct stake, stake through intermediaries, total."""
    return lookthrough.direct_and_indirect(_Day(spark, source_dir).edges(), WALK_DEPTH)


def reachability_hops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per owner and reachable company: fewest holdings on a chain and the number of chains."""
    return lookthrough.reachability(_Day(spark, source_dir).edges(), WALK_DEPTH)


def circular_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vertices holding part of themselves through cycles or treasury shares."""
    return lookthrough.circular_holdings(_Day(spark, source_dir).edges(), WALK_DEPTH)


def holding_walks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ownership chain of one to five stakes with the product of its ratios."""
    return lookthrough.holding_walks(_Day(spark, source_dir).edges(), WALK_DEPTH)


def nest_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look-through holdings nested per owner as ``via -> target -> ratio``."""
    return nesting.nest_holdings(lookthrough.look_through(_Day(spark, source_dir).edges(), WALK_DEPTH))


def attach_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vertex with its direct-holdings map; an empty map when it holds nothing."""
    e = _Day(spark, source_dir).edges()
    return nesting.attach_to_vertices(edge_ops.graph_vertices(e), nesting.direct_holdings_map(e))


# --- control, groups and rings -------------------------------------------------

def company_control_job(spark: SparkSession, source_dir: str, day: str = REVIEW_DAY) -> DataFrame:
    """Who controls which company on ``day`` by majority, directly or jointly through others."""
    return control.company_control(_Day(spark, source_dir).named_edges(day))


def control_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ultimate control over companies gained and lost from each runnable day to the next."""
    d = _Day(spark, source_dir)
    days, edges = d.runnable(named=True)
    found = control.ultimate_control(control.company_control(edges, keys=("dt",)), [r["dt"] for r in days.collect()])
    return control.control_changes(found, days)


def corporate_groups_job(spark: SparkSession, source_dir: str, day: str = REVIEW_DAY) -> DataFrame:
    """Each company's group on ``day``: all companies joined by majority stakes between them."""
    return components.corporate_groups(_Day(spark, source_dir).named_edges(day, companies_only=True))


def ownership_rings_job(spark: SparkSession, source_dir: str, day: str = CHAIN_DAY) -> DataFrame:
    """Companies that own parts of one another in a circle on ``day``."""
    return components.ownership_rings(_Day(spark, source_dir).named_edges(day, positive=True, companies_only=True))


def related_companies_job(spark: SparkSession, source_dir: str, day: str = CHAIN_DAY) -> DataFrame:
    """Pairs of companies on ``day`` with a common holder of a quarter or more of both."""
    return reports.related_companies(lookthrough.total_holdings(_Day(spark, source_dir).named_edges(day)))


def strongest_chains_job(spark: SparkSession, source_dir: str, day: str = CHAIN_DAY) -> DataFrame:
    """The three ownership chains that carry most of each owner's stake in each company on ``day``."""
    return lookthrough.strongest_chains(_Day(spark, source_dir).named_edges(day, positive=True))


def converged_holdings_job(spark: SparkSession, source_dir: str, day: str = CHAIN_DAY) -> DataFrame:
    """Each owner's full stake on ``day`` over chains of any length; null where loops leave none."""
    return converged.converged_holdings(_Day(spark, source_dir).named_edges(day, positive=True))


# --- what changed stakes affect ---------------------------------------------------

def late_correction_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owners whose holdings of a runnable day rest on stakes corrected after it."""
    d = _Day(spark, source_dir)
    _, edges = d.runnable()
    late = quality.late_rows(d.tagged()).select(
        "dt", *(F.coalesce(old, F.lit(0).cast("bigint")).alias(new) for old, new in (("srcid", "src"), ("dstid", "dst"))))
    days = edges.select("dt").distinct()
    return impact.late_correction_impact(edges, late.join(F.broadcast(days), "dt", "left_semi"))


def refresh_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps ``eqg_out.current_holdings`` up to date through all runnable days."""
    days, edges = _Day(spark, source_dir).runnable()
    name = f"{OUTPUT_DB}.current_holdings"
    refresh.refresh_holdings(edges, [r["dt"] for r in days.collect()], name)
    return spark.table(name)


# --- reports on look-through results ------------------------------------------

def top_holders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each company's ten largest ultimate holders by total stake."""
    return reports.top_holders(lookthrough.total_holdings(_Day(spark, source_dir).edges()), TOP_K)


def ultimate_controllers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each company's largest ultimate holder, its lead over the next one, and majority flag."""
    return reports.ultimate_controllers(lookthrough.total_holdings(_Day(spark, source_dir).edges()))


def majority_holders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owners holding at least half of another company in total."""
    return reports.majority_holders(lookthrough.total_holdings(_Day(spark, source_dir).edges()), MAJORITY)


def person_ultimate_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look-through totals of natural persons only."""
    d = _Day(spark, source_dir)
    return reports.holdings_of(lookthrough.total_holdings(d.edges()), d.persons())


def company_holder_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company: ultimate holders, persons among them, direct holders, largest stake."""
    d = _Day(spark, source_dir)
    e = d.edges()
    return reports.company_holder_counts(lookthrough.total_holdings(e), d.persons(), e)


def holder_portfolio_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per owner: size and weight of its look-through portfolio."""
    e = _Day(spark, source_dir).edges()
    return reports.holder_portfolio_summary(lookthrough.look_through(e), lookthrough.total_holdings(e))


def zero_stake_holdings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look-through holdings whose stake is exactly zero."""
    return reports.zero_stake_holdings(lookthrough.look_through(_Day(spark, source_dir).edges()))


def company_subscribed_ratio_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per runnable day and company: summed direct stakes, flagged when above the whole."""
    tagged = _Day(spark, source_dir).tagged()
    return reports.company_subscribed_ratio(
        reports.daily_resolved_edges(tagged, quality.runnable_days(tagged)))


# --- day over day and history ---------------------------------------------------

def _two_days(d: "_Day") -> tuple[str, DataFrame]:
    before = _shift(d.day, -1)
    days = d.spark.createDataFrame([(before,), (d.day,)], "dt string")
    # Named in the filter, not only joined, so that the scans skip all other days.
    return before, reports.daily_resolved_edges(d.tagged().where(F.col("dt").isin(before, d.day)), days)


def holdings_day_over_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective stakes that appeared, disappeared or changed since the day before.

    Both days' totals come from one plan keyed by day.
    """
    d = _Day(spark, source_dir)
    before, edges = _two_days(d)
    totals = lookthrough.total_holdings(edges, keys=("dt",))
    return history.changes_between_days(totals, ["owner", "target"], before, d.day, rel_tol=1e-9)


def edge_changes_day_over_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stakes added, removed or changed since the day before."""
    d = _Day(spark, source_dir)
    before, edges = _two_days(d)
    return history.changes_between_days(edges, ["src", "dst"], before, d.day)


def stake_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of every stake over the runnable days."""
    tagged = _Day(spark, source_dir).tagged()
    days = quality.runnable_days(tagged)
    return history.stake_history(reports.daily_resolved_edges(tagged, days), days)


# --- data quality ----------------------------------------------------------------

def edge_ratio_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that break the daily job, written to ``eqg_out.invalid_edges`` and returned."""
    rows = quality.quarantine_rows(_Day(spark, source_dir).tagged())
    return spark.table(replace_table(rows, f"{OUTPUT_DB}.invalid_edges"))


def holdings_partition_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the rows that break the daily job by day and source, emptying repaired partitions."""
    d = _Day(spark, source_dir)
    name = f"{OUTPUT_DB}.edge_quarantine"
    publish.publish_quarantine(spark, d.person, d.company, name)
    return spark.table(name)


def partition_health_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and day: counts of each kind of dirt and whether the day can run."""
    return quality.partition_health(_Day(spark, source_dir).tagged())


def parallel_edge_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stakes registered several times on one day with different ratios."""
    return quality.parallel_edge_conflicts(_Day(spark, source_dir).tagged())


def late_rows_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows changed at the source after the snapshot day they sit in."""
    return quality.late_rows(_Day(spark, source_dir).tagged())


def epoch_ms_to_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table, snapshot day and UTC modification day."""
    return quality.modification_day_counts(_Day(spark, source_dir).tagged())


# --- day keys ---------------------------------------------------------------------

def _day_keys(d: _Day) -> DataFrame:
    return d.person.select("dt").unionByName(d.company.select("dt")).distinct().where(F.col("dt").isNotNull())


def shift_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day key shifted by -30, -1, 0, 1 and 7 days."""
    keys = _day_keys(_Day(spark, source_dir))
    shifted = keys.select("dt", F.explode(F.array(*[F.lit(s) for s in SHIFTS])).alias("days"))
    return shifted.select("dt", "days", dayf.shift_day("dt", F.col("days")).alias("shifted"))


def adjacent_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day key with the day before and the day after."""
    keys = _day_keys(_Day(spark, source_dir))
    return keys.select("dt", dayf.day_before("dt").alias("day_before"), dayf.day_after("dt").alias("day_after"))


def request_day_normalization_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run request's day read with calendar roll-over, and its neighbours."""
    requests = spark.read.parquet(os.path.join(source_dir, "run_requests.parquet"))
    day = dayf.lenient_day("dt")
    return requests.select("request_id", "dt", dayf.format_day(day).alias("day"),
                           dayf.format_day(F.date_sub(day, 1)).alias("day_before"),
                           dayf.format_day(F.date_add(day, 1)).alias("day_after"))


# --- tables -----------------------------------------------------------------------

def _specs(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, "table_specs.parquet"))


def table_spec_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each table request creates a table, changes nothing, or is rejected."""
    return publish.validate_specs(_specs(spark, source_dir)).select(
        "table_name", "requested_ms", "outcome", "reason")


def create_tables_from_specs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creates every valid requested table that is absent and describes its columns."""
    return publish.create_tables_from_specs(spark, _specs(spark, source_dir))


def create_partitioned_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creates the requested typed-edge table (twice; the second call is a no-op) and describes it."""
    name = "eqg.typed_edges"
    spec = (_specs(spark, source_dir).where(F.col("table_name") == name)
            .orderBy("requested_ms").limit(1).collect())
    if not spec:
        raise ValueError(f"no request for table {name}")
    spec = spec[0]
    fields = [TableField(f["name"], f["typee"], f["comment"], bool(f["is_partition"])) for f in spec["fields"]]
    for _ in range(2):
        create_partitioned_table(spark, name, fields, spec["table_comment"], spec["lifecycle"])
    return describe_table(spark, name)


def _typed_person(d: _Day, day: str) -> DataFrame:
    return edge_ops.parse_edges(scan_edges(d.person, day))


def overwrite_partition_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads three days of person edges by day, then replaces two partitions (one with nothing)."""
    d = _Day(spark, source_dir)
    name = f"{OUTPUT_DB}.person_edges_by_day"
    create_partitioned_table(spark, name, [
        TableField("src", "bigint"), TableField("dst", "bigint"), TableField("ratio", "double"),
        TableField("dt", "string", is_partition=True)])
    for offset in (-2, -1, 0):
        day = _shift(d.day, offset)
        overwrite_partition(_typed_person(d, day), name, [day])
    overwrite_partition(edge_ops.resolve_parallel_edges(_typed_person(d, d.day)), name, [d.day])
    yesterday = _shift(d.day, -1)
    overwrite_partition(_typed_person(d, yesterday).limit(0), name, [yesterday])
    return spark.table(name)


def overwrite_multilevel_partition_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads two days of both tables by day and kind, then replaces one leaf partition."""
    d = _Day(spark, source_dir)
    name = f"{OUTPUT_DB}.typed_edges_by_kind"
    create_partitioned_table(spark, name, [
        TableField("src", "bigint"), TableField("dst", "bigint"), TableField("ratio", "double"),
        TableField("dt", "string", is_partition=True), TableField("kind", "string", is_partition=True)])
    for offset in (-1, 0):
        day = _shift(d.day, offset)
        for kind, table in ((PERSON, d.person), (COMPANY, d.company)):
            overwrite_partition(edge_ops.parse_edges(scan_edges(table, day)), name, [day, kind])
    resolved = edge_ops.resolve_parallel_edges(edge_ops.parse_edges(scan_edges(d.company, d.day)))
    overwrite_partition(resolved, name, [d.day, COMPANY])
    return spark.table(name)


def align_to_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the day's raw person rows into a table declared in another column order."""
    d = _Day(spark, source_dir)
    name = f"{OUTPUT_DB}.raw_person_edges"
    create_partitioned_table(spark, name, [
        TableField("stock_ratio", "string"), TableField("srcid", "bigint"), TableField("dstid", "bigint"),
        TableField("dt", "string", is_partition=True)])
    rows = d.person.where(F.col("dt") == F.lit(d.day))
    overwrite_partition(align_to_table(rows, spark, name), name, [d.day])
    return spark.table(name).where(F.col("dt") == F.lit(d.day))


def publish_holdings_partition_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes look-through holdings of the day before and of the day (twice) as partitions."""
    d = _Day(spark, source_dir)
    name = f"{OUTPUT_DB}.lookthrough_holdings"
    for day in (_shift(d.day, -1), d.day, d.day):
        with releasing():
            publish.publish_partition(lookthrough.look_through(d.edges(day)), name, [day],
                                      publish.HOLDINGS_FIELDS, "look-through holdings by day")
    return spark.table(name)


def publish_typed_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes typed edges of every day and kind; partitions with malformed text are skipped."""
    d = _Day(spark, source_dir)
    name = f"{OUTPUT_DB}.typed_edges"
    publish.publish_typed_edges(spark, d.person, d.company, name)
    return spark.table(name)


# --- the daily job and its drivers -------------------------------------------------

def ownership_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily job for the day: writes ``own_snapshot_<day>`` and returns it."""
    d = _Day(spark, source_dir)
    return spark.table(daily.run_snapshot(spark, d.person, d.company, d.day))


def save_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the day's snapshot table twice; the second write replaces the first."""
    d = _Day(spark, source_dir)
    with releasing():
        snapshot = written(daily.ownership_snapshot(d.person, d.company, d.day))
        for _ in range(2):
            name = save_snapshot(snapshot, daily.SNAPSHOT_PREFIX, d.day)
    return spark.table(name)


def ownership_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the daily job for every day present (resuming current tables); flat rows of all days."""
    d = _Day(spark, source_dir)
    return daily.backfill(spark, d.person, d.company).holdings(spark)


def load_run_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the edge publication and the backfill over all days and reports each unit of work."""
    d = _Day(spark, source_dir)
    return loads.run_loads(spark, d.person, d.company, f"{OUTPUT_DB}.typed_edges", f"{OUTPUT_DB}.load_report")


def scheduled_runs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Executes the submitted run requests and reports each one's outcome."""
    d = _Day(spark, source_dir)
    requests = spark.read.parquet(os.path.join(source_dir, "run_requests.parquet"))
    return daily.run_requests(spark, requests, d.person, d.company)


def edge_ingest_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams both tables into typed edges and a quarantine; returns the typed edges.

    Each run reads the tables from the start into a fresh folder of the
    session's shared folder. To resume a stream, call ``start_edge_ingest`` with
    folders of your own.
    """
    base = shared_folder(spark, "edge_ingest", unique=True)
    sources = {PERSON: holdings_path(source_dir, PERSON), COMPANY: holdings_path(source_dir, COMPANY)}
    run = ingest.start_edge_ingest(spark, sources, os.path.join(base, "typed"),
                                   os.path.join(base, "quarantine"), os.path.join(base, "checkpoint"))
    run.await_termination()
    return ingest.read_ingested(spark, os.path.join(base, "typed"))


def resolved_edges_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams both tables and keeps each stake's valid ratio; returns the state after all rows."""
    base = shared_folder(spark, "edge_resolution", unique=True)
    sources = {PERSON: holdings_path(source_dir, PERSON), COMPANY: holdings_path(source_dir, COMPANY)}
    changes = os.path.join(base, "changes")
    resolve.start_edge_resolution(spark, sources, changes, os.path.join(base, "quarantine"),
                                  os.path.join(base, "checkpoint")).await_termination()
    return resolve.read_resolved(spark, changes)
