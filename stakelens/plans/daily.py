"""The daily look-through job and the runners that apply it to many days.

``ownership_snapshot`` reads one day of both holdings tables, types and
resolves the edges, computes look-through holdings within ``max_hops`` and
nests them per vertex; ``run_snapshot`` writes that as ``<prefix>_<day>``.
``backfill`` runs every day present, resumable after a stop, and
``run_requests`` executes submitted run requests after validating them.
The loops here iterate over days or requests (small control lists); every
day's work is one distributed Spark job.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakelens.functions.days import strict_day
from stakelens.functions.ratio import ratio_text_is_malformed
from stakelens.operators.edges import graph_vertices, parse_edges, resolve_parallel_edges, union_edges
from stakelens.operators.lookthrough import DEFAULT_HOPS, look_through
from stakelens.operators.nesting import NESTED_TYPE, attach_to_vertices, flatten_nested, nest_holdings
from stakelens.operators.tables import (
    quote_table,
    save_snapshot,
    sql_string,
    table_property,
)
from stakelens.session import discard, releasing, written
from stakelens.sources.holdings import scan_edges, tagged_union

log = logging.getLogger(__name__)

SNAPSHOT_PREFIX = "own_snapshot"
FINGERPRINT_KEY = "stakelens.input_fingerprint"
SNAPSHOT_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("values", NESTED_TYPE)])


def day_edges(person: DataFrame, company: DataFrame, day: str, *,
              null_ids: str = "zero") -> DataFrame:
    """Resolved edges of one day from both tables: one ``src, dst, ratio`` per stake."""
    raw = union_edges(parse_edges(scan_edges(person, day), null_ids=null_ids),
                      parse_edges(scan_edges(company, day), null_ids=null_ids))
    return resolve_parallel_edges(raw)


def ownership_snapshot(person: DataFrame, company: DataFrame, day: str, *,
                       max_hops: int = DEFAULT_HOPS, null_ids: str = "zero") -> DataFrame:
    """Every vertex of ``day`` with its nested look-through holdings (``id, values``).

    A vertex that holds nothing gets an empty map. Malformed ratio text makes
    the query fail.
    """
    edges = day_edges(person, company, day, null_ids=null_ids)
    holdings = look_through(edges, max_hops, by_stake=True)
    return attach_to_vertices(graph_vertices(edges), nest_holdings(holdings))


def run_snapshot(spark: SparkSession, person: DataFrame, company: DataFrame, day: str, *,
                 prefix: str = SNAPSHOT_PREFIX, max_hops: int = DEFAULT_HOPS,
                 fingerprint: str | None = None, counted: Observation | None = None) -> str:
    """Computes and writes ``<prefix>_<day>``, replacing an earlier table; returns its name.

    ``fingerprint`` (of the day's input, from ``day_fingerprints``, which also
    screens for malformed text) is stored on the table once the data is
    written, so a later run can tell a complete, current table. Without it
    the day is screened here first. ``counted`` gets the number of ``rows`` written.
    """
    if fingerprint is None:
        malformed = malformed_rows_on(person, company, day)
        if malformed:
            raise ValueError(f"{malformed} row(s) of {day} have malformed ratio text; nothing written")
    props = {FINGERPRINT_KEY: f"{fingerprint}/hops={max_hops}"} if fingerprint else None
    with releasing():
        snapshot = ownership_snapshot(person, company, day, max_hops=max_hops)
        if counted is not None:
            snapshot = snapshot.observe(counted, F.count("*").alias("rows"))
        return save_snapshot(snapshot, prefix, day, properties=props)


def malformed_rows_on(person: DataFrame, company: DataFrame, day: str) -> int:
    """Rows of ``day`` with malformed ratio text, counted before anything is written.

    Replacing a table drops the old one first, so a day that would fail is
    refused up front and an earlier good table stays in place.
    """
    ratios = scan_edges(person, day).unionByName(scan_edges(company, day))
    return ratios.where(ratio_text_is_malformed("stock_ratio")).count()


def day_fingerprints(person: DataFrame, company: DataFrame) -> dict[str, tuple[str, int]]:
    """Per day: an order-independent content hash of both tables' rows and the malformed count.

    One aggregate over the raw tables; the result has one row per day.
    """
    tagged = tagged_union(person, company)
    rows = (tagged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("kind", "srcid", "dstid", "stock_ratio").cast("decimal(38,0)")).alias("h"),
        F.sum(ratio_text_is_malformed("stock_ratio").cast("int")).alias("bad"))
        .where(F.col("dt").isNotNull()).collect())
    return {r["dt"]: (f"{r['n']}:{r['h']}", int(r["bad"])) for r in rows}


def snapshot_is_current(spark: SparkSession, table: str, fingerprint: str, max_hops: int) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    return table_property(spark, table, FINGERPRINT_KEY) == f"{fingerprint}/hops={max_hops}"


@dataclass
class BackfillResult:
    """Outcome of a backfill: written tables, days skipped as current, failed days with causes, rows per table."""

    written: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    failed: dict[str, str] = field(default_factory=dict)
    tables: dict[str, str] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)

    def holdings(self, spark: SparkSession) -> DataFrame:
        """Flat look-through rows of every day that ran, with its ``dt``."""
        parts = [flatten_nested(spark.table(t)).select(F.lit(d).alias("dt"), "owner", "via", "target", "ratio")
                 for d, t in sorted(self.tables.items())]
        if not parts:
            return spark.createDataFrame([], "dt string, owner bigint, via bigint, target bigint, ratio double")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def list_by_day(spark: SparkSession, tables: dict[str, str], prefix: str = SNAPSHOT_PREFIX) -> None:
    """Makes ``<prefix>_by_day`` a view of the given day's tables (day to name) as ``id, values, dt``.

    The rows stay in the tables of their days, so they take no further disk.
    """
    if not tables:
        return
    name = f"{prefix}_by_day"
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {quote_table(name)}")
    parts = [f"SELECT id, values, {sql_string(day)} AS dt FROM {quote_table(table)}" for day, table in sorted(tables.items())]
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table(name)} AS " + " UNION ALL ".join(parts))


def backfill(spark: SparkSession, person: DataFrame, company: DataFrame, *,
             prefix: str = SNAPSHOT_PREFIX, max_hops: int = DEFAULT_HOPS,
             resume: bool = True) -> BackfillResult:
    """Runs the snapshot job for every day present in either table.

    A day with malformed ratio text gets no table, also where an earlier run
    had written one, and is reported as failed; the others still run. Days are computed one
    after another, each straight into its table ``<prefix>_<day>``, so that disk
    holds the intermediate rows of one day at a time. ``<prefix>_by_day`` is a
    view of all of them. With ``resume``, a
    day whose table already carries the fingerprint of the current input is
    not recomputed, so a restart after a stop continues where it left off and
    ends with the same tables. Any other error stops the job.
    """
    result = BackfillResult()
    fingerprints = day_fingerprints(person, company)
    pending: list[str] = []
    for day, (fingerprint, malformed) in sorted(fingerprints.items()):
        if malformed:
            result.failed[day] = f"{malformed} row(s) with malformed ratio text"
            log.warning("day %s not run: %s", day, result.failed[day])
            spark.sql(f"DROP TABLE IF EXISTS {quote_table(f'{prefix}_{day}')}")
        elif resume and snapshot_is_current(spark, f"{prefix}_{day}", fingerprint, max_hops):
            result.skipped.append(day)
            result.tables[day] = f"{prefix}_{day}"
            result.rows[day] = spark.table(result.tables[day]).count()
        else:
            pending.append(day)
    for day in pending:
        counted = Observation()
        result.tables[day] = run_snapshot(spark, person, company, day, prefix=prefix, max_hops=max_hops,
                                          fingerprint=fingerprints[day][0], counted=counted)
        result.rows[day] = counted.get["rows"]
        result.written.append(day)
    list_by_day(spark, result.tables, prefix)
    return result


def validate_requests(requests: DataFrame) -> DataFrame:
    """Adds ``day`` (the requested day, or null when the request is rejected).

    Accepted: ``dt`` is exactly eight ASCII digits naming a real day (no
    trimming, no roll-over) and ``test`` and ``version`` are present and
    not empty. ``degree`` is not used.
    """
    present = [F.col(c).isNotNull() & (F.length(c) > 0) for c in ("test", "version")]
    ok = strict_day("dt").isNotNull() & present[0] & present[1]
    return requests.withColumn("day", F.when(ok, F.col("dt")))


def run_requests(spark: SparkSession, requests: DataFrame, person: DataFrame, company: DataFrame, *,
                 prefix: str = SNAPSHOT_PREFIX, max_hops: int = DEFAULT_HOPS) -> DataFrame:
    """Executes run requests in submission order; one ``request_id, day, status`` row each.

    Status is ``rejected`` for invalid arguments, ``failed`` when the day has
    malformed ratio text, else ``written``; any other error stops the job. Every accepted
    request rewrites ``<prefix>_<day>``, so the table ends as the last run's. Days are
    computed one at a time, and once each: a day that is requested again gets the
    rows of its own table anew, by way of a copy that is removed at once. A day
    without any rows is written as an empty table.
    """
    checked = validate_requests(requests).select("request_id", "requested_ms", "day").collect()
    asked = sorted({r["day"] for r in checked if r["day"] is not None})
    fingerprints = day_fingerprints(*(t.where(F.col("dt").isin(asked)) for t in (person, company)))
    done: set[str] = set()
    outcome: list[tuple[int, str | None, str]] = []
    for r in sorted(checked, key=lambda r: (r["requested_ms"], r["request_id"])):
        day = r["day"]
        if day is None:
            outcome.append((r["request_id"], None, "rejected"))
            continue
        fingerprint, malformed = fingerprints.get(day, (None, 0))
        if malformed:
            outcome.append((r["request_id"], day, "failed"))
            continue
        if fingerprint is None:
            save_snapshot(spark.createDataFrame([], SNAPSHOT_SCHEMA), prefix, day)
        elif day in done:
            copy = written(spark.table(f"{prefix}_{day}"))
            save_snapshot(copy, prefix, day, properties={FINGERPRINT_KEY: f"{fingerprint}/hops={max_hops}"})
            discard(copy)
        else:
            run_snapshot(spark, person, company, day, prefix=prefix, max_hops=max_hops, fingerprint=fingerprint)
            done.add(day)
        outcome.append((r["request_id"], day, "written"))
    return spark.createDataFrame(outcome, "request_id bigint, day string, status string")
