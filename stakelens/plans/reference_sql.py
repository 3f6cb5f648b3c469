"""Reference SQL for the jobs, for DuckDB over the same tables.

Each constant states in plain SQL what one job returns, computed a different
way: look-through figures by enumerating walks with a recursive CTE rather
than by aggregating per round. The tables are expected as views named
``person_holdings``, ``company_holdings``, ``table_specs`` and
``run_requests``. Tests run both sides on small tables and compare.
Jobs whose result is a map column or depends on catalog state have no entry.
"""

from __future__ import annotations

# Accepted ratio text (RE2 syntax). DuckDB reads no hexadecimal numbers, so their values have no SQL here.
_RATIO_OK = r"""regexp_full_match(stock_ratio, '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[dDfF]?)[\x00-\x20]*')"""
_RATIO = r"""CASE WHEN stock_ratio IS NULL THEN 0.0
  ELSE TRY_CAST(regexp_replace(stock_ratio, '^[\x00-\x20]+|[dDfF]?[\x00-\x20]*$', '', 'g') AS DOUBLE) END"""
_MALFORMED = f"(stock_ratio IS NOT NULL AND NOT {_RATIO_OK})"
_TAGGED = """tagged AS (
  SELECT 'person' AS kind, srcid, dstid, stock_ratio, gmt_modified, dt FROM person_holdings
  UNION ALL
  SELECT 'company', srcid, dstid, stock_ratio, gmt_modified, dt FROM company_holdings)"""
_DAY = """day AS (SELECT max(dt) AS d FROM tagged)"""
_PREV = """prev AS (SELECT strftime(strptime(d, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS d FROM day)"""


def _edges(name: str, day: str) -> str:
    return f"""{name} AS (
  SELECT coalesce(srcid, 0) AS src, coalesce(dstid, 0) AS dst, max({_RATIO}) AS ratio
  FROM tagged WHERE dt = (SELECT d FROM {day}) GROUP BY 1, 2)"""


def _walks(depth: int, edges: str = "e") -> str:
    return f"""w(owner, via, target, ratio, hops) AS (
  SELECT src, dst, dst, ratio, 1 FROM {edges}
  UNION ALL
  SELECT w.owner, w.via, x.dst, w.ratio * x.ratio, w.hops + 1
  FROM w JOIN {edges} x ON x.src = w.target WHERE w.hops < {depth})"""


def _with(*ctes: str, recursive: bool = False) -> str:
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",\n".join(ctes) + "\n"


_BASE = (_TAGGED, _DAY, _edges("e", "day"))
_WALKS5 = _with(*_BASE, _walks(5), recursive=True)
_TOTALS5 = _with(*_BASE, _walks(5), "t AS (SELECT owner, target, sum(ratio) AS ratio FROM w GROUP BY 1, 2)",
                 recursive=True)

SCAN_PERSON_EDGES = _with(_TAGGED, _DAY) + \
    "SELECT srcid, dstid, stock_ratio FROM person_holdings WHERE dt = (SELECT d FROM day)"
SCAN_COMPANY_EDGES = _with(_TAGGED, _DAY) + \
    "SELECT srcid, dstid, stock_ratio FROM company_holdings WHERE dt = (SELECT d FROM day)"
UNION_EDGES = _with(_TAGGED, _DAY) + \
    "SELECT srcid, dstid, stock_ratio FROM tagged WHERE dt = (SELECT d FROM day)"
PARSE_EDGES = _with(_TAGGED, _DAY) + \
    f"SELECT coalesce(srcid, 0) AS src, coalesce(dstid, 0) AS dst, {_RATIO} AS ratio FROM tagged " \
    "WHERE dt = (SELECT d FROM day)"
RESOLVE_PARALLEL_EDGES = _with(*_BASE) + "SELECT src, dst, ratio FROM e"
GRAPH_VERTICES = _with(*_BASE) + "SELECT src AS id FROM e UNION SELECT dst FROM e"
VERTEX_DEGREES = _with(*_BASE) + """SELECT v.id,
  (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree,
  (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
  coalesce((SELECT sum(ratio) FROM e WHERE e.src = v.id), 0.0) AS out_ratio,
  coalesce((SELECT sum(ratio) FROM e WHERE e.dst = v.id), 0.0) AS in_ratio
FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) v"""
DIRECT_HOLDINGS = _with(*_BASE) + "SELECT src AS owner, dst AS via, dst AS target, ratio FROM e"
PROPAGATE_HOLDINGS = _with(*_BASE) + """SELECT a.src AS owner, a.dst AS via, b.dst AS target, a.ratio * b.ratio AS ratio
FROM e a JOIN e b ON b.src = a.dst"""
MERGE_HOLDINGS = _with(*_BASE, _walks(2), recursive=True) + \
    "SELECT owner, via, target, sum(ratio) AS ratio FROM w GROUP BY 1, 2, 3"
LOOK_THROUGH = _WALKS5 + "SELECT owner, via, target, sum(ratio) AS ratio FROM w GROUP BY 1, 2, 3"
TOTAL_HOLDINGS = _TOTALS5 + "SELECT owner, target, ratio FROM t"
HOLDINGS_BY_HOP = _WALKS5 + "SELECT owner, target, hops, sum(ratio) AS ratio FROM w GROUP BY 1, 2, 3"
DIRECT_VS_INDIRECT = _WALKS5 + """SELECT owner, target,
  bool_or(hops = 1) AS has_direct,
  coalesce(sum(ratio) FILTER (WHERE hops = 1), 0.0) AS direct_ratio,
  coalesce(sum(ratio) FILTER (WHERE hops > 1), 0.0) AS indirect_ratio,
  sum(ratio) AS total_ratio
FROM w GROUP BY 1, 2"""
REACHABILITY_HOPS = _WALKS5 + \
    "SELECT owner, target, min(hops) AS min_hops, count(*) AS walks FROM w GROUP BY 1, 2"
CIRCULAR_HOLDINGS = _WALKS5 + """SELECT owner AS id, sum(ratio) AS self_ratio, min(hops) AS min_hops
FROM w WHERE owner = target GROUP BY 1"""
HOLDING_WALKS = _with(*_BASE, """p(owner, path, last, ratio) AS (
  SELECT src, [dst], dst, ratio FROM e
  UNION ALL
  SELECT p.owner, list_append(p.path, x.dst), x.dst, p.ratio * x.ratio
  FROM p JOIN e x ON x.src = p.last WHERE len(p.path) < 5)""", recursive=True) + \
    "SELECT owner, path, len(path) AS hops, ratio FROM p"
TOP_HOLDERS = _TOTALS5 + """SELECT target, rank, owner, ratio FROM (
  SELECT target, owner, ratio,
         row_number() OVER (PARTITION BY target ORDER BY CASE WHEN ratio = 0 OR isnan(ratio) THEN ratio
           ELSE round(ratio / pow(10, floor(log10(abs(ratio)))), 11) * pow(10, floor(log10(abs(ratio)))) END DESC,
           owner) AS rank
  FROM t WHERE owner <> target) WHERE rank <= 10"""
ULTIMATE_CONTROLLERS = _TOTALS5 + """, ranked AS (
  SELECT target, owner, ratio,
         row_number() OVER (PARTITION BY target ORDER BY CASE WHEN ratio = 0 OR isnan(ratio) THEN ratio
           ELSE round(ratio / pow(10, floor(log10(abs(ratio)))), 11) * pow(10, floor(log10(abs(ratio)))) END DESC,
           owner) AS rank
  FROM t WHERE owner <> target)
SELECT target, max(owner) FILTER (WHERE rank = 1) AS controller, max(ratio) FILTER (WHERE rank = 1) AS ratio,
  max(ratio) FILTER (WHERE rank = 2) AS runner_up_ratio,
  max(ratio) FILTER (WHERE rank = 1) - coalesce(max(ratio) FILTER (WHERE rank = 2), 0.0) AS margin,
  max(ratio) FILTER (WHERE rank = 1) >= 0.5 AS majority
FROM ranked GROUP BY target"""
MAJORITY_HOLDERS = _TOTALS5 + "SELECT owner, target, ratio FROM t WHERE owner <> target AND ratio >= 0.5"
_PERSONS = """persons AS (
  SELECT DISTINCT srcid AS owner FROM person_holdings WHERE dt = (SELECT d FROM day) AND srcid IS NOT NULL
  EXCEPT
  SELECT srcid FROM company_holdings WHERE dt = (SELECT d FROM day))"""
PERSON_ULTIMATE_HOLDINGS = _with(*_BASE, _walks(5),
                                 "t AS (SELECT owner, target, sum(ratio) AS ratio FROM w GROUP BY 1, 2)",
                                 _PERSONS, recursive=True) + \
    "SELECT owner, target, ratio FROM t WHERE owner IN (SELECT owner FROM persons)"
COMPANY_HOLDER_COUNTS = _with(*_BASE, _walks(5),
                              "t AS (SELECT owner, target, sum(ratio) AS ratio FROM w GROUP BY 1, 2)",
                              _PERSONS, recursive=True) + """SELECT target,
  count(*) AS holders,
  count(*) FILTER (WHERE owner IN (SELECT owner FROM persons)) AS person_holders,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e WHERE e.src = t.owner AND e.dst = t.target)) AS direct_holders,
  max(ratio) AS max_ratio
FROM t WHERE owner <> target GROUP BY target"""
HOLDER_PORTFOLIO_SUMMARY = _with(*_BASE, _walks(5),
                                 "lt AS (SELECT owner, via, target, sum(ratio) AS ratio FROM w GROUP BY 1, 2, 3)",
                                 "t AS (SELECT owner, target, sum(ratio) AS ratio FROM w GROUP BY 1, 2)",
                                 recursive=True) + """SELECT l.owner, l.vias, t2.targets, l.rows, t2.total_ratio, t2.max_ratio
FROM (SELECT owner, count(DISTINCT via) AS vias, count(*) AS rows FROM lt GROUP BY owner) l
JOIN (SELECT owner, count(*) AS targets,
             coalesce(sum(ratio) FILTER (WHERE owner <> target), 0.0) AS total_ratio,
             max(ratio) FILTER (WHERE owner <> target) AS max_ratio
      FROM t GROUP BY owner) t2 ON t2.owner = l.owner"""
ZERO_STAKE_HOLDINGS = _WALKS5 + """SELECT owner, via, target FROM w GROUP BY 1, 2, 3 HAVING sum(ratio) = 0.0"""
_RUNNABLE = f"""runnable AS (
  SELECT dt FROM tagged WHERE dt IS NOT NULL GROUP BY dt HAVING count(*) FILTER (WHERE {_MALFORMED}) = 0)"""
_DAILY = f"""de AS (
  SELECT dt, coalesce(srcid, 0) AS src, coalesce(dstid, 0) AS dst, max({_RATIO}) AS ratio
  FROM tagged WHERE dt IN (SELECT dt FROM runnable) GROUP BY 1, 2, 3)"""
COMPANY_SUBSCRIBED_RATIO = _with(_TAGGED, _RUNNABLE, _DAILY) + """SELECT dt, dst AS company, count(*) AS holders,
  sum(ratio) AS subscribed, sum(ratio) > 1 + 1e-9 AS over
FROM de GROUP BY 1, 2"""
HOLDINGS_DAY_OVER_DAY = _with(_TAGGED, _DAY, _PREV, _edges("ea", "day"), _edges("eb", "prev"),
                              """wa(owner, target, ratio, hops) AS (
  SELECT src, dst, ratio, 1 FROM ea
  UNION ALL SELECT wa.owner, x.dst, wa.ratio * x.ratio, wa.hops + 1
  FROM wa JOIN ea x ON x.src = wa.target WHERE wa.hops < 5)""", """wb(owner, target, ratio, hops) AS (
  SELECT src, dst, ratio, 1 FROM eb
  UNION ALL SELECT wb.owner, x.dst, wb.ratio * x.ratio, wb.hops + 1
  FROM wb JOIN eb x ON x.src = wb.target WHERE wb.hops < 5)""",
                              "ta AS (SELECT owner, target, sum(ratio) AS ratio FROM wa GROUP BY 1, 2)",
                              "tb AS (SELECT owner, target, sum(ratio) AS ratio FROM wb GROUP BY 1, 2)",
                              recursive=True) + """SELECT coalesce(tb.owner, ta.owner) AS owner, coalesce(tb.target, ta.target) AS target,
  tb.ratio AS ratio_before, ta.ratio AS ratio_after,
  CASE WHEN tb.owner IS NULL THEN 'added' WHEN ta.owner IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM tb FULL OUTER JOIN ta ON tb.owner = ta.owner AND tb.target = ta.target
WHERE tb.owner IS NULL OR ta.owner IS NULL
   OR abs(ta.ratio - tb.ratio) > 1e-9 * greatest(abs(ta.ratio), abs(tb.ratio))"""
EDGE_CHANGES_DAY_OVER_DAY = _with(_TAGGED, _DAY, _PREV, _edges("ea", "day"), _edges("eb", "prev")) + \
    """SELECT coalesce(eb.src, ea.src) AS src, coalesce(eb.dst, ea.dst) AS dst,
  eb.ratio AS ratio_before, ea.ratio AS ratio_after,
  CASE WHEN eb.src IS NULL THEN 'added' WHEN ea.src IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM eb FULL OUTER JOIN ea ON eb.src = ea.src AND eb.dst = ea.dst
WHERE eb.src IS NULL OR ea.src IS NULL OR eb.ratio <> ea.ratio"""
STAKE_HISTORY = _with(_TAGGED, _RUNNABLE, _DAILY,
                      "days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS n FROM runnable)") + \
    """SELECT src, dst, min(dt) AS valid_from, max(dt) AS valid_to, count(*) AS days, ratio
FROM (SELECT de.*, days.n - row_number() OVER (PARTITION BY src, dst, ratio ORDER BY days.n) AS island
      FROM de JOIN days USING (dt))
GROUP BY src, dst, ratio, island"""
EDGE_RATIO_VALIDATION = _with(_TAGGED) + f"""SELECT kind, dt, srcid, dstid, stock_ratio, gmt_modified,
  CASE WHEN {_MALFORMED} THEN 'malformed_ratio' ELSE 'null_id' END AS reason
FROM tagged WHERE {_MALFORMED} OR srcid IS NULL OR dstid IS NULL"""
_MODIFIED_DAY = "strftime(DATE '1970-01-01' + CAST(floor(gmt_modified / 86400000) AS INTEGER), '%Y%m%d')"
PARTITION_HEALTH = _with(_TAGGED) + f"""SELECT kind, dt, count(*) AS rows,
  count(*) FILTER (WHERE stock_ratio IS NULL) AS null_ratio,
  count(*) FILTER (WHERE {_MALFORMED}) AS malformed,
  count(*) FILTER (WHERE srcid IS NULL OR dstid IS NULL) AS null_id,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT srcid, dstid, stock_ratio, gmt_modified
                                    FROM tagged x WHERE x.kind = g.kind AND x.dt = g.dt)) AS repeated,
  count(*) FILTER (WHERE {_MODIFIED_DAY} > dt) AS late,
  (SELECT count(*) FILTER (WHERE {_MALFORMED}) FROM tagged y WHERE y.dt = g.dt) = 0 AS runnable
FROM tagged g GROUP BY kind, dt"""
PARALLEL_EDGE_CONFLICTS = _with(_TAGGED) + f"""SELECT dt, src, dst, count(*) AS rows, count(DISTINCT ratio) AS distinct_ratios,
  min(ratio) AS min_ratio, max(ratio) AS kept_ratio
FROM (SELECT dt, coalesce(srcid, 0) AS src, coalesce(dstid, 0) AS dst, {_RATIO} AS ratio
      FROM tagged WHERE NOT {_MALFORMED})
GROUP BY 1, 2, 3 HAVING count(DISTINCT ratio) >= 2"""
LATE_ROWS_REPORT = _with(_TAGGED) + f"""SELECT kind, dt, srcid, dstid, stock_ratio, gmt_modified, modified_day,
  CAST(datediff('day', strptime(dt, '%Y%m%d'), strptime(modified_day, '%Y%m%d')) AS INTEGER) AS days_late
FROM (SELECT *, {_MODIFIED_DAY} AS modified_day FROM tagged)
WHERE modified_day > dt"""
EPOCH_MS_TO_DAY = _with(_TAGGED) + f"""SELECT kind, dt, {_MODIFIED_DAY} AS modified_day, count(*) AS rows
FROM tagged GROUP BY 1, 2, 3"""
_DAY_KEYS = "keys AS (SELECT DISTINCT dt FROM tagged WHERE dt IS NOT NULL)"
SHIFT_DAY = _with(_TAGGED, _DAY_KEYS) + """SELECT dt, s AS days,
  strftime(strptime(dt, '%Y%m%d') + to_days(s), '%Y%m%d') AS shifted
FROM keys, (SELECT unnest([-30, -1, 0, 1, 7]) AS s)"""
ADJACENT_DAYS = _with(_TAGGED, _DAY_KEYS) + """SELECT dt,
  strftime(strptime(dt, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS day_before,
  strftime(strptime(dt, '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d') AS day_after
FROM keys"""
REQUEST_DAY_NORMALIZATION = """WITH n AS (
  SELECT request_id, dt,
    CASE WHEN regexp_full_match(dt, '[0-9]{8}') THEN
      make_date(CAST(substr(dt, 1, 4) AS INTEGER), 1, 1)
        + to_months(CAST(substr(dt, 5, 2) AS INTEGER) - 1)
        + to_days(CAST(substr(dt, 7, 2) AS INTEGER) - 1)
    END AS d
  FROM run_requests)
SELECT request_id, dt, strftime(d, '%Y%m%d') AS day,
  strftime(d - INTERVAL 1 DAY, '%Y%m%d') AS day_before, strftime(d + INTERVAL 1 DAY, '%Y%m%d') AS day_after
FROM n"""
_SPEC_CHECK = """checked AS (
  SELECT table_name, requested_ms, fields, table_comment, lifecycle,
    CASE WHEN NOT coalesce(list_bool_or([NOT coalesce(f.is_partition, false) FOR f IN fields]), false)
           THEN 'no_data_column'
         WHEN len(list_distinct([lower(f.name) FOR f IN fields])) < len(fields) THEN 'duplicate_column'
    END AS reason
  FROM table_specs),
judged AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN 'rejected'
    WHEN coalesce(max(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) OVER (
           PARTITION BY lower(table_name) ORDER BY requested_ms
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 THEN 'exists'
    ELSE 'created' END AS outcome
  FROM checked)"""
TABLE_SPEC_VALIDATION = _with(_SPEC_CHECK) + "SELECT table_name, requested_ms, outcome, reason FROM judged"
_DESCRIBE = """SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY part, ord) AS INTEGER) AS position,
  f.name AS column_name, lower(replace(f.typee, ' ', '')) AS data_type, f.comment AS column_comment,
  part AS is_partition, table_comment, lifecycle
FROM (SELECT table_name, table_comment, lifecycle, unnest(fields) AS f,
             unnest(range(len(fields))) AS ord, unnest([coalesce(x.is_partition, false) FOR x IN fields]) AS part
      FROM created)"""
CREATE_TABLES_FROM_SPECS = _with(_SPEC_CHECK, "created AS (SELECT * FROM judged WHERE outcome = 'created')") + \
    _DESCRIBE
CREATE_PARTITIONED_TABLE = _with("""created AS (
  SELECT * FROM table_specs WHERE table_name = 'eqg.typed_edges' ORDER BY requested_ms LIMIT 1)""") + _DESCRIBE
_TYPED_ALL = f"""typed AS (
  SELECT coalesce(srcid, 0) AS src, coalesce(dstid, 0) AS dst, {_RATIO} AS ratio, dt, kind,
         {_MALFORMED} AS bad
  FROM tagged WHERE dt IS NOT NULL)"""
OVERWRITE_PARTITION = _with(_TAGGED, _DAY, _TYPED_ALL) + """SELECT src, dst, ratio, dt FROM typed
WHERE kind = 'person' AND dt = strftime(strptime((SELECT d FROM day), '%Y%m%d') - INTERVAL 2 DAY, '%Y%m%d')
UNION ALL
SELECT src, dst, max(ratio), dt FROM typed WHERE kind = 'person' AND dt = (SELECT d FROM day) GROUP BY src, dst, dt"""
OVERWRITE_MULTILEVEL_PARTITION = _with(_TAGGED, _DAY, _PREV, _TYPED_ALL) + """SELECT src, dst, ratio, dt, kind FROM typed
WHERE (dt = (SELECT d FROM prev)) OR (dt = (SELECT d FROM day) AND kind = 'person')
UNION ALL
SELECT src, dst, max(ratio), dt, kind FROM typed WHERE kind = 'company' AND dt = (SELECT d FROM day)
GROUP BY src, dst, dt, kind"""
ALIGN_TO_TABLE = _with(_TAGGED, _DAY) + \
    "SELECT stock_ratio, srcid, dstid, dt FROM person_holdings WHERE dt = (SELECT d FROM day)"
PUBLISH_TYPED_EDGES = _with(_TAGGED, _TYPED_ALL) + """SELECT src, dst, ratio, dt, kind FROM typed t
WHERE NOT EXISTS (SELECT 1 FROM typed b WHERE b.bad AND b.dt = t.dt AND b.kind = t.kind)"""
EDGE_INGEST_STREAM = _with(_TAGGED, _TYPED_ALL) + "SELECT src, dst, ratio, dt, kind FROM typed WHERE NOT bad"
PUBLISH_HOLDINGS_PARTITION = _with(_TAGGED, _DAY, _PREV, """de AS (
  SELECT dt, coalesce(srcid, 0) AS src, coalesce(dstid, 0) AS dst, max(""" + _RATIO + """) AS ratio
  FROM tagged WHERE dt IN ((SELECT d FROM day), (SELECT d FROM prev)) GROUP BY 1, 2, 3)""",
                                   """w(dt, owner, via, target, ratio, hops) AS (
  SELECT dt, src, dst, dst, ratio, 1 FROM de
  UNION ALL
  SELECT w.dt, w.owner, w.via, x.dst, w.ratio * x.ratio, w.hops + 1
  FROM w JOIN de x ON x.dt = w.dt AND x.src = w.target WHERE w.hops < 5)""", recursive=True) + \
    "SELECT owner, via, target, sum(ratio) AS ratio, dt FROM w GROUP BY dt, owner, via, target"
OWNERSHIP_BACKFILL = _with(_TAGGED, _RUNNABLE, _DAILY, """w(dt, owner, via, target, ratio, hops) AS (
  SELECT dt, src, dst, dst, ratio, 1 FROM de
  UNION ALL
  SELECT w.dt, w.owner, w.via, x.dst, w.ratio * x.ratio, w.hops + 1
  FROM w JOIN de x ON x.dt = w.dt AND x.src = w.target WHERE w.hops < 5)""", recursive=True) + \
    "SELECT dt, owner, via, target, sum(ratio) AS ratio FROM w GROUP BY dt, owner, via, target"
SCHEDULED_RUNS = _with(_TAGGED, f"""bad_days AS (
  SELECT DISTINCT dt FROM tagged WHERE {_MALFORMED})""", """checked AS (
  SELECT request_id,
    CASE WHEN regexp_full_match(dt, '[0-9]{8}') AND strftime(try_strptime(dt, '%Y%m%d'), '%Y%m%d') = dt
              AND coalesce(test, '') <> '' AND coalesce(version, '') <> '' THEN dt END AS day
  FROM run_requests)""") + """SELECT request_id, day,
  CASE WHEN day IS NULL THEN 'rejected' WHEN day IN (SELECT dt FROM bad_days) THEN 'failed' ELSE 'written' END AS status
FROM checked"""

REFERENCE_SQL: dict[str, str] = {
    "scan_person_edges": SCAN_PERSON_EDGES,
    "scan_company_edges": SCAN_COMPANY_EDGES,
    "union_edges": UNION_EDGES,
    "parse_edges": PARSE_EDGES,
    "resolve_parallel_edges": RESOLVE_PARALLEL_EDGES,
    "graph_vertices": GRAPH_VERTICES,
    "vertex_degrees": VERTEX_DEGREES,
    "direct_holdings": DIRECT_HOLDINGS,
    "propagate_holdings": PROPAGATE_HOLDINGS,
    "merge_holdings": MERGE_HOLDINGS,
    "look_through": LOOK_THROUGH,
    "total_holdings": TOTAL_HOLDINGS,
    "holdings_by_hop": HOLDINGS_BY_HOP,
    "direct_vs_indirect": DIRECT_VS_INDIRECT,
    "reachability_hops": REACHABILITY_HOPS,
    "circular_holdings": CIRCULAR_HOLDINGS,
    "holding_walks": HOLDING_WALKS,
    "top_holders": TOP_HOLDERS,
    "majority_holders": MAJORITY_HOLDERS,
    "ultimate_controllers": ULTIMATE_CONTROLLERS,
    "person_ultimate_holdings": PERSON_ULTIMATE_HOLDINGS,
    "company_holder_counts": COMPANY_HOLDER_COUNTS,
    "holder_portfolio_summary": HOLDER_PORTFOLIO_SUMMARY,
    "zero_stake_holdings": ZERO_STAKE_HOLDINGS,
    "company_subscribed_ratio": COMPANY_SUBSCRIBED_RATIO,
    "holdings_day_over_day": HOLDINGS_DAY_OVER_DAY,
    "edge_changes_day_over_day": EDGE_CHANGES_DAY_OVER_DAY,
    "stake_history": STAKE_HISTORY,
    "edge_ratio_validation": EDGE_RATIO_VALIDATION,
    "partition_health": PARTITION_HEALTH,
    "parallel_edge_conflicts": PARALLEL_EDGE_CONFLICTS,
    "late_rows_report": LATE_ROWS_REPORT,
    "epoch_ms_to_day": EPOCH_MS_TO_DAY,
    "shift_day": SHIFT_DAY,
    "adjacent_days": ADJACENT_DAYS,
    "request_day_normalization": REQUEST_DAY_NORMALIZATION,
    "table_spec_validation": TABLE_SPEC_VALIDATION,
    "create_tables_from_specs": CREATE_TABLES_FROM_SPECS,
    "create_partitioned_table": CREATE_PARTITIONED_TABLE,
    "overwrite_partition": OVERWRITE_PARTITION,
    "overwrite_multilevel_partition": OVERWRITE_MULTILEVEL_PARTITION,
    "align_to_table": ALIGN_TO_TABLE,
    "publish_holdings_partition": PUBLISH_HOLDINGS_PARTITION,
    "publish_typed_edges": PUBLISH_TYPED_EDGES,
    "ownership_backfill": OWNERSHIP_BACKFILL,
    "scheduled_runs": SCHEDULED_RUNS,
    "edge_ingest_stream": EDGE_INGEST_STREAM,
}
