"""Ownership reports built on look-through holdings and totals.

Each report is a DataFrame function over flat holdings (``owner, via,
target, ratio``), totals (``owner, target, ratio``) or resolved edges, so the
same look-through result can feed several reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stakelens.operators.edges import parse_edges, resolve_parallel_edges
from stakelens.sources.holdings import scan_edges


def person_ids(person: DataFrame, company: DataFrame, day: str) -> DataFrame:
    """Natural persons of ``day``: holders in the person table that never hold as a company.

    Column ``owner``; ids are taken as written (a missing id names nobody).
    """
    persons = scan_edges(person, day).select(F.col("srcid").alias("owner")).where(F.col("owner").isNotNull())
    companies = scan_edges(company, day).select(F.col("srcid").alias("owner")).where(F.col("owner").isNotNull())
    return persons.distinct().join(companies.distinct(), "owner", "left_anti")


#: Stakes whose relative difference is at most this count as equal when ranked.
TIE = 1e-12


def _steps(ratio: str) -> list[Column]:
    """Sort keys that rank ratios in relative steps of 1e-11; NaN first, negatives last."""
    sign = F.signum(ratio)
    return [sign.desc(), (sign * F.floor(F.log(F.abs(ratio)) * 1e11)).desc()]


def top_holders(totals: DataFrame, k: int = 10) -> DataFrame:
    """Per target, its ``k`` largest ultimate holders other than itself.

    Ranked by ratio descending, ties by owner ascending. Totals summed in
    different orders differ in their last bits, so a stake ties with the next
    larger one if they are within ``TIE`` of each other. A first, coarser rank
    lets Spark cut each group before the shuffle, so of a company held by millions
    only the holders with the largest stakes are shipped. It counts steps, one more
    than ``k``: a stake that ties with the last one kept is at most one step below.
    """
    others = totals.where(F.col("owner") != F.col("target")).select("target", "owner", "ratio")
    coarse = Window.partitionBy("target").orderBy(*_steps("ratio"))
    near = others.withColumn("_coarse", F.dense_rank().over(coarse)).where(F.col("_coarse") <= k + 1).drop("_coarse")
    falling = Window.partitionBy("target").orderBy(F.desc("ratio"), "owner")
    larger = F.lag("ratio").over(falling)
    drops = F.coalesce((F.col("ratio") != larger) & (F.col("ratio") < larger - TIE * F.abs(larger)), F.lit(False)).cast("int")
    tied = near.withColumn("_drops", drops).withColumn("_group", F.sum("_drops").over(
        falling.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ranked = tied.withColumn("rank", F.row_number().over(Window.partitionBy("target").orderBy("_group", "owner")))
    return ranked.where(F.col("rank") <= k).select("target", F.col("rank").cast("int"), "owner", "ratio")


def ultimate_controllers(totals: DataFrame) -> DataFrame:
    """Per company, its largest ultimate holder and how clearly it leads.

    One row per target with an owner other than itself: ``controller`` (the
    owner ranked first as in ``top_holders``), ``ratio``, ``runner_up_ratio``
    (the second largest stake, null when there is one holder), ``margin``
    (ratio minus runner-up, or ratio) and ``majority`` (ratio at least 0.5).
    Built on the two-row top list, so each company ships at most two rows
    per map task.
    """
    top2 = top_holders(totals, 2)
    return top2.groupBy("target").agg(
        F.max(F.when(F.col("rank") == 1, F.col("owner"))).alias("controller"),
        F.max(F.when(F.col("rank") == 1, F.col("ratio"))).alias("ratio"),
        F.max(F.when(F.col("rank") == 2, F.col("ratio"))).alias("runner_up_ratio"),
    ).select("target", "controller", "ratio", "runner_up_ratio",
             (F.col("ratio") - F.coalesce(F.col("runner_up_ratio"), F.lit(0.0))).alias("margin"),
             (F.col("ratio") >= 0.5).alias("majority"))


def majority_holders(totals: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Owners holding at least ``threshold`` of another company in total."""
    return totals.where((F.col("owner") != F.col("target")) & (F.col("ratio") >= threshold)) \
        .select("owner", "target", "ratio")


def related_companies(totals: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Pairs of companies with a common holder of at least ``threshold`` of both.

    Columns ``company_a`` (the smaller id), ``company_b`` and ``shared_holders``. A
    total counts up to 1e-9 below the threshold, for rounding; NaN and a company's
    stake in itself don't. Each holder's significant stakes, of which the holders
    of one company can have few, are listed once and paired within the list, so
    totals are computed once and stay where they were summed.
    """
    large = totals.where((F.col("owner") != F.col("target")) & (F.col("ratio") >= threshold - 1e-9) & ~F.isnan("ratio"))
    held = large.groupBy("owner").agg(F.sort_array(F.collect_list("target")).alias("held"))
    first = held.select("held", F.posexplode("held").alias("place", "company_a"))
    pairs = first.select("company_a", F.explode(F.expr("slice(held, place + 2, size(held))")).alias("company_b"))
    return pairs.where("company_a < company_b").groupBy("company_a", "company_b").agg(F.count("*").alias("shared_holders"))


def holdings_of(totals: DataFrame, owners: DataFrame) -> DataFrame:
    """Totals restricted to the given owners (column ``owner``)."""
    # Hashing the list of owners spares sorting the totals, which are far more.
    return totals.join(owners.select("owner").hint("shuffle_hash"), "owner", "left_semi").select("owner", "target", "ratio")


def company_holder_counts(totals: DataFrame, persons: DataFrame, edges: DataFrame) -> DataFrame:
    """Per company: ultimate holders, how many are persons or direct, and the largest stake.

    One row per target with an owner other than itself. ``edges`` are the resolved
    stakes that the totals sum, so each stake in another company is one direct holder
    and is counted without a search in the totals, which stay where they were summed.
    """
    others = totals.where(F.col("owner") != F.col("target"))
    # Hashing the list of persons spares sorting the totals, which are far more.
    flagged = others.join(persons.select("owner", F.lit(1).alias("_person")).hint("shuffle_hash"), "owner", "left")
    held = flagged.groupBy("target").agg(
        F.count(F.lit(1)).alias("holders"),
        F.count("_person").alias("person_holders"),
        F.max("ratio").alias("max_ratio"))
    direct = (edges.where(F.col("src") != F.col("dst")).groupBy(F.col("dst").alias("target"))
              .agg(F.count(F.lit(1)).alias("direct_holders")))
    return held.join(direct, "target", "left").select(
        "target", "holders", "person_holders", F.coalesce("direct_holders", F.lit(0).cast("bigint")).alias("direct_holders"), "max_ratio")


def holder_portfolio_summary(holdings: DataFrame, totals: DataFrame) -> DataFrame:
    """Per owner: distinct vias and targets, look-through rows, and summed and largest stakes.

    Stakes exclude the owner itself. Every direct holding is a ``via``, so
    ``vias`` counts the owner's rows whose target is their via.
    """
    per_rows = holdings.groupBy("owner").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("via") == F.col("target")).cast("int")).cast("bigint").alias("vias"))
    others = F.col("owner") != F.col("target")
    per_totals = totals.groupBy("owner").agg(
        F.count(F.lit(1)).alias("targets"),
        F.coalesce(F.sum(F.when(others, F.col("ratio"))), F.lit(0.0)).alias("total_ratio"),
        F.max(F.when(others, F.col("ratio"))).alias("max_ratio"))
    return per_rows.join(per_totals, "owner").select(
        "owner", "vias", F.col("targets").cast("bigint"), F.col("rows").cast("bigint"),
        "total_ratio", "max_ratio")


def zero_stake_holdings(holdings: DataFrame) -> DataFrame:
    """Look-through holdings whose stake is exactly zero (either sign)."""
    return holdings.where(F.col("ratio") == 0.0).select("owner", "via", "target")


def daily_resolved_edges(tagged: DataFrame, days: DataFrame) -> DataFrame:
    """Resolved edges of every listed day at once, keyed by ``dt``.

    ``days`` (column ``dt``) is one row per day and is broadcast; the
    resolution groups by ``(dt, src, dst)``.
    """
    rows = tagged.join(F.broadcast(days.select("dt")), "dt", "left_semi")
    typed = parse_edges(rows.select("srcid", "dstid", "stock_ratio", "dt"))
    return resolve_parallel_edges(typed, "dt")


def company_subscribed_ratio(daily_edges: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per ``(dt, company)``: holders, summed direct stakes, and whether they exceed the whole."""
    return (daily_edges.groupBy("dt", F.col("dst").alias("company"))
            .agg(F.count(F.lit(1)).alias("holders"), F.sum("ratio").alias("subscribed"))
            .withColumn("over", F.col("subscribed") > 1 + tolerance))
