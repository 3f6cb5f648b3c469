"""Comparisons across daily snapshots.

Each day is a full snapshot, so changes are found by a full outer join of two
days on the stake's key, and a stake's history by grouping consecutive days
with the same ratio (gaps and islands over the runnable days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def _compare(before: DataFrame, after: DataFrame, keys: list[str], differs) -> DataFrame:
    b = before.select(*keys, F.col("ratio").alias("ratio_before"), F.lit(True).alias("_in_before"))
    a = after.select(*keys, F.col("ratio").alias("ratio_after"), F.lit(True).alias("_in_after"))
    joined = b.join(a, keys, "full_outer")
    change = (F.when(F.col("_in_before").isNull(), F.lit(ADDED))
              .when(F.col("_in_after").isNull(), F.lit(REMOVED))
              .when(differs(F.col("ratio_before"), F.col("ratio_after")), F.lit(CHANGED)))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, "ratio_before", "ratio_after", "change"))


def edge_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Resolved edges added, removed or changed (ratios not equal as doubles) between two days."""
    return _compare(before, after, ["src", "dst"], lambda b, a: ~b.eqNullSafe(a))


def holding_changes(before: DataFrame, after: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Effective stakes ``(owner, target)`` that appeared, disappeared or moved by more than ``rel_tol``."""
    def differs(b, a):
        return F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return _compare(before, after, ["owner", "target"], differs)


def changes_between_days(daily: DataFrame, keys: list[str], before_day: str, after_day: str,
                         rel_tol: float | None = None) -> DataFrame:
    """Rows of two days of one keyed table (column ``dt``) that were added, removed or changed.

    One aggregate per key instead of a join of two inputs: each key's rows of
    both days meet in the same group. ``rel_tol`` None compares ratios as
    doubles; otherwise a change must exceed ``rel_tol`` relative.
    """
    both = daily.where(F.col("dt").isin(before_day, after_day))
    grouped = both.groupBy(*keys).agg(
        F.max(F.when(F.col("dt") == before_day, F.col("ratio"))).alias("ratio_before"),
        F.max(F.when(F.col("dt") == after_day, F.col("ratio"))).alias("ratio_after"),
        F.max((F.col("dt") == before_day).cast("int")).alias("_in_before"),
        F.max((F.col("dt") == after_day).cast("int")).alias("_in_after"))
    b, a = F.col("ratio_before"), F.col("ratio_after")
    differs = ~b.eqNullSafe(a) if rel_tol is None else \
        F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    change = (F.when(F.col("_in_before") == 0, F.lit(ADDED))
              .when(F.col("_in_after") == 0, F.lit(REMOVED))
              .when(differs, F.lit(CHANGED)))
    return (grouped.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, "ratio_before", "ratio_after", "change"))


def stake_history(daily_edges: DataFrame, days: DataFrame) -> DataFrame:
    """Validity intervals of each stake over consecutive runnable days.

    ``daily_edges`` holds resolved edges with a ``dt`` column; ``days`` lists
    the runnable days (column ``dt``; one row per day, so it is small). One
    row per maximal run of consecutive runnable days on which a ``(src, dst)``
    has the same ratio: ``src, dst, valid_from, valid_to, days, ratio``.
    """
    index = days.select("dt", F.row_number().over(Window.orderBy("dt")).alias("_day_no"))
    numbered = daily_edges.join(F.broadcast(index), "dt")
    per_stake = Window.partitionBy("src", "dst", "ratio").orderBy("_day_no")
    islands = numbered.withColumn("_island", F.col("_day_no") - F.row_number().over(per_stake))
    return (islands.groupBy("src", "dst", "ratio", "_island")
            .agg(F.min("dt").alias("valid_from"), F.max("dt").alias("valid_to"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .select("src", "dst", "valid_from", "valid_to", "days", "ratio"))
