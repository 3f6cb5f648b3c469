"""Data-quality checks on raw stake rows of every day.

The daily job stops on malformed ratio text and silently reads a missing id
as vertex 0, so these checks run before it: they quarantine offending rows,
profile each day's dirt, and decide which days can run. All of them are
single-pass aggregates or filters over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stakelens.functions.days import days_after_key, epoch_ms_to_day
from stakelens.functions.ratio import parse_ratio, ratio_text_is_malformed

MALFORMED_RATIO = "malformed_ratio"
NULL_ID = "null_id"


def _null_id() -> F.Column:
    return F.col("srcid").isNull() | F.col("dstid").isNull()


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """Rows that break or corrupt the daily job, with a ``reason``.

    ``malformed_ratio`` when the ratio text is present but not a number,
    otherwise ``null_id`` when an id is missing. Input columns are copied
    unchanged; repeated rows stay repeated.
    """
    reason = (F.when(ratio_text_is_malformed("stock_ratio"), F.lit(MALFORMED_RATIO))
              .when(_null_id(), F.lit(NULL_ID)))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("kind", "dt", "srcid", "dstid", "stock_ratio", "gmt_modified", "reason"))


def with_modified_day(tagged: DataFrame, tz: str = "UTC") -> DataFrame:
    return tagged.withColumn("modified_day", epoch_ms_to_day("gmt_modified", tz))


def late_rows(tagged: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows whose source change falls on a day after their snapshot day.

    These are late corrections written into an old partition. ``days_late``
    counts calendar days from ``dt`` to the modification day.
    """
    rows = tagged.withColumn("days_late", days_after_key("gmt_modified", "dt", tz))
    return (with_modified_day(rows.where(F.col("days_late") >= 1), tz)
            .select("kind", "dt", "srcid", "dstid", "stock_ratio", "gmt_modified",
                    "modified_day", F.col("days_late").cast("int").alias("days_late")))


def modification_day_counts(tagged: DataFrame, tz: str = "UTC") -> DataFrame:
    """Row counts per ``(kind, dt, modified_day)``; null times form their own group."""
    return (with_modified_day(tagged, tz).groupBy("kind", "dt", "modified_day")
            .agg(F.count(F.lit(1)).alias("rows")))


def partition_health(tagged: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per ``(kind, dt)``: row counts, each kind of dirt, and whether the day can run.

    ``repeated`` is rows minus distinct rows over all five columns; ``late``
    counts rows changed on a later day than ``dt``; ``runnable`` holds when no
    table has malformed ratio text that day. Exact repeats are folded by a
    first aggregate on all columns (map-side combined), so the second
    aggregate sees one row per distinct row.
    """
    flagged = tagged.select(
        "kind", "dt", "srcid", "dstid", "stock_ratio", "gmt_modified",
        F.when(F.col("stock_ratio").isNull(), 1).otherwise(0).alias("_null_ratio"),
        F.when(ratio_text_is_malformed("stock_ratio"), 1).otherwise(0).alias("_malformed"),
        F.when(_null_id(), 1).otherwise(0).alias("_null_id"),
        F.when(days_after_key("gmt_modified", "dt", tz) >= 1, 1).otherwise(0).alias("_late"),
    )
    distinct_rows = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = distinct_rows.groupBy("kind", "dt").agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_null_ratio") * F.col("_copies")).alias("null_ratio"),
        F.sum(F.col("_malformed") * F.col("_copies")).alias("malformed"),
        F.sum(F.col("_null_id") * F.col("_copies")).alias("null_id"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated"),
        F.sum(F.col("_late") * F.col("_copies")).alias("late"),
    )
    day = Window.partitionBy("dt")
    return per_day.select(
        "kind", "dt",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "null_ratio", "malformed", "null_id",
                                                     "repeated", "late")],
        (F.max("malformed").over(day) == 0).alias("runnable"),
    )


def malformed_days(tagged: DataFrame) -> DataFrame:
    """Days with malformed ratio text in any table: ``dt, malformed`` (row count)."""
    return (tagged.where(ratio_text_is_malformed("stock_ratio"))
            .groupBy("dt").agg(F.count(F.lit(1)).alias("malformed")))


def runnable_days(tagged: DataFrame) -> DataFrame:
    """Days present in the tables on which no ratio text is malformed, as ``dt``."""
    flags = tagged.groupBy("dt").agg(F.max(ratio_text_is_malformed("stock_ratio").cast("int")).alias("_bad"))
    return flags.where(F.col("_bad") == 0).select("dt")


def parallel_edge_conflicts(tagged: DataFrame) -> DataFrame:
    """Stakes registered several times on one day with different ratios.

    Malformed rows are left out; a null ratio counts as 0.0 and a null id as 0.
    One row per ``(dt, src, dst)`` with at least two distinct values, with the
    smallest value and the one the daily job keeps (the largest; NaN above all).
    """
    clean = tagged.where(~ratio_text_is_malformed("stock_ratio")).select(
        "dt",
        F.coalesce(F.col("srcid"), F.lit(0).cast("bigint")).alias("src"),
        F.coalesce(F.col("dstid"), F.lit(0).cast("bigint")).alias("dst"),
        parse_ratio("stock_ratio", on_malformed="null").alias("ratio"),
    )
    per_value = clean.groupBy("dt", "src", "dst", "ratio").agg(F.count(F.lit(1)).alias("_n"))
    per_pair = per_value.groupBy("dt", "src", "dst").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_ratios"),
        F.min("ratio").alias("min_ratio"), F.max("ratio").alias("kept_ratio"))
    return (per_pair.where(F.col("distinct_ratios") >= 2)
            .select("dt", "src", "dst", F.col("rows").cast("bigint"),
                    F.col("distinct_ratios").cast("bigint"), "min_ratio", "kept_ratio"))
