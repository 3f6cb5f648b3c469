"""Gapless positions in a global order, worked out range by range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakelens.llm.storage import saved


def positions(rows: DataFrame, order: list[Column], within: str) -> DataFrame:
    """Adds ``place``, each row's position from 0 among rows of equal ``within``, and ``total``, their number.

    ``rows`` is read twice, so it should be a written table. Rows are dealt to
    tasks by ranges of the whole order and counted there, so a value of
    ``within`` that most rows share is spread like the rest. A last column in
    ``order`` that tells all rows apart also spreads rows that are else equal.
    """
    by = [F.col(within).asc_nulls_first(), *order]
    # The increasing id holds the task's number in its upper bits and the row's place there in its lower 33.
    dealt = saved(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("__at", F.monotonically_increasing_id()))
    dealt = dealt.withColumn("__part", F.shiftright("__at", 33))
    parts = dealt.groupBy(F.col(within).alias("__within"), F.col("__part").alias("__of")).agg(
        F.count("*").alias("n"), F.min("__at").alias("first"))
    own = Window.partitionBy("__within")
    before = own.orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("__within", "__of", F.sum("n").over(own).alias("total"),
                         (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("__shift"))
    joined = dealt.join(parts, (dealt["__part"] == parts["__of"]) & dealt[within].eqNullSafe(parts["__within"]))
    return joined.withColumn("place", F.col("__at") + F.col("__shift")).drop("__at", "__part", "__within", "__of", "__shift")
