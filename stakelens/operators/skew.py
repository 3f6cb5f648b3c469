"""Equi-joins that stay balanced when a few keys carry a large share of rows.

In shareholding data one listed company can be held by a tenth or more of all
person holders. Hash-partitioning on the held company would send all of those
rows to one task. ``salted_join`` spreads the rows of such keys over several
sub-keys and copies the matching rows of the other side once per sub-key.
Keys are picked from the data at run time and the list is capped, so what
reaches the driver and the join expressions has a fixed size bound; keys
beyond the cap still join exactly, just without spreading (AQE's skew-join
split remains as a backstop). When no key is hot the join is left as is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY = "_hot_key"


@dataclass(frozen=True)
class SkewPolicy:
    """When a join key counts as hot and how widely its rows are spread.

    ``min_rows``: rows per key on the large side above which the key is hot.
    ``max_keys``: the most hot keys handled (the heaviest first); bounds the
    broadcast list to ``max_keys`` ids. ``buckets``: sub-keys per hot key.
    """

    min_rows: int = 200_000
    max_keys: int = 1_000
    buckets: int = 32

    def __post_init__(self) -> None:
        if self.min_rows < 1 or self.max_keys < 1 or self.buckets < 1:
            raise ValueError("skew policy values must be positive")


def hot_keys(df: DataFrame, key: str, policy: SkewPolicy) -> list:
    """The heaviest keys of ``df[key]`` with at least ``policy.min_rows`` rows.

    One aggregate (combined map-side) whose result is capped at
    ``policy.max_keys`` values, so the list brought to the driver and shipped
    inside the join expressions has a fixed size bound.
    """
    counts = df.groupBy(F.col(key).alias(HOT_KEY)).agg(F.count(F.lit(1)).alias("_rows"))
    top = (counts.where(F.col("_rows") >= policy.min_rows)
           .orderBy(F.desc("_rows"), HOT_KEY)
           .limit(policy.max_keys)
           .collect())
    return [r[HOT_KEY] for r in top]


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, *,
                hot: list, policy: SkewPolicy, spread: list[str],
                also: list[tuple[str, str]] = ()) -> DataFrame:
    """Inner join ``big[big_key] == small[small_key]``, spreading hot keys of ``big``.

    ``also`` adds further equality pairs ``(big column, small column)``, such
    as a snapshot day. ``hot`` lists hot key values (at most
    ``policy.max_keys``; see ``hot_keys``). A hot key's rows of ``big`` get a
    sub-key from a hash of the ``spread`` columns (deterministic, so a
    recomputed task after a lost executor makes the same choice); its rows of
    ``small`` are copied for every sub-key. Every matching pair is produced
    exactly once. Without hot keys this is the plain join. Column names of
    the two sides must not overlap.
    """
    def condition(b: DataFrame, s: DataFrame):
        cond = b[big_key] == s[small_key]
        for bc, sc in also:
            cond = cond & (b[bc] == s[sc])
        return cond

    if not hot or policy.buckets == 1:
        return big.join(small, condition(big, small))
    sub_key: Column = F.pmod(F.xxhash64(*spread), F.lit(policy.buckets)).cast("int")
    big_s = big.withColumn("_big_salt", F.when(F.col(big_key).isin(hot), sub_key).otherwise(F.lit(0)))
    copies = (F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(policy.buckets - 1)))
              .otherwise(F.array(F.lit(0))))
    small_s = small.withColumn("_small_salt", F.explode(copies))
    cond = condition(big_s, small_s) & (big_s["_big_salt"] == small_s["_small_salt"])
    return big_s.join(small_s, cond).drop("_big_salt", "_small_salt")
