"""Edge operators: from raw stake rows to the resolved edge set of a day.

``A[src, dst] = ratio`` is the day's ownership matrix. Persons and companies
share one 64-bit id space, so the vertex set is just the ids seen at either
end of an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratio import parse_ratio


def _id(name: str, null_ids: str):
    c = F.col(name).cast("bigint")
    if null_ids == "zero":
        return F.coalesce(c, F.lit(0).cast("bigint"))
    if null_ids == "error":
        return F.coalesce(c, F.raise_error(F.lit(f"null {name} in stake rows")).cast("bigint"))
    raise ValueError("null_ids must be 'zero' or 'error'")


def parse_edges(raw: DataFrame, *, null_ids: str = "zero", on_malformed: str = "fail") -> DataFrame:
    """Types raw ``srcid, dstid, stock_ratio`` rows as ``src, dst, ratio``.

    One row per input row, repeats kept. A null ratio is a zero stake; a
    malformed ratio stops the query (``on_malformed="fail"``). A null id is
    read as vertex 0 by default, the daily job's convention;
    ``null_ids="error"`` refuses such rows instead.
    """
    extra = [c for c in raw.columns if c not in ("srcid", "dstid", "stock_ratio")]
    return raw.select(
        _id("srcid", null_ids).alias("src"),
        _id("dstid", null_ids).alias("dst"),
        parse_ratio("stock_ratio", on_malformed=on_malformed).alias("ratio"),
        *extra,
    )


def union_edges(person: DataFrame, company: DataFrame) -> DataFrame:
    """Concatenates two edge sets by column name, keeping every repeat."""
    return person.unionByName(company)


def resolve_parallel_edges(edges: DataFrame, *keys: str) -> DataFrame:
    """One edge per ``(src, dst)`` (and any extra grouping ``keys``): the largest ratio.

    Repeated and conflicting registrations of one stake are never added. A
    zero from a missing ratio competes like any other value; NaN ranks above
    all numbers. The aggregate combines map-side, so a pair registered many
    times costs one row per input partition in the shuffle.
    """
    return edges.groupBy(*keys, "src", "dst").agg(F.max("ratio").alias("ratio"))


def graph_vertices(edges: DataFrame, *, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ids at either end of an edge (per ``keys``, such as a day), as column ``id``."""
    return (edges.select(*keys, F.col("src").alias("id"))
            .unionByName(edges.select(*keys, F.col("dst").alias("id")))
            .distinct())


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Per vertex: number and summed ratio of outgoing and incoming edges.

    Both sides are pre-aggregated per id before the full outer join, so a
    company with millions of holders costs one row per map partition.
    """
    out = edges.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("ratio").alias("out_ratio"))
    inc = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum("ratio").alias("in_ratio"))
    zero = F.lit(0.0)
    return out.join(inc, "id", "full_outer").select(
        "id",
        F.coalesce("out_degree", F.lit(0).cast("bigint")).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0).cast("bigint")).alias("in_degree"),
        F.coalesce("out_ratio", zero).alias("out_ratio"),
        F.coalesce("in_ratio", zero).alias("in_ratio"),
    )
