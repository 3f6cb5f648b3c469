"""Mixing sources to target weights by entropy balancing.

Each document gets a rate between 0 and ``max_copies``: the rates closest in
(bounded) entropy to an even draw under which every source gives its target
number of words. They have the form ``max_copies / (1 + exp(-tilt * size))``
with one tilt for each source, which Newton's method finds on the convex dual.
An iteration is one aggregation over counts of (source, size), so it never
touches the texts. Rates are then rounded to whole copies by a hash of the
document, with one threshold for each source that brings its words to the
target, so equal runs give equal mixes. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.llm.storage import saved

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
_BINS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Words to take from each row of (source, source_size).

    Sources share ``share`` times all words by weight, weights repeating over
    the sources in code point order, null last. A target stops at
    ``max_copies`` times its source; the others share what that leaves.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = (sizes.withColumn("place", place)
             .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                (F.col("place") % len(weights) + 1).cast("int")))
             .withColumn("cap", F.col("source_size") * float(max_copies))
             .withColumn("full_at", F.col("cap") / F.col("weight")))
    # In order of the level at which a source is full: the level if all before it are full and no other.
    order = Window.orderBy("full_at", "place")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * float(share)
    sizes = sizes.withColumn("level", (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                             / F.sum("weight").over(after))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)
    target = F.least("cap", F.col("weight") * F.coalesce(level["level"], F.lit(float("inf"))))
    return sizes.select("source", "source_size", target.alias("target"))


def _rate(tilt: Column, size: Column, max_copies: int) -> Column:
    """Copies of a document on average: one without a tilt, or half of one where one is the most."""
    return max_copies / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt * size))) * max(max_copies - 1, 1))


def _tilts(counts: DataFrame, targets: DataFrame, max_copies: int, rounds: int) -> DataFrame:
    """Newton's method for all sources at once, until each is within a millionth of its target."""
    # Sizes in units of the source's mean keep the steps alike for short and long documents.
    state = targets.withColumns({"tilt": F.lit(0.0), "off": F.lit(1.0)})
    same = F.col("c.source").eqNullSafe(F.col("s.source"))
    open_end = F.col("target") < F.col("source_size") * float(max_copies)
    for _ in range(rounds):
        rate = _rate(F.col("tilt"), F.col("size") / F.col("unit"), max_copies)
        words = F.col("rows") * F.col("size")
        sums = (counts.alias("c").join(state.alias("s"), same)
                .groupBy("s.source").agg(
                    F.sum(words * rate).alias("taken"),
                    F.sum(words * F.col("size") / F.col("unit") * rate * (1 - rate / max_copies)).alias("slope")))
        step = F.when(open_end & (F.col("slope") > 0), (F.col("target") - F.col("taken")) / F.col("slope"))
        state = saved(
            state.alias("s").join(sums.alias("c"), same, "left").select(
                "s.source", "source_size", "target", "unit",
                (F.col("tilt") + F.coalesce(step, F.lit(0.0))).alias("tilt"),
                F.when(open_end & (F.col("target") > 0), F.abs(F.col("taken") / F.col("target") - 1))
                .otherwise(0.0).alias("off")))
        if (state.agg(F.max("off")).first()[0] or 0.0) < 1e-6:
            break
    return state.select("source", "source_size", "target", "unit",
                        F.when(open_end, F.col("tilt")).otherwise(float("inf")).alias("tilt"))


def _planned(plan: Callable[[str], Column], size: Column, draw: Column, max_copies: int) -> tuple[Column, Column, Column]:
    """A document's certain copies, the chance of one more, and its rank for that one (low ranks come first)."""
    rate = F.when(plan("tilt") == float("inf"), F.lit(float(max_copies))).otherwise(
        _rate(plan("tilt"), size / plan("unit"), max_copies))
    certain = F.floor(rate)
    return certain, rate - certain, draw / (draw + rate - certain)


def _thresholds(facts: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """The rank below which a document gets one more copy, for each source.

    Histograms of the ranks, each within the bin that the last one chose, close
    in on the rank at which the source's words reach its target.
    """
    certain, chance, rank = _planned(F.col, F.col("size"), F.col("draw"), max_copies)
    same = F.col("f.source").eqNullSafe(F.col("s.source"))
    joined = facts.alias("f").join(tilts.alias("s"), same).select(
        "s.source", "target", "size", certain.alias("certain"), chance.alias("chance"), rank.alias("rank"))
    ranked = saved(joined)
    state = ranked.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("need")).select(
        "source", "need", F.lit(0.0).alias("low"))
    width = 1.0
    by_bin = Window.partitionBy("source").orderBy("bin")
    for last in (False, False, False, True):
        width /= _BINS
        at = F.floor((F.col("rank") - F.col("low")) / width)
        bins = (ranked.where("chance > 0").alias("f").join(state.alias("s"), same)
                .select("s.source", "need", "low", "size", at.alias("bin")).where(f"bin between 0 and {_BINS - 1}")
                .groupBy("source", "need", "low", "bin").agg(F.sum("size").alias("size"))
                .withColumn("before", F.sum("size").over(by_bin) - F.col("size")))
        fits = F.col("before") + F.col("size") / (2 if last else 1) <= F.col("need")
        chosen = bins.where(fits).groupBy("source").agg(
            F.max(F.struct("bin", "before", "size")).alias("last"))
        # The next histogram looks into the first bin that no longer fits as a whole.
        state = saved(state.alias("s").join(chosen.alias("f"), same, "left").select(
            "s.source", (F.col("need") - F.coalesce(F.col("last.before") + F.col("last.size"), F.lit(0))).alias("need"),
            (F.col("low") + F.coalesce(F.col("last.bin") + 1, F.lit(0)) * width).alias("low")))
    return state.select("source", F.col("low").alias("threshold"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2, rounds: int = 30,
                result: str = "mix") -> DataFrame:
    """Adds how often the mix takes each document, as a struct column ``result``.

    The struct holds ``size`` (words of the text; null has none),
    ``source_size`` and ``target`` (words of the document's source, and words
    the mix should take from it) and ``copies``, from 0 to ``max_copies``. See
    ``source_targets`` for the targets. A source's words come within about half
    a document of its target. Documents without words take part like others.
    Rows that are equal in id and text are taken equally often. Other columns
    stay; one named like ``result`` is replaced.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 11) + 1) / float(1 << 53)
    facts = saved(docs.select(F.col(source_col).cast("string").alias("source"),
                              word_count(F.col(text_col)).alias("size"), draw.alias("draw")))
    counts = saved(facts.groupBy("source", "size").agg(F.count("*").alias("rows")))
    sizes = counts.groupBy("source").agg(
        F.sum(F.col("rows") * F.col("size")).alias("source_size"),
        F.greatest(F.lit(1.0), F.sum(F.col("rows") * F.col("size")) / F.sum("rows")).alias("unit"))
    targets = source_targets(sizes, weights, share, max_copies).alias("s").join(
        sizes.alias("c"), F.col("c.source").eqNullSafe(F.col("s.source"))).select("s.*", "unit")
    tilts = _tilts(counts, saved(targets), max_copies, rounds)
    marks = _thresholds(facts, tilts, max_copies)
    plan = saved(tilts.alias("s").join(marks.alias("c"), F.col("c.source").eqNullSafe(F.col("s.source")))
                 .select(F.struct("s.*", "threshold").alias("__plan")))
    joined = docs.join(plan, F.col(source_col).cast("string").eqNullSafe(F.col("__plan.source")), "left")
    size = word_count(F.col(text_col))
    certain, chance, rank = _planned(lambda c: F.col(f"__plan.{c}"), size, draw, max_copies)
    extra = ((chance > 0) & (rank < F.col("__plan.threshold"))).cast("int")
    return joined.withColumn(result, F.struct(
        size.alias("size"), F.col("__plan.source_size"), F.col("__plan.target"),
        (certain + extra).cast("int").alias("copies"))).drop("__plan")


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document of a folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    mix = F.col("mix")
    return mix_sources(docs).select(
        "doc_id", mix["size"].alias("size"), mix.source_size.alias("source_size"), mix.target.alias("target"),
        (mix["size"] * mix.copies).alias("taken"))
