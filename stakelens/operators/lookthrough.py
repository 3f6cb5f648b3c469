"""Look-through ownership over resolved edges.

With ``A[v, d]`` the ratio of the resolved edge ``v -> d``, the look-through
holding of ``owner`` in ``target`` through the directly held company ``via``
is the sum over every walk of 1 to ``max_hops`` edges whose first edge is
``owner -> via``, of the product of the edge ratios::

    holding[owner, via, target] = A[owner, via] * (I + A + ... + A^(h-1))[via, target]
    total[owner, target]        = (A + A^2 + ... + A^h)[owner, target]

Walks, not simple paths: cross-holdings and treasury shares are walked again
and again until the hop limit, and zero products are kept.

The plan is a few rounds of one join and one aggregate. Only totals
``T_k = A + A.T_(k-1)`` travel between rounds, so a round's size follows the
number of reachable (owner, target) pairs rather than the number of walks, and
``via`` appears only in the final join. That final join is against ``I + T``,
so it emits each (owner, via, target) exactly once and needs no aggregation.

All functions take *resolved* edges (one row per ``src, dst``; see
``resolve_parallel_edges``) with columns ``src, dst, ratio``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.operators.skew import SkewPolicy, hot_keys, salted_join
from stakelens.session import cut_lineage, materialize

DEFAULT_HOPS = 5
# Rounds between lineage cuts: five-hop plans stay uncut (their shuffle files
# already bound recomputation); deeper runs write one reliable checkpoint.
CHECKPOINT_EVERY = 6
DEFAULT_SKEW = SkewPolicy()
HOLDING_COLUMNS = ("owner", "via", "target", "ratio")


class _Propagator:
    """Joins edges ``v -> d`` with a relation keyed by ``d``, spreading hub companies.

    ``keys`` are extra columns (such as the snapshot day ``dt``) that keep
    independent graphs apart: they take part in every join and grouping, so
    many days are computed in one plan.
    """

    def __init__(self, edges: DataFrame, skew: SkewPolicy | None, checkpoint_every: int | None,
                 keys: tuple[str, ...] = ()):
        self.keys = tuple(keys)
        self.edges = materialize(edges.select(*self.keys, "src", "dst", "ratio"))
        # A round's totals only meet edges to their owner, so only holders that are themselves
        # held matter before the last step. Persons, the bulk of all holders, are not.
        held = self.edges.select(*self.keys, F.col("dst").alias("src")).distinct()
        self.inner = materialize(self.edges.join(held, [*self.keys, "src"], "left_semi"))
        self.skew = skew
        self.checkpoint_every = checkpoint_every
        # Companies held by very many holders (in-degree hubs) are the hot join keys.
        self.hubs = hot_keys(self.edges, "dst", skew) if skew is not None else []

    def extend(self, rel: DataFrame, carry: tuple[str, ...] = (), *, held_only: bool = False,
               owners: DataFrame | None = None) -> DataFrame:
        """For each edge ``owner -> via`` and row ``(via, target)`` of ``rel``:
        ``owner, via, target, ratio = A[owner, via] * rel.ratio`` plus ``carry`` columns.

        ``held_only`` leaves out owners that nobody holds, and ``owners`` (column ``owner``)
        all but those listed."""
        left = (self.inner if held_only else self.edges).select(*self.keys, F.col("src").alias("owner"), F.col("dst").alias("via"),
                                 F.col("ratio").alias("_edge_ratio"))
        if owners is not None:
            left = left.join(owners, "owner", "left_semi")
        right = rel.select(*[F.col(k).alias(f"_rel_{k}") for k in self.keys],
                           F.col("owner").alias("_from"), "target",
                           F.col("ratio").alias("_rel_ratio"), *carry)
        joined = salted_join(left, right, "via", "_from", hot=self.hubs,
                             policy=self.skew or DEFAULT_SKEW, spread=["owner"],
                             also=[(k, f"_rel_{k}") for k in self.keys])
        return joined.select(*self.keys, "owner", "via", "target",
                             (F.col("_edge_ratio") * F.col("_rel_ratio")).alias("ratio"), *carry)

    def base(self, *, held_only: bool = False) -> DataFrame:
        """The one-edge totals ``T_1 = A`` as ``owner, target, ratio``."""
        return (self.inner if held_only else self.edges).select(
            *self.keys, F.col("src").alias("owner"), F.col("dst").alias("target"), "ratio")

    def identity(self) -> DataFrame:
        """``I`` restricted to companies that are held: ``(d, d, 1.0)``."""
        held = self.edges.select(*self.keys, F.col("dst").alias("owner")).distinct()
        return held.select(*self.keys, "owner", F.col("owner").alias("target"), F.lit(1.0).alias("ratio"))

    def reach(self, depth: int, *, with_identity: bool = False, held_only: bool = False) -> DataFrame:
        """``T_depth = A + ... + A^depth`` (plus ``I`` if asked) as ``owner, target, ratio``.

        With ``held_only``, only for owners that are held; so are all rounds but the last.
        """
        reach = None
        for k in range(1, depth + 1):
            inner = held_only or k < depth
            base = self.base(held_only=inner)
            parts = [base]
            if reach is not None:
                parts.append(self.extend(reach, held_only=inner).select(*self.keys, "owner", "target", "ratio"))
            if with_identity and k == depth:
                parts.append(self.identity())
            if len(parts) == 1:
                reach = base
            else:
                # The sums lie where the next join needs them. The last ones are dealt out by owner
                # alone, so that an owner's figures of several days can be compared where they are.
                reach = (reduce(DataFrame.unionByName, parts).repartition(*(self.keys if k < depth or held_only else ()), "owner")
                         .groupBy(*self.keys, "owner", "target").agg(F.sum("ratio").alias("ratio")))
            if self.checkpoint_every and k < depth and k % self.checkpoint_every == 0:
                reach = cut_lineage(reach)
        return reach


def _check_hops(max_hops: int) -> None:
    if not isinstance(max_hops, int) or max_hops < 1:
        raise ValueError("max_hops must be an integer of at least 1")


def direct_holdings(edges: DataFrame, *, keys: tuple[str, ...] = ()) -> DataFrame:
    """One-edge walks: ``owner = src, via = target = dst``, zero ratios kept."""
    return edges.select(*keys, F.col("src").alias("owner"), F.col("dst").alias("via"),
                        F.col("dst").alias("target"), "ratio")


def propagate_holdings(edges: DataFrame, *, skew: SkewPolicy | None = DEFAULT_SKEW) -> DataFrame:
    """Two-edge walks ``v -> d -> t``: ``owner = v, via = d, target = t, ratio = A[v,d]*A[d,t]``.

    One propagation step: each holder is credited with its held companies' own
    direct stakes, scaled by its holding ratio, under the held company.
    """
    prop = _Propagator(edges, skew, None)
    return prop.extend(prop.base())


def merge_holdings(direct: DataFrame, indirect: DataFrame) -> DataFrame:
    """Adds indirect holdings to direct ones, summing rows of equal (owner, via, target)."""
    return (direct.select(*HOLDING_COLUMNS).unionByName(indirect.select(*HOLDING_COLUMNS))
            .groupBy("owner", "via", "target").agg(F.sum("ratio").alias("ratio")))


def look_through(edges: DataFrame, max_hops: int = DEFAULT_HOPS, *,
                 owners: DataFrame | None = None, skew: SkewPolicy | None = DEFAULT_SKEW,
                 checkpoint_every: int | None = CHECKPOINT_EVERY, keys: tuple[str, ...] = (),
                 by_stake: bool = False) -> DataFrame:
    """Each owner's stake in every company reachable by 1 to ``max_hops`` edges, split by ``via``.

    Columns ``owner, via, target, ratio`` (after any ``keys``, such as
    ``dt`` for many days at once); unique on the ids. ``owners`` (column
    ``owner``) limits the result to those listed. Lineage is cut every
    ``checkpoint_every`` rounds when the session names a checkpoint folder
    (only deep runs reach that many rounds).

    With ``by_stake``, the same holdings come as one row per stake, for
    ``nest_holdings``: ``owner, via, ratio`` of the stake itself, and in the arrays
    ``targets`` and ``shares`` what ``via`` holds, itself (1.0) included. They take a
    fraction of the room of single rows where they are moved and sorted.
    """
    _check_hops(max_hops)
    if max_hops == 1 and not by_stake:
        direct = direct_holdings(edges, keys=keys)
        return direct if owners is None else direct.join(owners, "owner", "left_semi").select(direct.columns)
    prop = _Propagator(edges, skew, checkpoint_every, keys)
    through = prop.reach(max_hops - 1, with_identity=True, held_only=True) if max_hops > 1 else prop.identity()
    if not by_stake:
        return prop.extend(through, owners=owners)
    held = through.groupBy(*keys, "owner").agg(F.collect_list(F.struct("target", "ratio")).alias("held"))
    held = held.select(*keys, "owner", F.col("owner").alias("target"), F.lit(1.0).alias("ratio"),
                       F.col("held.target").alias("targets"), F.col("held.ratio").alias("shares"))
    return prop.extend(held, carry=("targets", "shares"), owners=owners).drop("target")


def total_holdings(edges: DataFrame, max_hops: int = DEFAULT_HOPS, *,
                   skew: SkewPolicy | None = DEFAULT_SKEW,
                   checkpoint_every: int | None = CHECKPOINT_EVERY, keys: tuple[str, ...] = ()) -> DataFrame:
    """Effective stake per ``(owner, target)``: ``(A + ... + A^max_hops)[owner, target]``."""
    _check_hops(max_hops)
    return _Propagator(edges, skew, checkpoint_every, keys).reach(max_hops)


def direct_and_indirect(edges: DataFrame, max_hops: int = DEFAULT_HOPS, *,
                        skew: SkewPolicy | None = DEFAULT_SKEW) -> DataFrame:
    """Per reachable ``(owner, target)``: the direct stake and the stake through intermediaries.

    Columns ``owner, target, has_direct, direct_ratio, indirect_ratio,
    total_ratio``; the indirect part sums walks of 2 to ``max_hops`` edges.
    One aggregate produces both parts, and their sum is the total.
    """
    _check_hops(max_hops)
    prop = _Propagator(edges, skew, None)
    direct = prop.base().withColumn("_direct", F.lit(True))
    parts = [direct]
    if max_hops > 1:
        indirect = prop.extend(prop.reach(max_hops - 1, held_only=True)).select("owner", "target", "ratio")
        parts.append(indirect.withColumn("_direct", F.lit(False)))
    rows = reduce(DataFrame.unionByName, parts).repartition("owner")
    # Two figures per pair are kept while summing; the others follow from them.
    sums = rows.groupBy("owner", "target").agg(
        F.max(F.when(F.col("_direct"), F.coalesce("ratio", F.lit(0.0)))).alias("_stake"),
        F.coalesce(F.sum(F.when(~F.col("_direct"), F.col("ratio"))), F.lit(0.0)).alias("indirect_ratio"))
    direct_ratio = F.coalesce("_stake", F.lit(0.0))
    return sums.select("owner", "target", F.col("_stake").isNotNull().alias("has_direct"), direct_ratio.alias("direct_ratio"),
                       "indirect_ratio", (direct_ratio + F.col("indirect_ratio")).alias("total_ratio"))


def _longest_walks(edges: DataFrame, max_hops: int, skew: SkewPolicy | None) -> DataFrame:
    """Rows ``owner, target, hops, ratio, walks``, dealt out by owner, whose sums are the powers up to ``max_hops``."""
    _check_hops(max_hops)
    prop = _Propagator(edges, skew, None)
    rows = None
    for k in range(1, max_hops + 1):
        inner = k < max_hops
        base = prop.base(held_only=inner).withColumns({"walks": F.lit(1).cast("bigint"), "hops": F.lit(1)})
        if rows is None:
            rows = base
            continue
        longer = prop.extend(rows if k == 2 else _powers(rows), carry=("walks", "hops"), held_only=inner).drop("via")
        rows = base.unionByName(longer.withColumn("hops", F.col("hops") + 1)).repartition("owner")
    return rows


def _powers(rows: DataFrame) -> DataFrame:
    return rows.groupBy("owner", "target", "hops").agg(F.sum("ratio").alias("ratio"), F.sum("walks").alias("walks"))


def walk_powers(edges: DataFrame, max_hops: int = DEFAULT_HOPS, *,
                skew: SkewPolicy | None = DEFAULT_SKEW) -> DataFrame:
    """Per ``(owner, target, hops)``: the ``A^hops`` entry and the number of walks.

    ``ratio`` sums the products of walks of exactly ``hops`` edges and
    ``walks`` counts them (edges with ratio 0.0 count as links). All powers
    travel together, told apart by ``hops``, so each further hop costs one join,
    and they are aggregated before it, so counts never enumerate walks.
    """
    return _powers(_longest_walks(edges, max_hops, skew))


def holdings_by_hop(edges: DataFrame, max_hops: int = DEFAULT_HOPS, *,
                    skew: SkewPolicy | None = DEFAULT_SKEW) -> DataFrame:
    """Effective stake per ``(owner, target)`` split by walk length: ``A^hops`` entries."""
    return walk_powers(edges, max_hops, skew=skew).select("owner", "target", "hops", "ratio")


def reachability(edges: DataFrame, max_hops: int = DEFAULT_HOPS, *,
                 skew: SkewPolicy | None = DEFAULT_SKEW) -> DataFrame:
    """Per reachable ``(owner, target)``: the fewest edges on a walk and the number of walks."""
    return (_longest_walks(edges, max_hops, skew)
            .groupBy("owner", "target")
            .agg(F.min("hops").alias("min_hops"), F.sum("walks").alias("walks")))


def cyclic_core(edges: DataFrame, rounds: int = 2) -> DataFrame:
    """Edges that can lie on a closed walk: both ends have an incoming and an outgoing edge.

    Every vertex of a closed walk has an in-edge and an out-edge on the walk
    itself, so dropping other edges (repeatedly) loses no closed walk. Persons,
    which are never held, drop out in the first round.
    """
    core = materialize(edges.select("src", "dst", "ratio"))
    for _ in range(rounds):
        holders = core.select(F.col("dst").alias("src")).distinct()
        holding = core.select(F.col("src").alias("dst")).distinct()
        core = core.join(holders, "src", "left_semi").join(holding, "dst", "left_semi")
    return core.select("src", "dst", "ratio")


def circular_holdings(edges: DataFrame, max_hops: int = DEFAULT_HOPS, *,
                      skew: SkewPolicy | None = DEFAULT_SKEW) -> DataFrame:
    """Vertices holding part of themselves through closed walks of 1 to ``max_hops`` edges.

    Columns ``id, self_ratio, min_hops``. Only the cyclic core is walked.
    """
    powers = walk_powers(cyclic_core(edges), max_hops, skew=skew)
    return (powers.where(F.col("owner") == F.col("target"))
            .groupBy(F.col("owner").alias("id"))
            .agg(F.sum("ratio").alias("self_ratio"), F.min("hops").alias("min_hops")))


def holding_walks(edges: DataFrame, max_hops: int = DEFAULT_HOPS, *,
                  skew: SkewPolicy | None = DEFAULT_SKEW) -> DataFrame:
    """Every walk of 1 to ``max_hops`` edges: ``owner, path, hops, ratio``.

    ``path`` lists the vertices after ``owner``; ``ratio`` is the product of
    the edge ratios. The output is as large as the number of walks; it
    explains look-through figures and is meant for filtered owners or
    shallow depths on large graphs.
    """
    _check_hops(max_hops)
    prop = _Propagator(edges, skew, None)
    walks = None
    for hop in range(1, max_hops + 1):
        # Each round puts a stake in front of the walks that go on from it. Only holders that are
        # held take part before the last round, whose walks, the bulk, stay where they are found.
        inner = hop < max_hops
        found = prop.base(held_only=inner).select("owner", F.array("target").alias("path"), "target", F.array("ratio").alias("ratios"))
        if walks is not None:
            longer = prop.extend(walks.withColumn("ratio", F.lit(1.0)), carry=("path", "ratios"), held_only=inner)
            found = found.unionByName(longer.select("owner", F.concat(F.array("via"), "path").alias("path"), "target",
                                                    F.concat(F.array("ratio"), "ratios").alias("ratios")))
        walks = found
    # Multiplied from the owner on, so that the last digits don't depend on how walks were found.
    product = F.aggregate("ratios", F.lit(1.0), lambda so_far, ratio: so_far * ratio)
    return walks.select("owner", "path", F.size("path").alias("hops"), product.alias("ratio"))


def strongest_chains(edges: DataFrame, k: int = 3, max_hops: int = DEFAULT_HOPS, *,
                     skew: SkewPolicy | None = DEFAULT_SKEW) -> DataFrame:
    """Per ``(owner, target)``, the ``k`` walks of 1 to ``max_hops`` edges with the largest products of ratios.

    Ratios must be positive. Returns ``owner, target, rank, ratio, path`` with
    ``path`` as in ``holding_walks``. A strong chain goes on, after its first edge,
    along one of the strongest from there, so each round keeps ``k`` chains per
    pair and never lists all walks. Owners of a single stake, often the most, have
    the chains of their company in its order, so theirs are not ranked again.
    """
    _check_hops(max_hops)
    prop = _Propagator(edges, skew, None)
    best = Window.partitionBy("owner", "target").orderBy(F.desc("ratio"), "path")

    def step(chains: DataFrame, **which) -> DataFrame:
        longer = prop.extend(chains, carry=("path", "rank"), **which)
        return longer.select("owner", "target", "rank", "ratio", F.concat(F.array("via"), "path").alias("path"))

    def ranked(found: DataFrame) -> DataFrame:
        # Dealt out by owner alone, an owner's chains, which share most of their companies, travel
        # side by side and take little room. The next join needs them there too.
        return (found.select("owner", "ratio", "path").repartition("owner")
                .withColumn("target", F.coalesce(F.try_element_at("path", F.lit(-1)), "owner"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    # Every held company reaches itself by a chain without a stake.
    start = prop.identity().withColumns({"path": F.array().cast("array<bigint>"), "rank": F.lit(1)})
    chains = start
    for _ in range(1, max_hops):
        chains = ranked(start.unionByName(step(chains, held_only=True)))
    chains = materialize(chains)
    stakes = prop.base().groupBy("owner").agg(F.count("*").alias("stakes"))
    several = ranked(step(chains, owners=stakes.where("stakes > 1")))
    return step(chains, owners=stakes.where("stakes = 1")).unionByName(several.select("owner", "target", "rank", "ratio", "path"))
