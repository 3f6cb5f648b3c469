"""Groups of linked companies, and rings of companies that own one another.

Both searches go on until nothing changes, however long the chains are, and
write each round's state to the shared folder. Rounds halve distances, so their
number grows with the logarithm of a chain's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.operators.lookthrough import cyclic_core
from stakelens.session import written


def _fingerprint(rows: DataFrame) -> tuple:
    """Tells two sets of rows apart, whatever their order."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id of each linked group, for every id in it: ``id``, ``component``.

    ``links`` has two columns of ids; direction, repeats and links of an id with
    itself don't matter. In turn, each id's larger neighbours and its smaller ones
    are linked with the smallest of its neighbours instead. That ends in one star per
    group, without ever holding an id's neighbours together.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy(F.col("id").alias("of")).agg(F.least(F.min("to"), F.col("of")).alias("least"))
        # An id's larger neighbours move to the smallest id around it.
        edges = both.where("to > id").join(least, F.col("id") == F.col("of")).select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        edges = written(edges)
        least = edges.groupBy(F.col("id").alias("of")).agg(F.min("to").alias("least"))
        # So do its smaller ones, and the id itself.
        smaller = edges.join(least, F.col("id") == F.col("of")).where("to <> least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        edges = written(smaller.unionByName(least.select(F.col("of").alias("id"), F.col("least").alias("to"))).distinct())
    return edges.select("id", F.col("to").alias("component")).unionByName(
        edges.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct())


def corporate_groups(stakes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every company's group: all companies joined by stakes of ``threshold`` or more, in either direction.

    ``stakes`` are resolved edges between companies. Returns ``company``,
    ``group_id`` (the group's smallest id) and ``members``. A company without
    such a stake is a group of its own. NaN links nothing.
    """
    linked = connected_components(stakes.where((F.col("ratio") >= threshold) & ~F.isnan("ratio")).select("src", "dst"))
    companies = stakes.select(F.col("src").alias("company")).unionByName(stakes.select(F.col("dst").alias("company"))).distinct()
    groups = written(companies.join(linked, F.col("company") == F.col("id"), "left")
                     .select("company", F.coalesce("component", "company").alias("group_id")))
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("members")), "group_id").select("company", "group_id", "members")


def _reaching(edges: DataFrame) -> DataFrame:
    """Per id, the smallest id that reaches it (``above``) and the smallest that it reaches (``below``), itself included."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    labels, before = written(ids.select("id", F.col("id").alias("above"), F.col("id").alias("below"))), None
    while (now := _fingerprint(labels)) != before:
        before = now
        none = F.lit(None).cast("long")
        ends = labels.select(F.col("id").alias("end"), F.col("above").alias("its_above"), F.col("below").alias("its_below"))
        down = edges.join(ends, F.col("src") == F.col("end")).select(F.col("dst").alias("id"), F.col("its_above").alias("above"), none.alias("below"))
        up = edges.join(ends, F.col("dst") == F.col("end")).select(F.col("src").alias("id"), none.alias("above"), F.col("its_below").alias("below"))
        # What reaches an id that reaches this one does so too, which doubles the distance.
        far_up = labels.join(ends, F.col("above") == F.col("end")).select("id", F.col("its_above").alias("above"), none.alias("below"))
        far_down = labels.join(ends, F.col("below") == F.col("end")).select("id", none.alias("above"), F.col("its_below").alias("below"))
        labels = written(down.unionByName(up).unionByName(far_up).unionByName(far_down).unionByName(labels)
                         .groupBy("id").agg(F.min("above").alias("above"), F.min("below").alias("below")))
    return labels


def ownership_rings(stakes: DataFrame) -> DataFrame:
    """Companies that own parts of one another in a circle of any length.

    ``stakes`` are resolved edges between companies; only ratios above 0 count, and
    NaN doesn't. In a ring, every member reaches every other along stakes.
    Returns ``company``, ``ring_id`` (the ring's smallest id), ``members`` and
    ``inside_ratio``, what the ring's members hold of this company, itself
    included. A company that only holds itself is no ring.
    """
    stakes = stakes.where((F.col("ratio") > 0) & ~F.isnan("ratio"))
    edges, found = written(cyclic_core(stakes.where("src <> dst")).select("src", "dst")), None
    while not edges.isEmpty():
        labels = _reaching(edges)
        # The smallest id that reaches a member and that it reaches is the same: the ring's own.
        ring = labels.where("above = below").select(F.col("id").alias("company"), F.col("above").alias("ring_id"))
        found = ring if found is None else found.unionByName(ring)
        # Members of one ring agree in both; other stakes lie on none.
        rest = labels.where("above <> below")
        source, target = (rest.select(F.col("id").alias(c), F.struct("above", "below").alias(f"{c}_of")) for c in ("src", "dst"))
        edges = written(edges.join(source, "src").join(target, "dst").where("src_of = dst_of").select("src", "dst"))
    if found is None:
        found = stakes.select(F.col("src").alias("company"), F.col("src").alias("ring_id")).limit(0)
    sizes = found.groupBy("ring_id").agg(F.count("*").alias("members")).where("members > 1")
    rings = written(found.join(sizes, "ring_id").select("company", "ring_id", "members"))
    holder = rings.select(F.col("company").alias("src"), F.col("ring_id").alias("holder_ring"))
    inside = (stakes.join(holder, "src").join(rings, F.col("dst") == F.col("company")).where("holder_ring = ring_id")
              .groupBy("company").agg(F.sum("ratio").alias("inside_ratio")))
    return rings.join(inside, "company").select("company", "ring_id", "members", "inside_ratio")
