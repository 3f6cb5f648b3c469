"""A dataset manifest as a Merkle tree, with a proof for every row.

Each row is a leaf. The rows of each group, such as a source, form a tree whose
runs of neighbouring nodes are hashed into one node of the next level, and the
groups' roots form a last tree over them. A proof lists the siblings that turn a
row's hash into the root of the whole dataset, so that anyone who holds the
root can check a single row.

Proofs are found by pointer jumping. Every node first knows the siblings towards
its parent. Each self-join then appends the segment of the ancestor reached so
far, which doubles the distance, until all nodes reach the root. The leaves of a
run share all but the first step, so segments are kept once for each run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.ordering import positions
from stakelens.llm.storage import saved

_TOP = "^"  # names the tree over the groups; groups are named "" for null, else "=" and their value
_STEP = "struct<before: string, after: string>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Hash of a row's values, each written with its length in bytes, or as a dash where null."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts))


def siblings_digest(proof: Column) -> Column:
    """Hash of all siblings of a proof, from the row's own up to the root's children."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings of ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda h, s: digest(s["before"], h, s["after"]))


def _with_steps(members: DataFrame, *kept: str) -> DataFrame:
    """One row for each member of ``members.run``, with its neighbours' hashes as a ``step``."""
    hashes = F.transform("run", lambda m: m["hash"])
    return members.select(*kept, hashes.alias("hashes"), F.posexplode("run")).select(*kept, "col.*", F.struct(
        F.array_join(F.slice("hashes", F.lit(1), F.col("pos")), "").alias("before"),
        F.array_join(F.slice("hashes", F.col("pos") + 2, F.size("hashes")), "").alias("after")).alias("step"))


def _grow(nodes: DataFrame, arity: int, links: list[DataFrame]) -> DataFrame:
    """Hashes runs of nodes into parents until each tree has one node left; returns those.

    Adds to ``links``, level by level, each node's way to its parent.
    """
    tops = []
    while True:
        nodes = saved(nodes)
        tops.append(nodes.where("total = 1"))
        nodes = nodes.where("total > 1")
        if nodes.isEmpty():
            return reduce(DataFrame.unionByName, tops)
        runs = nodes.groupBy("tree", F.expr(f"place div {arity}").alias("place"), F.ceil(F.col("total") / arity).alias("total")).agg(
            F.sort_array(F.collect_list(F.struct("place", "hash", "node", "subroot"))).alias("run"))
        runs = runs.withColumn("up", F.struct("tree", F.lit(len(links) + 2).alias("level"), "place"))
        links.append(_with_steps(runs, "up").select("node", "up", "subroot", F.array("step").alias("path"), F.lit(len(links)).alias("level")))
        nodes = runs.select(F.col("up").alias("node"), "tree", "place", "total", F.lit(None).cast("string").alias("subroot"),
                            digest(F.array_join(F.transform("run", lambda m: m["hash"]), "")).alias("hash"))


def prove(rows: DataFrame, leaf: str, group: str, order: str, arity: int = 16, result: str = "manifest") -> DataFrame:
    """Adds to each row its proof of belonging to the dataset, as a struct column ``result``.

    ``leaf`` names the column with the row's hash (see ``row_digest``), ``group``
    the column whose values get a tree each, and ``order`` the column that orders
    their leaves; nulls come first in both. Runs of ``arity`` nodes share a parent;
    a tree of one node is its own root. The struct holds ``subroot`` (the group's
    root), ``root`` (the dataset's) and ``proof``, the siblings ``before`` and
    ``after`` at each level. Rows of equal order lie side by side, ordered by hash.
    An empty table gives an empty one.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = saved(rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("hash"),
                               F.monotonically_increasing_id().alias("draw"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")))
    placed = positions(leaves, [F.col("order").asc_nulls_first(), F.col("hash"), F.col("draw")], "tree")
    runs = saved(placed.groupBy("tree", F.expr(f"place div {arity}").alias("place"), "total").agg(
        F.sort_array(F.collect_list(F.struct("place", "hash", "draw", "row"))).alias("run")))
    runs = runs.withColumn("node", F.struct("tree", F.lit(1).alias("level"), "place"))
    hashes = F.transform("run", lambda m: m["hash"])
    first = runs.select("node", "tree", "place", F.ceil(F.col("total") / arity).alias("total"), F.lit(None).cast("string").alias("subroot"),
                        F.when(F.col("total") == 1, hashes[0]).otherwise(digest(F.array_join(hashes, ""))).alias("hash"))

    links: list[DataFrame] = []
    groups = saved(_grow(first, arity, links).select("node", F.lit(_TOP).alias("tree"), F.col("tree").alias("group"),
                                                     "hash", F.col("hash").alias("subroot")))
    top = _grow(positions(groups, [F.col("group")], "tree").drop("group"), arity, links).first()
    root = F.lit(top["hash"] if top else None).cast("string")
    if links:
        ways, reach = saved(reduce(DataFrame.unionByName, links)), 1
        while reach < len(links):
            # An ancestor this far up stems from a later level, of which there are fewer nodes.
            ahead = ways.where(F.col("level") >= reach).select(F.col("node").alias("at"), F.col("up").alias("next"),
                                                               F.col("subroot").alias("its_subroot"), F.col("path").alias("rest"))
            ways = saved(ways.join(ahead, ways["up"] == ahead["at"], "left").select(
                "node", F.coalesce("next", "up").alias("up"), F.coalesce("subroot", "its_subroot").alias("subroot"),
                F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path"), "level"))
            reach *= 2
        runs = runs.join(ways.where("node.level = 1").select("node", "subroot", "path"), "node", "left")
    else:
        runs = runs.withColumns({"subroot": F.lit(None).cast("string"), "path": F.lit(None).cast(f"array<{_STEP}>")})
    above = F.coalesce("path", F.array().cast(f"array<{_STEP}>"))
    proof = F.when(F.col("total") == 1, above).otherwise(F.concat(F.array("step"), above))
    proved = _with_steps(runs, "total", "subroot", "path").select("row", F.struct(
        F.coalesce("subroot", root).alias("subroot"), root.alias("root"), proof.alias("proof")).alias("made"))
    return proved.select(*(F.col(f"row.`{c}`").alias(c) for c in rows.columns if c != result), F.col("made").alias(result))


def manifest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of a folder's ``documents``, by source, checked against a copy in which some texts lost their capitals."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select("doc_id", "source", row_digest(*fields).alias("leaf"),
                         F.when(changed, row_digest(*fields[:-1], lowered)).alias("found"))
    proved = prove(leaves, "leaf", "source", "doc_id")
    proof, root = F.col("manifest.proof"), F.col("manifest.root")
    return proved.select("doc_id", "leaf", "manifest.subroot", "manifest.root", siblings_digest(proof).alias("proof_sha256"),
                         folded(F.coalesce("found", "leaf"), proof).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
