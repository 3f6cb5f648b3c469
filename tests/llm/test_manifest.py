"""Row proofs against a plain rebuild of the tree, over small rows that hold odd cases."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from stakelens.llm.manifest import folded, manifest_report, prove, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, arity):
    """The root over some hashes, and each one's siblings before and after it, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, range(len(at))):
            low = at[i] // arity * arity
            way.append((nodes[low:at[i]], nodes[at[i] + 1:low + arity]))
            at[i] //= arity
        nodes = [sha(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], ways


def leaf(row, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}"
                 for v in (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)))


def rebuilt(rows, arity=16):
    """Per id: leaf, subroot, root and siblings."""
    groups = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(row["source"], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r, r["text"]) for r in groups[s]], arity) for s in order}
    root, tops = tree([trees[s][0] for s in order], arity)
    return {r["doc_id"]: (leaf(r, r["text"]), trees[s][0], root, way + top)
            for s, top in zip(order, tops) for r, way in zip(groups[s], trees[s][1])}


def made_up(sizes):
    """Documents by source, some with nulls, empty or long texts."""
    texts = [None, "", "Äpfel AND Birnen", "MIXED case", "plain", "LONG " * 5000]
    sources = [s for s, n in sizes.items() for _ in range(n)]
    return [{"doc_id": (i * 7919) % 100_003, "text": texts[i % 6], "lang": [None, "en"][i % 2], "source": s,
             "n_chars": [None, i][i % 3 > 0]} for i, s in enumerate(sources)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 1}, {"a": 17}, {None: 3, "": 16, "a": 300, "é": 1, "z": 33},
                                   {f"host{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_report_matches_a_rebuilt_tree(spark, tmp_path, sizes):
    rows = made_up(sizes)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    known, found = rebuilt(rows), manifest_report(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    texts = {r["doc_id"]: r for r in rows}
    for row in found:
        own, subroot, root, way = known[row.doc_id]
        text = texts[row.doc_id]["text"]
        if text is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0:
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        end = leaf(texts[row.doc_id], text)
        for before, after in way:
            end = sha(*before, end, *after)
        siblings = sha(*(h for before, after in way for h in before + after))
        assert tuple(row) == (row.doc_id, own, subroot, root, siblings, end, end == root)


def test_proofs_with_repeated_and_null_keys_and_clashing_columns(spark):
    rows = [(1, "x", "t"), (1, "x", "t"), (None, "x", "t"), (None, None, None), (2, "x", "u")] * 9
    docs = spark.createDataFrame(rows, "place long, `tree` string, run string").withColumn("leaf", row_digest(F.col("place"), F.col("run")))
    found = prove(docs, "leaf", "tree", "place", arity=2)
    assert found.columns == ["place", "tree", "run", "leaf", "manifest"]
    checked = found.select(folded(F.col("leaf"), F.col("manifest.proof")).alias("end"), "manifest.root").distinct().collect()
    assert len(checked) == 1 and checked[0].end == checked[0].root
    assert found.count() == len(rows)
    assert prove(docs.limit(0), "leaf", "tree", "place").collect() == []
