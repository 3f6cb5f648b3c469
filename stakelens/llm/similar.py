"""Joining documents whose sets of word n-grams overlap by most of their size.

Documents with equal sets are joined first and go on as one set. Each other set
enters the index lists of the first shingles in its order: rare ones before
common ones, these by frequency, and by hash among equals. Two sets that are similar enough share a
shingle among those, so only lists with two sets or more matter.

Relations between sets spare most comparisons. First every set is compared with
one leader: the set that leads most of its lists. Sets similar to the same leader
are then known to be connected, whatever their own similarity, and pairs among
them are skipped as a block. This is repeated with other leaders while it connects
many sets. What is left is compared pair by pair, where the
positions in the list still allow enough overlap. Thousands of near copies thus
cost thousands of comparisons, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.llm.storage import saved
from stakelens.llm.words import SPACES, alphabet, joined, mixed, slices, window_hashes, words_of

LETTERS = alphabet(SPACES, fold_case=True)
#: Most shingles that are told apart by frequency; any number gives the same result, at another cost.
_COMMON = 1 << 20
#: Of a large set with mostly rare shingles, so many suffice: similar sets then share at least
#: half of their rare shingles, and the chance that fewer than 3 are among the 52 smallest is below 1e-12.
_ENOUGH, _SHARED = 52, 3


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for _, _, data, bounds in slices(texts):
        words = words_of(data, bounds, LETTERS)
        windows = window_hashes(words.hashes, size)
        for low, high in zip(words.first[:-1], words.first[1:]):
            if high - low >= size:
                yield np.unique(windows[low:high - size + 1])
            elif high > low:
                whole = words.hashes[low:low + 1]
                for i in range(low + 1, high):
                    whole = joined(whole, words.hashes[i:i + 1])
                yield mixed(whole + np.uint64(high - low))
            else:
                yield words.hashes[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def common_shingles(docs: DataFrame, text: Column, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles' sorted hashes and how often each was counted, at most ``_COMMON`` of them.

    All texts are read, and one occurrence in eight counts. The counts only order
    the index: they decide how long its lists get, not which documents are linked.
    """

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in slices(batch.column(0)):
                hashes = window_hashes(words_of(data, bounds, LETTERS).hashes, size)
                draw = mixed(hashes + np.arange(first, first + len(hashes), dtype=np.uint64) * np.uint64(len(data) | 1))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[draw & np.uint64(7) == 0].view(np.int64))], names=["shingle"])

    # Steps of a quarter of a power of two find the least count that fits, without a global sort.
    counted = saved(docs.select(text.alias("text")).mapInArrow(drawn, "shingle long").groupBy("shingle")
                    .agg(F.count("*").alias("n")).where("n > 2").withColumn("step", F.floor(4 * F.log2("n"))))
    least, total = None, 0
    for step, n in sorted(counted.groupBy("step").count().collect(), reverse=True):
        total += n
        if total > _COMMON:
            break
        least = step
    top = counted.where(F.col("step") >= F.lit(least)).select("shingle", "n").toPandas()
    hashes = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top["n"].to_numpy(np.int64)[order]


def frequencies(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How often each shingle was counted; 0 for those that are not common."""
    hashes, counts = common
    if not len(hashes):
        return np.zeros(len(shingles), np.int64)
    at = np.minimum(np.searchsorted(hashes, shingles), len(hashes) - 1)
    return np.where(hashes[at] == shingles, counts[at], 0)


def indexed(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Each document's set: its id, its number of shingles, and those under which it is indexed."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, F.col(text_col), size))

    def describe(texts: pa.Array) -> pa.Array:
        ids, sizes, prefixes, least = [], [], [], []
        for shingles in shingle_sets(texts, size):
            n = len(shingles)
            often = frequencies(shingles, common.value)
            ordered = shingles[np.argsort(often, kind="stable")]
            length = n - -(-percent * n // 100) + 1 if n else 0
            mostly_rare = length > _ENOUGH and 2 * np.count_nonzero(often == 0) >= n
            if mostly_rare:
                length = _ENOUGH
            least.append(_SHARED if mostly_rare else 1)
            ids.append(_set_id(shingles) if n else None)
            sizes.append(n)
            prefixes.append(ordered[:length].view(np.int64))
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(bounds, np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64))
        return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                                           pa.array(least, pa.int32()), lists], names=["set", "n", "least", "prefix"])

    describe_ = F.arrow_udf(describe, "set long, n long, least int, prefix array<long>").asNondeterministic()
    return saved(docs.select(F.col(id_col).alias("id"), describe_(F.col(text_col)).alias("s")).select("id", "s.*"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that are similar, by comparing all their shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.sort(np.concatenate([left, right]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]],
                                             names=["a", "b"])

    first, second = (sets.select(F.col("set").alias(c), F.col("shingles").alias(f"{c}_shingles")) for c in "ab")
    return saved(pairs.join(first, "a").join(second, "b").select("a", "b", "a_shingles", "b_shingles")
                 .mapInArrow(compare, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each connected component, for every member: (set, component)."""
    edges = saved(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = saved(edges.groupBy(F.col("a").alias("set")).agg(F.min("b").alias("b"))
                   .select("set", F.least("set", "b").alias("component")))
    while True:
        near = edges.join(labels, edges.b == labels.set).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.set == near.a).select("set", "component", F.least("component", "near").alias("to"))
        # Follow the new label's own label too, so that long chains take few rounds.
        jump = labels.select(F.col("set").alias("to"), F.col("component").alias("next"))
        moved = saved(lower.join(jump, "to").select("set", F.least("to", "next").alias("component"),
                                                    (F.least("to", "next") < F.col("component")).alias("moved")))
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                      percent: int = 75) -> DataFrame:
    """Groups documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns for each row the id, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to. Letters A-Z count as a-z. A text with fewer
    words is one shingle; null texts and texts without words are linked with
    nothing. Repeated rows are linked with each other. Sets are compared
    exactly; hashes of 64 bits stand for shingles and sets.
    """
    documents = indexed(docs, id_col, text_col, size, percent)
    distinct = documents.where("set is not null").groupBy("set").agg(F.min("id").alias("id"))
    posted = (documents.join(distinct, ["set", "id"], "left_semi").dropDuplicates(["set", "id"])
              .select("set", "n", "least", F.posexplode("prefix").alias("place", "shingle")))
    posted = saved(posted)
    lists = posted.groupBy("shingle").agg(F.min("set").alias("x"), F.max("set").alias("y")).where("x < y")
    posted = saved(posted.join(lists.select("shingle"), "shingle", "left_semi"))

    # The whole sets of all documents that share a list with another.
    wanted = posted.select("set").distinct().join(distinct, "set").select(F.col("id").alias("__id"), "set")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            same = pa.array([len(s) > 0 and _set_id(s) == x for s, x in zip(sets, batch.column(0).to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(same), pa.array([s.tobytes() for s in sets], pa.binary()).filter(same)],
                                             names=["set", "shingles"])

    sets = saved(docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).join(wanted, "__id")
                 .select("set", "__text").mapInArrow(whole, "set long, shingles binary"))

    most = Window.partitionBy("a").orderBy(F.desc("lists"), "b")
    links = known = None
    members = posted.withColumn("component", F.col("set"))
    for turn in count():
        # Each list gets another leader in each turn; a set is compared with the one that leads most of its lists.
        leaders = members.groupBy("shingle").agg(F.min(F.struct(
            F.xxhash64("set", F.lit(turn)).alias("draw"), "set", "component")).alias("first"))
        pairs = (members.join(leaders, "shingle").where("component <> first.component")
                 .groupBy(F.col("set").alias("a"), F.col("first.set").alias("b")).agg(F.count("*").alias("lists"))
                 .withColumn("rank", F.row_number().over(most)).where("rank = 1").select("a", "b"))
        found = _similar(pairs, sets, percent)
        links = found if links is None else links.unionByName(found)
        known = components(links)
        members = posted.join(known, "set", "left").withColumn("component", F.coalesce("component", "set"))
        mixed_lists = members.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        members = saved(members.join(mixed_lists.select("shingle"), "shingle", "left_semi"))
        if 200 * found.count() <= members.select("set").distinct().count():
            break  # few sets found company this time, so few pairs are left to skip
    left, right = members.alias("l"), members.alias("r")
    needed = F.ceil(percent * (F.col("l.n") + F.col("r.n")) / (100 + percent))
    # From the first shingle that two sets share, both must go on for as many as they need in common.
    early = (F.least("l.least", "r.least") > 1) | (F.least(F.col("l.n") - F.col("l.place"), F.col("r.n") - F.col("r.place")) >= needed)
    rest = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.set") < F.col("r.set")) & early
                     & (F.col("l.component") != F.col("r.component"))
                     & (100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n")))
    # After a pair's last common place in the lists, no more can be common than the shorter rest.
    room = F.min(F.least(F.col("l.n") - F.col("l.place"), F.col("r.n") - F.col("r.place"))) - 1
    rest = rest.groupBy(F.col("l.set").alias("a"), F.col("r.set").alias("b")).agg(
        F.count("*").alias("shared"), F.min(F.least("l.least", "r.least")).alias("least"), room.alias("room"),
        F.max(needed).alias("needed")).where("shared >= least and shared + room >= needed")
    more = _similar(rest.select("a", "b"), sets, percent)
    final = components(links.unionByName(more)) if not more.isEmpty() else known

    labelled = documents.join(final, "set", "left").withColumn("__of", F.coalesce("component", "set"))
    smallest = labelled.where("__of is not null").groupBy("__of").agg(F.min("id").alias("component_id"))
    return labelled.join(smallest, "__of", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def similar_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of a folder's ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
