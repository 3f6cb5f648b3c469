"""Sharding linked rows together by balanced label propagation.

Rows start spread evenly over the shards. In each round every group of linked
rows counts where its members are, and members move to the shard that holds
most of them, up to that shard's capacity. Rows without links, and members that
found no room, make way: those a full shard cannot keep go to the shards with
places left. Row counts therefore stay at most one apart after every round.

Groups larger than an eighth of a shard are few, and get their seats before the
rounds: the largest first, each whole in the fullest shard that has room for it. Only
a group that no shard has room for is cut, into pieces as large as the room allows.
Positions within shards are counted in bins, so no task sorts a whole shard.
Only DataFrame functions are used.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.llm.storage import saved

_BINS = 256


def numbered(rows: DataFrame, by: list[str], order: str, name: str) -> DataFrame:
    """Adds gapless numbers from 0 within each combination of ``by``, in about the order of ``order`` (a long)."""
    bin_ = F.shiftright(order, 56)  # signed: the order's 256 leading values
    rows = rows.withColumn("__bin", bin_)
    keys = [*by, "__bin"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("__n"))
    ahead = Window.partitionBy(*by).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(ahead), F.lit(0)).alias("__ahead"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(order, "__draw"))
    return (rows.withColumn(name, within).join(offsets, keys)
            .withColumn(name, (F.col(name) + F.col("__ahead") - 1).cast("long")).drop("__bin", "__ahead"))


def _capacity(shard: Column, rows: int, shards: int) -> Column:
    return F.lit(rows // shards) + (shard < rows % shards).cast("int")


def seats(sizes: dict[int, int], rooms: list[int]) -> list[tuple[int, int, int, int]]:
    """Places for groups of the given sizes in shards with the given rooms: group, first row, end, shard."""
    rooms, found = list(rooms), []
    waiting = [(-n, group, 0) for group, n in sizes.items()]
    heapify(waiting)
    while waiting:
        n, group, start = heappop(waiting)
        whole = [(room, shard) for shard, room in enumerate(rooms) if room >= -n]
        room, shard = min(whole) if whole else max((room, -shard) for shard, room in enumerate(rooms))
        shard, taken = abs(shard), min(-n, room)
        rooms[shard] -= taken
        found.append((group, start, start + taken, shard))
        if taken < -n:
            heappush(waiting, (n + taken, group, start + taken))
    return found


def _seated(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Adds ``__seat``, the shard of each row of a large group; other rows have none."""
    sizes = rows.where("__group is not null").groupBy("__group").agg(F.count("*").alias("n")).where(
        (F.col("n") > 1) & (F.col("n") > total // (8 * shards)))
    found = seats({r["__group"]: r["n"] for r in sizes.collect()},
                  [total // shards + (shard < total % shards) for shard in range(shards)])
    if not found:
        return rows.withColumn("__seat", F.lit(None).cast("int"))
    columns = [pa.array(c, kind) for c, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.int32()))]
    places = F.broadcast(rows.sparkSession.createDataFrame(
        pa.table(columns, names=["__group", "__from", "__to", "__seat"])))
    large = numbered(rows.join(places.select("__group").distinct(), "__group", "left_semi"), ["__group"], "__draw", "__row")
    large = large.join(places, (large["__group"] == places["__group"]) & (F.col("__row") >= F.col("__from"))
                       & (F.col("__row") < F.col("__to"))).select(*(large[c] for c in rows.columns), "__seat")
    return rows.join(places.select("__group").distinct(), "__group", "left_anti").withColumn(
        "__seat", F.lit(None).cast("int")).unionByName(large)


def _round(rows: DataFrame, total: int, shards: int, seed: int) -> DataFrame:
    """Moves linked rows to the shard that holds most of their group, within capacity."""
    held = rows.where("__group is not null and __seat is null").groupBy("__group", "__shard").agg(F.count("*").alias("n"))
    wanted = held.groupBy("__group").agg(
        F.max(F.struct("n", F.xxhash64("__group", "__shard", F.lit(seed)).alias("tie"), "__shard")).alias("best"),
        F.sum("n").alias("members")).where("members > 1").select("__group", F.col("best.__shard").alias("__to"))
    rows = rows.join(wanted, "__group", "left")
    # Seated rows come first, then linked ones, group by group, so that a full shard's end cuts one group at most.
    rows = rows.withColumn("__to", F.when(F.col("__seat").isNull(), F.col("__to")))
    class_ = F.when(F.col("__seat").isNotNull(), 0).when(F.col("__to").isNotNull(), 1).otherwise(2)
    rows = rows.withColumn("__line", F.when(F.col("__to").isNotNull(), F.col("__group")).otherwise(F.col("__draw")))
    rows = rows.withColumn("__want", F.coalesce("__seat", "__to", "__shard")).withColumn(
        "__rank", F.shiftleft(class_.cast("long"), 61) + F.shiftrightunsigned("__line", 3))
    placed = saved(numbered(rows, ["__want"], "__rank", "__place").drop("__to", "__rank"))
    fits = F.col("__place") < _capacity(F.col("__want"), total, shards)
    # Rows beyond a shard's capacity fill the places left elsewhere, shard by shard.
    filled = {r["__want"]: r["n"] for r in placed.where(fits).groupBy("__want").agg(F.count("*").alias("n")).collect()}
    at, target = 0, F.lit(None).cast("int")
    for shard in range(shards):
        room = total // shards + (shard < total % shards) - filled.get(shard, 0)
        target = F.when((F.col("__spare") >= at) & (F.col("__spare") < at + room), shard).otherwise(target)
        at += room
    kept = placed.where(fits).withColumn("__shard", F.col("__want")).drop("__line")
    spare = numbered(placed.where(~fits).withColumn("__all", F.lit(0)), ["__all"], "__line", "__spare")
    return saved(kept.drop("__want", "__place").unionByName(
        spare.withColumn("__shard", target).drop("__want", "__place", "__all", "__spare", "__line")))


def balanced_shards(rows: DataFrame, group: Column, key: Column, shards: int = 24, rounds: int = 3) -> DataFrame:
    """Adds ``shard`` and ``slot`` to each row, with rows of equal ``group`` together where they fit.

    Shards hold the same number of rows, or one more. Slots number a shard's
    rows from 0 without gaps. Rows whose ``group`` is null are linked with
    nothing. ``key`` settles the order; rows with equal keys, such as repeated
    rows, may change places with each other. Columns named ``shard`` or
    ``slot`` are replaced. Pass narrow rows: each round writes them anew.
    """
    rows = saved(rows.drop("shard", "slot").withColumns({"__group": F.xxhash64(group), "__draw": F.xxhash64(key)})
                 .withColumn("__group", F.when(group.isNotNull(), F.col("__group"))))
    total = rows.count()
    rows = _seated(rows, total, shards)
    rows = numbered(rows.withColumn("__all", F.lit(0)), ["__all"], "__draw", "__place")
    rows = saved(rows.withColumn("__shard", (F.col("__place") % shards).cast("int")).drop("__all", "__place"))
    for seed in range(rounds):
        rows = _round(rows, total, shards, seed)
    return numbered(rows, ["__shard"], "__draw", "slot").withColumnRenamed("__shard", "shard").drop(
        "__group", "__draw", "__seat")


def text_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 24) -> DataFrame:
    """Puts documents into shards, equal texts together: id, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 length plus 8. Null texts are linked with nothing.
    """
    text = F.col(text_col)
    rows = docs.select(
        id_col, (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.struct(F.xxhash64(text), F.crc32(text.cast("binary")))).alias("__text"))
    return balanced_shards(rows, F.col("__text"), F.struct(id_col, "__text"), shards).drop("__text")


def text_shards_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document of a folder's ``documents`` table; shards hold equal numbers of rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return text_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                    F.lit(None).cast("int").alias("grown_shard"))
