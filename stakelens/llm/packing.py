"""Packing tokenized documents into as few sequences of a fixed length as possible.

Pieces are dealt to groups of bounded size, and each group is packed best-fit
decreasing: the longest piece first, into the fullest sequence with room for it.
A dual feasible function gives a lower bound that no packing can beat, for all
pieces and for each group's share of them. A group a sequence or more above its
bound gives back the pieces of all its unfilled sequences, other groups only
those of sequences that could take a further piece. These pieces meet in new
groups and are packed again, until the whole count reaches the bound or an
exchange saves nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakelens.llm.storage import saved
from stakelens.llm.tokens import encoder
from stakelens.llm.words import slices

#: Pieces in a batch sent back to Spark.
_BATCH = 4096


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096,
                 end: int = 1) -> DataFrame:
    """Tokenizes each text, closes it with the id ``end``, and cuts it into pieces of at most ``capacity`` ids.

    ``tokenizer`` is a file of the ``tokenizers`` library that drops white space;
    only the driver reads it. One row per piece: the document's id, ``piece``
    (from 0), ``start`` (the ids before it), ``length``, ``ids`` (unsigned 32-bit
    integers, little-endian) and ``key``, which tells all pieces apart. Null and
    empty texts are one piece that holds only ``end``.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition.value, end)
        for batch in batches:
            for low, high, data, bounds in slices(batch.column(1)):
                ids, first = coder.encode(data, bounds)
                pieces = -(-np.diff(first) // capacity)
                of = np.repeat(np.arange(low, high), pieces)
                number = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = number * capacity
                froms = first[of - low] + starts
                lengths = np.minimum(first[of - low + 1] - froms, capacity)
                for at in range(0, len(of), _BATCH):
                    part = slice(at, at + _BATCH)
                    offsets = 4 * np.append(froms[part], froms[part][-1] + lengths[part][-1])
                    own = ids[offsets[0] // 4:offsets[-1] // 4].astype("<u4")
                    binary = pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [
                        None, pa.py_buffer((offsets - offsets[0]).astype(np.int32)), pa.py_buffer(own)])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(of[part])), pa.array(number[part], pa.int32()), pa.array(starts[part], pa.int64()),
                         pa.array(lengths[part], pa.int64()), binary], names=[id_col, "piece", "start", "length", "ids"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    return saved(docs.select(id_col, text_col).mapInArrow(cut, schema).withColumn("key", F.monotonically_increasing_id()))


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[int, np.ndarray]:
    """A number of bins that no packing of ``counts`` items of each of the ``lengths`` can go below.

    Each function below says what part of a bin an item is worth. What fits into
    one bin is worth one at most, so the worth of all items is a lower bound.
    Also returns each length's worth by the function that gives the highest one.
    """
    best, by = -1, (np.zeros(len(lengths), np.int64), 1)
    for least in {0, *(int(x) for x in lengths if 2 * x <= capacity)}:
        # Items that leave less than ``least`` free are worth a bin, and smaller ones nothing.
        worth = np.where(lengths > capacity - least, capacity, np.where(lengths >= least, lengths, 0))
        bound = -(-int(worth @ counts) // capacity)
        if bound > best:
            best, by = bound, (worth, capacity)
    for k in range(1, 20):
        # Rounds down to whole kths of a bin, where k + 1 times the length is no whole number of bins.
        whole = (k + 1) * lengths
        worth = np.where(whole % capacity == 0, k * lengths, whole // capacity * capacity)
        bound = -(-int(worth @ counts) // (k * capacity))
        if bound > best:
            best, by = bound, (worth, k * capacity)
    return best, by[0] / by[1]


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Packs lengths given in falling order: each one's bin and its place there, and each bin's free room."""
    bins, places, room = [], [], []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r free
    for length in lengths:
        fits = rooms >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            bin_ = by_room[free].pop()
            if not by_room[free]:
                rooms ^= 1 << free
        else:
            free, bin_ = capacity, len(room)
            room.append(capacity)
        bins.append(bin_)
        places.append(capacity - free)
        room[bin_] = free - length
        by_room[free - length].append(bin_)
        rooms |= 1 << (free - length)
    return bins, places, room


def pack(items: DataFrame, capacity: int = 4096, group_size: int = 8192, exchanges: int = 8) -> DataFrame:
    """Places items (``key``, ``length``) in sequences: ``key``, ``sequence_id``, ``offset``.

    Lengths are whole numbers from 0 to ``capacity``, and keys are different whole
    numbers. Offsets and lengths tile each sequence from 0 without gaps. About
    ``group_size`` items are packed at once, so no task sees more of them,
    however many there are. A sequence has the key of its first item.
    """
    schema = "key long, length long, sequence_id long, offset long, open boolean"

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("key", "ascending")])
        keys, lengths = group["key"].to_numpy(), group["length"].to_numpy()
        bins, places, room = (np.array(x) for x in best_fit(lengths.tolist(), capacity))
        firsts = np.zeros(len(room), np.int64)
        firsts[bins[::-1]] = keys[::-1]  # the first item of each bin is written last
        gap = len(room) - worth[np.searchsorted(known, lengths)].sum()
        open_ = room >= (1 if gap >= 1 else max(1, known[0]))
        return pa.table({"key": keys, "length": lengths, "sequence_id": firsts[bins], "offset": places, "open": open_[bins]})

    short = items.where(F.col("length") < capacity)
    done = [items.where(F.col("length") >= capacity).select("key", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    sizes = short.groupBy("length").agg(F.count("*").alias("n")).toPandas()  # at most ``capacity`` rows
    sizes = sizes.sort_values("length")
    known = sizes["length"].to_numpy(np.int64)
    least, worth = lower_bound(known, sizes["n"].to_numpy(np.int64), capacity)
    waiting, left, closed, before = short.select("key", "length"), int(sizes["n"].sum()), 0, None
    for turn in range(exchanges + 1):
        groups = -(-left // group_size)
        dealt = waiting.withColumn("group", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(max(1, groups))))
        packed = saved(dealt.groupBy("group").applyInArrow(fill, schema))
        used = packed.agg(F.count_distinct("sequence_id").alias("all"),
                          F.count_distinct(F.when(F.col("open"), F.col("sequence_id"))).alias("open"),
                          F.count_if("open").alias("left")).first()
        if before is not None and used["all"] >= before[1]:
            packed, used = before[0], None  # the exchange saved nothing, so the items stay where they were
        if used is None or groups <= 1 or closed + used["all"] <= least or turn == exchanges:
            done.append(packed.select("key", "sequence_id", "offset"))
            return reduce(DataFrame.unionByName, done)
        done.append(packed.where(~F.col("open")).select("key", "sequence_id", "offset"))
        waiting = packed.where("open")
        before, left, closed = (waiting, used["open"]), used["left"], closed + used["all"] - used["open"]
        waiting = waiting.select("key", "length")


def packing_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of a folder's ``documents`` lies in sequences of 4096 tokens, with a checksum of its ids.

    ``tokenizers`` is the folder of tokenizer files, else the one that ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    places = pack(pieces.select("key", "length"))
    return pieces.select("key", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).join(places, "key").drop("key")
