"""Removing passages that occur more than once in a corpus, by level-wise doubling.

A passage of ``window`` words can only repeat if the shorter runs of words in it
repeat too. So short runs are counted first, and only stretches of text whose
runs repeat are looked at again with runs of twice the length, until the runs
are as long as the window itself. At each length a window is represented by its
runs with the smallest hash: equal windows choose equal runs, and about one run
in fifteen has to be counted at the first length.

Runs are counted by hash with map-side sums. A run seen once carries its own
place along, so what comes back to the texts is a list of places, not a join of
all occurrences, and no passage's copies ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.storage import saved
from stakelens.llm.words import SPACES, alphabet, slices, window_hashes, words_of

LETTERS = alphabet(SPACES, fold_case=False)
#: Shortest run of words worth counting.
_SHORTEST = 8
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def run_lengths(window: int) -> list[int]:
    """Lengths to count, each at most twice the one before, ending with ``window``."""
    lengths = [window]
    while lengths[0] > 2 * _SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` of each ``size`` neighbouring values."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = best(values[:-step], values[step:])
        length += step
    return values


def _windows(hashes: np.ndarray, first: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs; for each window the smallest of its runs; which windows lie in one text."""
    runs = window_hashes(hashes, length)
    least = _sliding(np.minimum, runs, window - length + 1)
    room = np.repeat(first[1:], np.diff(first))[:len(least)] - np.arange(len(least))
    return runs, least, room >= window


def chosen_runs(hashes: np.ndarray, first: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that are the smallest in some window."""
    if len(hashes) < window:
        return np.zeros(0, np.int64), hashes[:0]
    runs, least, whole = _windows(hashes, first, length, window)
    edge = np.zeros(window - length, np.uint64)
    most = _sliding(np.maximum, np.concatenate([edge, np.where(whole, least, np.uint64(0)), edge]), window - length + 1)
    places = np.flatnonzero(most == runs)
    return places, runs[places]


def repeated_stretches(hashes: np.ndarray, first: np.ndarray, once: np.ndarray, length: int,
                       window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches covered by windows none of whose chosen runs is in ``once``."""
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs, least, whole = _windows(hashes, first, length, window)
    single = np.full(len(runs), _LAST)
    single[once] = runs[once]
    repeats = whole & (_sliding(np.minimum, single, window - length + 1) != least)
    starts = np.flatnonzero(repeats)
    text = np.searchsorted(first, starts, "right")
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] > starts[:-1] + window) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    return starts[begins], starts[np.append(begins[1:], len(starts)) - 1] + window if len(starts) else starts


def _of_texts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for low, _, data, bounds in slices(texts):
        words = words_of(data, bounds, LETTERS)
        yield low, words.hashes, words.first


def _of_hashes(stretches: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    _, offsets, data = stretches.buffers()
    bounds = np.frombuffer(offsets, np.int32)[stretches.offset:stretches.offset + len(stretches) + 1].astype(np.int64)
    rows = 1 << 11
    for low in range(0, len(stretches), rows):
        here = bounds[low:low + rows + 1]
        yield low, np.frombuffer(data, np.uint8)[here[0]:here[-1]].copy().view(np.uint64), (here - here[0]) // 8


Reader = Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def _seen_once(rows: DataFrame, read: Reader, length: int, window: int) -> DataFrame:
    """For each stretch, the places of its chosen runs that occur nowhere else."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, start = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for low, hashes, first in read(batch.column(2)):
                places, runs = chosen_runs(hashes, first, length, window)
                row = np.searchsorted(first, places, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), pa.array(doc[low + row]), pa.array(start[low + row]),
                     pa.array((places - first[row]).astype(np.int32))], names=["run", "doc", "start", "place"])

    runs = rows.mapInArrow(emit, "run long, doc long, start int, place int")
    single = runs.groupBy("run").agg(
        F.count("*").alias("n"), *(F.max(c).alias(c) for c in ("doc", "start", "place"))).where("n = 1")
    return single.groupBy("doc", "start").agg(F.collect_list("place").alias("once"))


def _longer(rows: DataFrame, read: Reader, length: int, window: int) -> DataFrame:
    """The stretches whose runs of ``length`` words repeat, as hashes of their words."""

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, start = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            once = batch.column(3)
            bounds = np.concatenate([[0], np.cumsum(once.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            places = once.flatten().to_numpy(zero_copy_only=False)
            for low, hashes, first in read(batch.column(2)):
                here = bounds[low:low + len(first)]
                single = places[here[0]:here[-1]] + np.repeat(first[:-1], np.diff(here))
                begins, ends = repeated_stretches(hashes, first, single, length, window)
                row = np.searchsorted(first, begins, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[low + row]), pa.array((start[low + row] + begins - first[row]).astype(np.int32)),
                     pa.array([hashes[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    names=["doc", "start", "words"])

    joined = rows.join(_seen_once(rows, read, length, window), ["doc", "start"], "left")
    return saved(joined.select("doc", "start", rows.columns[2], "once")
                 .mapInArrow(narrow, "doc long, start int, words binary"))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        words = (text or "").encode().split()  # on the same six characters as everywhere here
        kept, at = [], 0
        for cut in sorted(cuts or [], key=lambda c: c["start"]):
            kept += words[at:cut["start"]]
            at = cut["start"] + cut["length"]
        kept += words[at:]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                             result: str = "deduplicated") -> DataFrame:
    """Adds each document without the passages that occur elsewhere, as a struct column ``result``.

    A word goes if any ``window`` consecutive words that cover it also start at
    another place of the corpus, in the same document or not. Every copy goes;
    windows are judged on the texts as given. The struct holds ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by single spaces. Null and
    empty texts have no words. Texts shorter than a window stay whole. Repeated
    rows count as copies of each other. Other columns stay; one named like
    ``result`` is replaced.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    rows: DataFrame = docs.select(key.alias("doc"), F.lit(0).alias("start"), F.col(text_col).alias("text"))
    read: Reader = _of_texts
    for length in run_lengths(window):
        rows = _longer(rows, read, length, window)
        read = _of_hashes
    name = "__repeated_passages"
    spans = rows.groupBy(F.col("doc").alias(f"{name}_of")).agg(F.collect_set(F.struct(
        "start", (F.octet_length("words") / 8).cast("int").alias("length"))).alias(name))
    without = F.arrow_udf(_without, "n_words long, n_removed long, text string").asNondeterministic()
    return (docs.join(spans, key == F.col(f"{name}_of"), "left")
            .withColumn(result, without(F.col(text_col), F.col(name)))
            .drop(name, f"{name}_of"))


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document in a folder's ``documents`` table repeat, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = F.col("deduplicated")
    return remove_repeated_passages(docs).select(
        "doc_id", kept.n_words.alias("n_words"), kept.n_removed.alias("n_removed"),
        F.sha2(kept.text, 256).alias("kept_sha256"))
