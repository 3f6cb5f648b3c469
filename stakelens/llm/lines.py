"""Removing lines that repeat an earlier line, exactly or but for one word.

Two lines that differ in one word (changed, added or left out) become equal when
that word is deleted. So every line offers each of its variants with one word
deleted, and the line itself, as hashed keys. Equal keys join lines whose edit
distance is verified by the key itself, since it names the place of the deletion:
lines with equal variants and equal places differ in that word alone, and a line
equal to another's variant lacks one word of it. Each key only needs its earliest
line, so no key's lines are ever paired with one another.

Few lines have a near copy, so halves of lines are compared first: one word cannot
change both. Only lines that share a half with a different line offer variants, and
exact repeats offer themselves. In a line of few words, one word changes too much of
what it says, so short lines are only compared whole. What these joins find is sent to the texts while it is
small, and shuffled like any join when it is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.storage import saved
from stakelens.llm.words import SPACES, alphabet, mixed, powers, slices, words_of

LETTERS = alphabet(SPACES, fold_case=False)
#: Stands for the place of the deleted word where none is: the line itself.
_WHOLE = -1


class Lines(NamedTuple):
    """Lines of some texts that have a word: their text, number, and words as hashed prefixes."""

    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray
    long: np.ndarray  # whether a line has enough words to be compared with one word deleted

    def hashes(self, start: np.ndarray, end: np.ndarray, shift: np.ndarray | int = 0) -> np.ndarray:
        """Hash of the words from ``start`` to ``end``, as if they stood at ``start - shift`` in their line."""
        return (self.sums[end] - self.sums[start]) * powers(1 << int(len(self.sums)).bit_length())[1][start - shift]

    def keys(self) -> np.ndarray:
        """Each whole line's key; those of short lines differ from any longer line's key with a word deleted."""
        keys = mixed(self.hashes(self.start, self.end))
        return np.where(self.long, keys, mixed(keys))


def lines_of(texts: pa.Array, min_words: int) -> Iterator[Lines]:
    for low, high, data, bounds in slices(texts):
        words = words_of(data, bounds, LETTERS)
        breaks = np.flatnonzero(data == 10) + 1
        begins = np.concatenate([breaks, bounds[:-1]])
        text = np.searchsorted(bounds, begins, "right") - 1
        inside = np.concatenate([begins[:len(breaks)] < bounds[np.minimum(text[:len(breaks)] + 1, high - low)],
                                 np.ones(high - low, bool)])
        text[len(breaks):] = np.arange(high - low)  # texts without characters begin where the next one does
        order = np.lexsort([begins, text])
        order = order[inside[order]]
        begins, text = begins[order], text[order]
        # A text that begins where the text before it ended with a line break has that line once.
        once = np.ones(len(begins), bool)
        once[1:] = (begins[1:] != begins[:-1]) | (text[1:] != text[:-1])
        begins, text = begins[once], text[once]
        number = np.arange(len(text)) - np.searchsorted(text, text)
        start = np.searchsorted(words.starts, begins)
        end = np.append(start[1:], len(words.starts))
        some = end > start
        up = powers(1 << int(len(words.hashes) + 1).bit_length())[0]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up[:len(words.hashes)])])
        yield Lines(low + text[some], number[some], start[some], end[some], sums, (end - start >= min_words)[some])


def variants(lines: Lines, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the chosen lines and of each without one word, with their line and the deleted word's place."""
    start, end = lines.start[chosen], lines.end[chosen]
    counts = end - start
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    gone = np.repeat(start, counts) + place
    without = lines.hashes(np.repeat(start, counts), gone) + lines.hashes(gone + 1, np.repeat(end, counts), place)
    keys = np.concatenate([lines.hashes(start, end), without])
    return (mixed(keys).view(np.int64), np.concatenate([chosen, np.repeat(chosen, counts)]),
            np.concatenate([np.full(len(chosen), _WHOLE), place]).astype(np.int32))


def half_keys(lines: Lines) -> np.ndarray:
    """Five keys for each line: itself, and both halves as seen by partners as long and one word shorter.

    Only the first is of use for short lines.
    """
    keys = [lines.keys()]
    for longer in (0, 1):
        size = lines.end - lines.start - longer
        half = size // 2
        tag = size.astype(np.uint64) * np.uint64(2)
        keys.append(mixed(mixed(lines.hashes(lines.start, lines.start + half)) + tag))
        keys.append(mixed(mixed(lines.hashes(lines.end - size + half, lines.end)) + tag + np.uint64(1)))
    return np.stack(keys).view(np.int64)


def lines_with_partners(docs: DataFrame, min_words: int) -> DataFrame:
    """For each id, the numbers of lines that occur again, and of those that share a half with a different line."""

    def compared(lines: Lines, keys: np.ndarray) -> np.ndarray:
        used = np.broadcast_to(lines.long, keys.shape).copy()
        used[0] = True
        return used

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in lines_of(batch.column(0), min_words):
                keys = half_keys(lines)
                _, once, times = np.unique(keys[0], return_index=True, return_counts=True)
                n = np.zeros((len(keys), len(once)), np.int32)
                n[0] = times
                used = compared(lines, keys)[:, once]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[:, once][used]), pa.array(np.broadcast_to(keys[0, once], used.shape)[used]),
                     pa.array(n[used])], names=["part", "whole", "n"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in lines_of(batch.column(1), min_words):
                keys = half_keys(lines)
                used = compared(lines, keys)
                line = np.nonzero(used)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[used]), batch.column(0).take(pa.array(lines.text[line])),
                     pa.array(lines.number[line])], names=["part", "id", "line"])

    near = F.col("low") < F.col("high")
    shared = saved(docs.select("text").mapInArrow(count, "part long, whole long, n int").groupBy("part").agg(
        F.min("whole").alias("low"), F.max("whole").alias("high"), F.sum("n").alias("n"))
        .where(near | (F.col("n") > 1)).select("part", near.alias("near")))
    id_type = docs.schema["id"].dataType.simpleString()
    return saved(docs.mapInArrow(place, f"part long, id {id_type}, line long").join(shared, "part").groupBy("id").agg(
        F.collect_set(F.when(~F.col("near"), F.col("line"))).alias("again"),
        F.collect_set(F.when(F.col("near"), F.col("line"))).alias("near")))


def listed(lines: Lines, numbers: pa.ListArray) -> np.ndarray:
    """Those of the lines whose numbers their texts' lists hold."""
    rows, values = pc.list_parent_indices(numbers).to_numpy(), numbers.flatten().to_numpy()
    wide = np.int64(1 << 32)
    return np.flatnonzero(np.isin(lines.text * wide + lines.number, rows * wide + values))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6,
                          result: str = "line_deduplicated") -> DataFrame:
    r"""Adds each text without the lines that an earlier line equals up to one word, as a struct ``result``.

    Lines end at ``\n``. Earlier means a smaller id, or a smaller line number in
    the same text. A line goes if any earlier line, removed or not, is within one
    word of it. Where either has fewer than ``min_words`` words, both must have the
    same words. Lines without a word stay. The struct holds
    ``n_lines``, ``n_removed`` and ``text``. Null texts count as empty, with one
    line. Repeated rows with equal ids count as one document, so they keep the
    same lines; ids must not be null. Other columns stay; one named like
    ``result`` is replaced.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in lines_of(batch.column(1), min_words):
                near = listed(lines, batch.column(3))
                again = np.setdiff1d(listed(lines, batch.column(2)), near)
                keys, owner, place = variants(lines, near)
                keys = np.concatenate([keys, lines.keys()[again].view(np.int64)])
                owner = np.concatenate([owner, again])
                place = np.concatenate([place, np.full(len(again), _WHOLE, np.int32)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(place), batch.column(0).take(pa.array(lines.text[owner])),
                     pa.array(lines.number[owner])], names=["key", "place", "id", "line"])

    id_type = texts.schema["id"].dataType.simpleString()
    keys = saved(texts.join(lines_with_partners(texts, min_words), "id").select("id", "text", "again", "near")
                 .mapInArrow(emit, f"key long, place int, id {id_type}, line long"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keys = saved(keys.join(shared.select("key"), "key"))
    here, whole = F.struct("id", "line"), F.col("place") == _WHOLE
    same = keys.groupBy("key", "place").agg(F.min(here).alias("same"))
    first = same.groupBy("key").agg(F.min("same").alias("any"), F.min(F.when(whole, F.col("same"))).alias("shorter"))
    earliest = same.join(first, "key").select(
        "key", "place", F.when(whole, F.col("any")).otherwise(F.least("same", "shorter")).alias("earliest"))
    gone = keys.join(earliest, ["key", "place"]).where(F.col("earliest") < here).groupBy(
        F.col("id").alias("__lines_of")).agg(F.collect_set("line").alias("__gone"))

    def without(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        for text, numbers in zip(texts.to_pylist(), gone.to_pylist()):
            lines, cut = (text or "").split("\n"), set(numbers or ())
            rows.append({"n_lines": len(lines), "n_removed": len(cut),
                         "text": "\n".join(x for i, x in enumerate(lines) if i not in cut)})
        return pa.array(rows, pa.struct([("n_lines", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))

    udf = F.arrow_udf(without, "n_lines long, n_removed long, text string").asNondeterministic()
    return (docs.join(gone, F.col(id_col) == F.col("__lines_of"), "left")
            .withColumn(result, udf(F.col(text_col), F.col("__gone"))).drop("__lines_of", "__gone"))


def repeated_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a folder's ``documents`` table without its repeated lines, with their number."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "line_deduplicated.*")
