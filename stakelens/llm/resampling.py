"""Drawing documents that resemble a target text collection.

Words and pairs of neighbouring words are hashed into buckets. A bucket's gain
says how much more often the target uses it than the corpus does, and a
document's weight is the mean gain of its features. Adding Gumbel noise to the
weights and keeping the highest sums draws documents without replacement, with
chances that follow their importance. The noise depends on the document's id
alone, so a rerun draws the same ones.

Buckets are the features' CRC-32, read from one table for all features of many
texts at once (see ``checksums``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.checksums import range_checksums
from stakelens.llm.ordering import positions
from stakelens.llm.storage import saved
from stakelens.llm.words import slices

#: Digits, letters a-z (also for A-Z) and all bytes beyond ASCII belong to words; others part them.
_SEPARATOR = 0x20
_READ_AS = np.full(256, _SEPARATOR, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _READ_AS[_first:_last + 1] = np.arange(_first, _last + 1)
_READ_AS[0x41:0x5B] = np.arange(0x61, 0x7B)


def feature_buckets(data: np.ndarray, bounds: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, those of all pairs of neighbouring words, and each text's first word (one more at the end).

    Texts are given as one run of bytes. Pair ``i`` starts with word ``i``; pairs across two texts are included.
    """
    apart = _READ_AS[np.insert(data, bounds[1:], _SEPARATOR)]
    inside = apart != _SEPARATOR
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    inside[ends] = True  # one space stays after each word
    joined = apart[inside]
    ends_ = np.cumsum(ends - starts + 1) - 1
    starts_ = ends_ - (ends - starts)
    words = range_checksums(joined, starts_, ends_) % buckets
    pairs = np.empty(max(0, len(starts) - 1), np.uint32)
    for turn in (0, 1):  # neighbouring pairs overlap, every second one doesn't
        pairs[turn::2] = range_checksums(joined, starts_[:-1][turn::2], ends_[1:][turn::2]) % buckets
    return words, pairs, np.searchsorted(starts, bounds + np.arange(len(bounds)))


def _within_texts(pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether both words of each pair belong to the same text."""
    same = np.ones(len(pairs) + 2, bool)
    same[first[1:] - 1] = False
    return same[:len(pairs)]


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts (one column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                words, pairs, first = feature_buckets(data, bounds, buckets)
                found += np.bincount(words, minlength=buckets)
                found += np.bincount(pairs[_within_texts(pairs, first)], minlength=buckets)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(buckets)) / ((corpus + 1.0) * (target.sum() + float(buckets)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weights(texts: Column, gains: np.ndarray, spark: SparkSession) -> Column:
    """Each text's number of words and features, and the floored mean gain of its features."""
    shared = spark.sparkContext.broadcast(gains)

    def weigh(texts: pa.Array) -> pa.Array:
        columns = ([], [], [])
        for _, _, data, bounds in slices(texts):
            words, pairs, first = feature_buckets(data, bounds, len(shared.value))
            gained = np.zeros(len(words) + 1, np.int64)
            gained[1:] = shared.value[words]
            gained[1:len(pairs) + 1] += shared.value[pairs] * _within_texts(pairs, first)
            sums = np.cumsum(gained)[first]
            n = np.diff(first)
            features = np.maximum(2 * n - 1, 0)
            for column, own in zip(columns, (n, features, np.diff(sums) // np.maximum(features, 1))):
                column.append(own)
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for c in columns],
                                          names=["words", "features", "weight"])

    return F.arrow_udf(weigh, "words long, features long, weight long").asNondeterministic()(texts)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 25,
             least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draws ``percent`` of the documents, preferring those that read like the texts of ``target``.

    Returns for each row its id, ``n_features``, ``weight``, ``score`` (the
    weight with noise) and ``rank``: 1, 2, 3 and so on for the drawn ones, null
    for others. Only documents of ``least_words`` words or more are drawn, and
    the percentage counts those. Equal scores go by smaller id, null ids last;
    rows of equal id and text have the same score and are drawn one by one. Null
    and empty texts have no features and weight 0. An empty ``target`` prefers
    features that the corpus has rarely.
    """
    text = F.col(text_col)
    gains = bucket_gains(bucket_counts(docs.select(text), buckets), bucket_counts(target.select(text), buckets))
    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))
    rows = docs.select(F.col(id_col).alias("id"), _weights(text, gains, docs.sparkSession).alias("of")).select(
        "id", "of.*", (F.col("of.weight") + noise).alias("score"), (F.col("of.words") >= least_words).alias("long_enough"),
        F.monotonically_increasing_id().alias("draw"))
    ranked = positions(saved(rows), [F.desc("score"), F.asc_nulls_last("id"), F.asc("draw")], "long_enough")
    taken = F.col("long_enough") & (F.col("place") < F.expr(f"total * {percent} div 100"))
    return ranked.select(F.col("id").alias(id_col), F.col("features").alias("n_features"), "weight", "score",
                         F.when(taken, F.col("place") + 1).alias("rank"))


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of a folder's ``documents``, drawn to resemble its ``benchmark`` texts."""
    read = spark.read.parquet
    return resample(read(f"{folder}/documents.parquet").select("doc_id", "text"), read(f"{folder}/benchmark.parquet").select("text"))
