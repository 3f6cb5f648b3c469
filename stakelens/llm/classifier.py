"""Scoring text quality by how well two compression dictionaries fit.

One Zstandard dictionary is built from texts labelled good and one from texts
labelled bad. A text compressed with the dictionary of its own kind gets
smaller, so the difference of the two sizes, divided by their sum, tells the
kinds apart. It is taken over the whole text and for its worst piece, since a
text may turn bad half-way, together with how far the text shrinks at all, which
gives away endless repeats. A logistic curve fitted on other labelled texts
turns these figures into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts are compressed in pieces of so many bytes, so that long texts cannot become their own dictionary.
PIECE = 1024
LEVEL = 3


class Classifier(NamedTuple):
    """Two dictionaries, and the logistic curve over what they make of a text."""

    good: bytes
    bad: bytes
    weights: np.ndarray


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, write_checksum=False, write_content_size=False, dict_data=content)


def compressed_sizes(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """For each text: the normalised size difference, that of its worst piece, its shrinkage, and a constant.

    The difference is (size with the bad dictionary - size with the good one) /
    their sum. Empty texts have no difference and no shrinkage.
    """
    with_good, with_bad = _compressor(good), _compressor(bad)
    out = np.zeros((len(texts), 5))
    out[:, 4] = 1
    for row, text in zip(out, texts):
        data = text.encode("utf-8", "replace")
        if data:
            pieces = [data[at:at + PIECE] for at in range(0, len(data), PIECE)]
            sizes = np.array([(len(with_good.compress(p)), len(with_bad.compress(p)), len(p)) for p in pieces], float)
            g, b, n = sizes.sum(axis=0)
            full = sizes[sizes[:, 2] >= PIECE / 4] if len(pieces) > 1 else sizes
            shrinkage = np.log(full[:, 2] / full[:, 0])
            row[:4] = ((b - g) / (b + g), ((full[:, 1] - full[:, 0]) / (full[:, 1] + full[:, 0])).min(),
                       np.log(n / g), shrinkage.max())
    return out


def probabilities(model: Classifier, texts: list[str]) -> np.ndarray:
    """The probability of being good for each text."""
    return 1 / (1 + np.exp(-np.clip(compressed_sizes(texts, model.good, model.bad) @ model.weights, -30, 30)))


def _logistic(rows: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a slightly regularized logistic regression, by Newton's method."""
    scale = np.append(np.maximum(rows[:, :-1].std(axis=0), 1e-9), 1.0)
    rows, weights, ridge = rows / scale, np.zeros(rows.shape[1]), 1e-1
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - ridge * weights
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights)), slope)
    return weights / scale


def train(texts: list[str], labels: list[int], dictionary_bytes: int) -> Classifier:
    """Builds the dictionaries from half of the texts and fits the curve on the other half."""
    rows = list(zip(texts, labels))
    build, fit = rows[::2], rows[1::2]
    dictionaries = []
    for label in (1, 0):
        own = [t.encode("utf-8", "replace") for t, y in build if y == label and t]
        share = max(64, dictionary_bytes // max(1, len(own)))
        # A piece from the middle of each text, so that every text has its part in the dictionary.
        dictionaries.append(b"\n".join(t[(at := max(0, len(t) - share) // 2):at + share] for t in own)[:dictionary_bytes]
                            or b"\n" * 8)
    good, bad = dictionaries
    if not fit:
        return Classifier(good, bad, np.zeros(5))
    y = np.array([label for _, label in fit], float)
    return Classifier(good, bad, _logistic(compressed_sizes([t for t, _ in fit], good, bad), y))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    per_label: int) -> tuple[list[str], list[int]]:
    """At most ``per_label`` texts of either label, chosen by a hash of their ids."""
    labels = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = [labels.where(F.col(label_col) == y).select(id_col, F.col(label_col).alias("__label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(per_label) for y in (0, 1)]
    # The chosen ids are few by construction, so they go to the texts and not the other way round.
    ids = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates([id_col]))
    rows = docs.select(id_col, text_col).where(F.col(text_col).isNotNull()).join(ids, id_col)
    rows = sorted(rows.select(F.col(id_col).cast("string"), text_col, "__label").toLocalIterator())
    return [r[1] for r in rows], [r[2] for r in rows]


def score_quality(docs: DataFrame, model: Classifier, text_col: str = "text", result: str = "quality") -> DataFrame:
    """Adds the probability that a text is good as a column ``result``.

    Null and empty texts shrink by nothing and get what the curve gives for
    that. Other columns stay; one named like ``result`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(probabilities(sent.value, [t.as_py() or "" for t in texts]), pa.float64())

    return docs.withColumn(result, F.arrow_udf(score, "double").asNondeterministic()(F.col(text_col)))


def quality_report(spark: SparkSession, folder: str, per_label: int = 3000, dictionary_bytes: int = 112 << 10) -> DataFrame:
    """Quality of each document in a folder's ``documents`` table, learned from its ``labels`` table.

    A fifth of the documents, by a checksum of their ids, is held out from
    learning. At most ``per_label`` texts of either label are learned from.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = train(*labelled_sample(docs, labels, "doc_id", "text", "quality", per_label), dictionary_bytes)
    return score_quality(docs, model, result="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
