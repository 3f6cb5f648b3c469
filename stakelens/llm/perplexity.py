"""Rejecting texts that are too surprising, or not surprising enough, for their language.

An n-gram model of characters is counted over all documents, one for each
language. Its n-grams run on from each word into the next, so the order of words
counts too. It is smoothed by modified Kneser-Ney: each order's counts are
discounted by three constants, and what they free goes to the next lower order,
whose counts are numbers of different left neighbours. All counting and
smoothing is done in Spark tables. What scoring needs is then stored as arrays
sorted by 64-bit keys, one for each n-gram, so an n-gram's value does not depend
on what else the corpus holds. The arrays grow with the number of different
n-grams, which grows far slower than the corpus.

A text's perplexity is then compared with the middle half of its language's
texts; those too far above or below are rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.storage import saved

#: Characters in an n-gram: the one that is predicted and those before it, the end of the word before included.
ORDER = 5
_BITS = 12  # for each character; characters 4093 apart share a symbol
_MASK = (1 << _BITS) - 1
_END = 1  # the symbol for the end of a word; 0 stands for what comes before an n-gram's first word
#: Characters of text handled at once; a longer text is handled alone.
_PORTION = 1 << 20
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_FLOOR = float(np.log(2.0 ** -_BITS))


class KneserNey(NamedTuple):
    """Log probabilities of n-grams and log back-off weights of contexts, each sorted by key."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def spelled(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-grams that end at each character of each word and at its end, and each text's first (one more at the end).

    An n-gram reaches back to the start of the word before, and never into another text.
    """
    chars = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    blank = (chars == 32) | ((chars >= 9) & (chars <= 13))
    kept = ~blank
    kept[1:] |= ~blank[:-1]  # the blank after a word marks its end
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.concatenate([[0], np.cumsum(kept)])[bounds]
    symbols = np.where(blank, _END, chars % (_MASK - 2) + 2)[kept].astype(np.int64)
    grams = symbols.copy()
    for i in range(1, ORDER):
        grams[i:] |= symbols[:-i] << _BITS * i
    ends = np.flatnonzero(symbols == _END)
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
    before = np.diff(starts, prepend=0)
    before[np.searchsorted(starts, first[:-1][first[:-1] < first[1:]])] = 0
    for i in range(ORDER - 1):
        short = (before + i < ORDER - 1) & (starts + i <= ends)
        grams[starts[short] + i] &= (1 << _BITS * (before[short] + i + 1)) - 1
    return grams, first


def portions(texts: list[str], languages: list[int]) -> Iterator[tuple[int, list[int]]]:
    """Deals the texts' numbers out by language, in runs of about ``_PORTION`` characters."""
    numbers: dict[int, list[int]] = {}
    for i, language in enumerate(languages):
        numbers.setdefault(language, []).append(i)
    for language, own in numbers.items():
        run = np.cumsum([len(texts[i]) for i in own]) // _PORTION
        for part in np.split(own, np.flatnonzero(np.diff(run)) + 1):
            yield language, part.tolist()


def gram_key(language: np.ndarray, order: int | np.ndarray, gram: np.ndarray) -> np.ndarray:
    """64-bit keys for n-grams of an order in a language (given by its own hash); within both, no two are equal."""
    x = gram.astype(np.uint64) + np.asarray(order, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + language.astype(np.uint64)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x.view(np.int64)


def gram_counts(docs: DataFrame, text: Column, language: Column) -> DataFrame:
    """How often each n-gram of the highest order occurs in each language (a hash), over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
            for of, part in portions(texts, batch.column(1).to_pylist()):
                found.setdefault(of, []).append(np.unique(spelled([texts[i] for i in part])[0], return_counts=True))
            for of, counted in found.items():
                grams, times = map(np.concatenate, zip(*counted))
                distinct, number = np.unique(grams, return_inverse=True)
                n = np.bincount(number, times, len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), of)), pa.array(distinct), pa.array(n)],
                                                 names=["language", "gram", "n"])

    rows = docs.select(text.alias("text"), language.alias("language"))
    return rows.mapInArrow(count, "language long, gram long, n long").groupBy("language", "gram").agg(
        F.sum("n").alias("n"))


def smoothed(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Modified Kneser-Ney over all orders: tables of (language, level, gram, log_p) and (…, context, log_backoff)."""
    levels = {ORDER: saved(counts)}
    for order in range(ORDER - 1, 0, -1):
        # Lower orders count different left neighbours; n-grams with nothing before them have only one, so they keep counts.
        suffix = F.col("gram").bitwiseAND((1 << _BITS * order) - 1)
        at_start = F.shiftright("gram", _BITS * (order - 1)) == 0
        levels[order] = saved(levels[order + 1].groupBy("language", suffix.alias("gram")).agg(
            F.count("*").alias("kinds"), F.sum("n").alias("n")).select(
            "language", "gram", (F.when(at_start, F.col("n")).otherwise(F.col("kinds")) if order > 1
                                 else F.col("kinds")).alias("n")))
    lower, grams, contexts = None, [], []
    for order in range(1, ORDER + 1):
        level = levels[order]
        seen = [F.count_if(F.col("n") == k).cast("double") for k in (1, 2, 3, 4)]
        y = seen[0] / F.greatest(seen[0] + 2 * seen[1], F.lit(1.0))
        discounts = level.groupBy("language").agg(*(
            F.greatest(F.lit(0.05 * k), F.least(F.lit(0.95 * k), k - (k + 1) * y * seen[k] / F.greatest(seen[k - 1], F.lit(1.0))))
            .alias(f"d{k}") for k in (1, 2, 3)))
        context = F.shiftright("gram", _BITS)
        totals = level.groupBy("language", context.alias("context")).agg(
            F.sum("n").alias("total"), *(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2)),
            F.count_if(F.col("n") > 2).alias("n3")).join(F.broadcast(discounts), "language").withColumn(
            "backoff", (F.col("d1") * F.col("n1") + F.col("d2") * F.col("n2") + F.col("d3") * F.col("n3")) / F.col("total"))
        discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        rows = level.withColumn("context", context).join(totals, ["language", "context"])
        if lower is None:
            below = F.lit(2.0 ** -_BITS)
        else:
            rows = rows.withColumn("suffix", F.col("gram").bitwiseAND((1 << _BITS * (order - 1)) - 1)).join(
                lower.select("language", F.col("gram").alias("suffix"), F.col("p").alias("below")), ["language", "suffix"])
            below = F.col("below")
        lower = saved(rows.select("language", "gram", ((F.col("n") - discount) / F.col("total")
                                                       + F.col("backoff") * below).alias("p")))
        grams.append(lower.select("language", F.lit(order).alias("level"), "gram", F.log("p").alias("value")))
        contexts.append(totals.select("language", F.lit(order).alias("level"), F.col("context").alias("gram"),
                                      F.log("backoff").alias("value")))
    return reduce(DataFrame.unionByName, grams), reduce(DataFrame.unionByName, contexts)


def hash_arrays(grams: DataFrame, contexts: DataFrame) -> KneserNey:
    """Brings the model to the driver as sorted arrays with one entry for each n-gram or context."""

    def place(language: pa.Array, level: pa.Array, gram: pa.Array) -> pa.Array:
        return pa.array(gram_key(language.to_numpy(), level.to_numpy(), gram.to_numpy()))

    arrays = []
    for table in (grams, contexts):
        found = table.select(F.arrow_udf(place, "long")("language", "level", "gram").alias("key"),
                             F.col("value").cast("float").alias("value")).toArrow()
        keys, values = (found[c].to_numpy() for c in ("key", "value"))
        order = np.argsort(keys)
        arrays += [keys[order], values[order]]
    return KneserNey(*arrays)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at].astype(float)


def gram_log_p(model: KneserNey, language: int, grams: np.ndarray) -> np.ndarray:
    """The log probability of each n-gram's last character, backing off where the n-gram was never seen."""
    log_p, open_ = np.zeros(len(grams)), np.arange(len(grams))
    of = np.full(len(grams), language)
    for order in range(ORDER, 0, -1):
        gram = grams[open_] & ((1 << _BITS * order) - 1)
        seen, value = _find(model.grams, model.log_p, gram_key(of[open_], order, gram))
        log_p[open_[seen]] += value[seen]
        open_, gram = open_[~seen], gram[~seen]
        if not len(open_):
            break
        seen, value = _find(model.contexts, model.log_backoff, gram_key(of[open_], order, gram >> _BITS))
        log_p[open_] += np.where(seen, value, 0.0)
    log_p[open_] += _FLOOR if len(open_) else 0
    return log_p


def text_figures(text: str, words: list[str]) -> dict[str, int]:
    """Counts for simple quality rules; see ``score_texts``."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")] if "\n" in text else []
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        seen, last = Counter(windows), 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, last)
                last = at + 3
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated}


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def score_texts(docs: DataFrame, model: KneserNey, text: Column, language: Column, result: str = "figures") -> DataFrame:
    """Adds a struct column ``result`` with each text's counts and ``log_perplexity`` (null without words).

    ``word_chars`` are characters in words; ``n_symbols`` those of ``#*$%&|<>``;
    ``n_dup_lines`` lines that have a word and equal an earlier line;
    ``n_repeat_words`` words in three-word windows that the text has twice.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([(c, pa.int64()) for c in FIGURES] + [("log_perplexity", pa.float64())])

    def score(texts: pa.Array, languages: pa.Array) -> pa.Array:
        whole = [t or "" for t in texts.to_pylist()]
        log_perplexity: list[float | None] = [None] * len(whole)
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # n-grams looked up so far, sorted
        for language, part in portions(whole, languages.to_pylist()):
            grams, first = spelled([whole[i] for i in part])
            lengths, distinct = np.diff(first), np.unique(grams)
            listed, values = known.get(language, (distinct[:0], np.zeros(0)))
            seen, log_p = _find(listed, values, distinct)
            log_p[~seen] = gram_log_p(sent.value, language, distinct[~seen])
            listed, values = np.concatenate([listed, distinct[~seen]]), np.concatenate([values, log_p[~seen]])
            order = np.argsort(listed, kind="stable")
            known[language] = listed[order], values[order]
            of = np.repeat(np.arange(len(part)), lengths)
            total = np.bincount(of, log_p[np.searchsorted(distinct, grams)], len(part))
            for i, length, sum_ in zip(part, lengths.tolist(), total.tolist()):
                log_perplexity[i] = -sum_ / length if length else None
        return pa.array([text_figures(t, _WORD.findall(t)) | {"log_perplexity": x} for t, x in zip(whole, log_perplexity)], kind)

    udf = F.arrow_udf(score, ", ".join(f"{c} long" for c in FIGURES) + ", log_perplexity double").asNondeterministic()
    return docs.withColumn(result, udf(text, language))


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                width: float = 5.0) -> DataFrame:
    """Judges every text by its counts and by its perplexity within its language.

    Returns the id, the counts of ``score_texts``, ``log_perplexity``,
    ``base_failed`` (under 50 words, or more than half of the words repeated)
    and ``kept``: not failed, and within the language's band. The band reaches
    ``width`` times the distance between the quartiles beyond either quartile,
    and at least 0.12 (in log perplexity), taken over the language's texts
    that did not fail. Null and empty texts fail. Texts without a language are
    compared with one another. Repeated rows are judged alike.
    """
    text, language = F.col(text_col), F.xxhash64(F.col(language_col))
    model = hash_arrays(*smoothed(gram_counts(docs, text, language)))
    scored = score_texts(docs.select(id_col, text_col, language.alias("__language")), model, text, F.col("__language"))
    figures = saved(scored.select(id_col, "__language", "figures.*").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    quartile = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    bands = figures.where(~F.col("base_failed")).groupBy("__language").agg(quartile.alias("__q"))
    low, high = F.col("__q")[0], F.col("__q")[1]
    room = F.greatest(F.lit(0.12), width * (high - low))
    inside = F.col("log_perplexity").between(low - room, high + room)
    # One row for each language, so the bands go to the figures.
    return figures.join(F.broadcast(bands), "__language", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop("__q", "__language")


def perplexity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, perplexity and verdict for each document of a folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge_texts(docs).select("doc_id", *FIGURES, "base_failed", "kept", "log_perplexity")
