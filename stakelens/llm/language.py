"""Identifying languages word by word with a linear-chain conditional random field.

Every word of a text gets a language. A word speaks for a language by its
affixes and inner n-grams (hashed) and by the languages whose lexicon lists it;
learned transitions between neighbouring words settle what one word leaves
open. Forward-backward gives each word's probabilities, and a text's language is
the one with the most expected words, so texts that switch between languages
also get each language's share.

The model is learned from a bounded sample of labelled texts, laid end to end,
so that it also sees switches. Its size does not depend on the corpus.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Words labelled together; a longer text is labelled in several runs of this length.
RUN = 64
_HASHED = 1 << 18
_EDGE = 1


class Model(NamedTuple):
    """Weights of hashed features (after those of the lexicons) and of transitions, by language."""

    languages: list[str]
    lexicon: dict[str, int]  # word: number of the language whose lexicon lists it
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: list[str], lexicon: dict[str, int], languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of word number and feature number: lexicon, affixes, and n-grams of one to four letters."""
    chars = np.frombuffer(("\x01" + "\x01".join(words) + "\x01").encode("utf-32-le", "replace"), np.uint32)
    edge = chars == _EDGE
    word = np.cumsum(edge) - 1
    edges = np.concatenate([[0], np.cumsum(edge)])
    owners, features = [], []
    gram = np.zeros(len(chars), np.uint64)
    for size in range(1, 6):  # with its edge marks, an affix of three letters has four characters
        gram = (gram[:len(chars) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + chars[size - 1:]) * np.uint64(0xD6E8FEB86659FD93 | 1)
        at = np.arange(len(gram))
        inner = edges[at + max(1, size - 1)] - edges[at + 1] if size > 2 else np.zeros(len(gram), np.int64)
        whole = (inner == 0) & ~(edge[:len(gram)] & edge[size - 1:]) if size < 3 else inner == 0
        owners.append(word[:len(gram)][whole])
        features.append((gram[whole] >> np.uint64(40)).astype(np.int64) % _HASHED + languages)
    listed = [(i, lexicon[w]) for i, w in enumerate(words) if w in lexicon]
    if listed:
        owners.append(np.array([i for i, _ in listed]))
        features.append(np.array([n for _, n in listed]))
    return np.concatenate(owners), np.concatenate(features)


def _word_scores(model: Model, words: list[str]) -> np.ndarray:
    """exp of each word's score for each language, scaled so that the best language has 1."""
    owners, features = word_features(words, model.lexicon, len(model.languages))
    scores = np.stack([np.bincount(owners, column[features], len(words)) for column in model.weights.T], axis=1)
    return np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) if len(words) else scores


def messages(scores: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages for runs of words, each scaled to sum to 1.

    ``scores`` has the axes place, run, language; ``step`` holds exp of the
    transitions. The forward message includes the word itself, the backward one
    does not. Places beyond a run's length get messages without meaning.
    """
    forward, backward = np.empty_like(scores), np.ones_like(scores)
    state = scores[0]
    for t in range(len(scores)):
        if t:
            state = (state @ step) * scores[t]
        state = state / (state @ np.ones((state.shape[1], 1), state.dtype))
        forward[t] = state
    for t in range(len(scores) - 1, 0, -1):
        ahead = (scores[t] * backward[t]) @ step.T
        ahead /= ahead @ np.ones((ahead.shape[1], 1), ahead.dtype)
        ahead[lengths <= t] = 1
        backward[t - 1] = ahead
    return forward, backward


def marginals(scores: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Each word's language probabilities by forward-backward; 0 beyond a run's length."""
    forward, backward = messages(scores, lengths, step)
    forward *= backward
    forward /= forward @ np.ones((forward.shape[2], 1), forward.dtype)
    forward[np.arange(len(scores))[:, None] >= lengths] = 0
    return forward


def train(pieces: list[tuple[str, str]], steps: int = 30, rate: float = 0.4, decay: float = 1.0) -> Model:
    """Learns from (language, text) pairs by gradient ascent on the likelihood of the labels."""
    languages = sorted({language for language, _ in pieces})
    words: list[str] = []
    labels: list[int] = []
    for language, text in pieces:
        found = _WORD.findall(text.lower())
        words += found
        labels += [languages.index(language)] * len(found)
    counts = [Counter(w for w, y in zip(words, labels) if y == n) for n in range(len(languages))]
    total = sum(counts, Counter())
    lexicon = {w: n for n, own in enumerate(counts) for w, k in own.items() if k >= 3 and k >= 0.8 * total[w]}
    model = Model(languages, lexicon, np.zeros((len(languages) + _HASHED, len(languages))),
                  np.zeros((len(languages), len(languages))))
    if len(languages) < 2 or len(words) < 2 * RUN:
        return model
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    # Runs are cut half a run late, so that they span the seams between texts.
    runs = (len(words) - RUN // 2) // RUN
    span = slice(RUN // 2, RUN // 2 + runs * RUN)
    ids = np.array([distinct[w] for w in words])[span].reshape(runs, RUN).T
    labelled = np.array(labels)[span].reshape(runs, RUN).T
    count = len(languages)
    seen = np.bincount((labelled[:-1] * count + labelled[1:]).ravel(), minlength=count ** 2).reshape(count, count)
    truth = np.eye(count)[labelled]
    owners, features = word_features(list(distinct), lexicon, count)
    lengths = np.full(runs, RUN)
    weights, transitions = model.weights, model.transitions
    squares, moved = np.full(weights.shape, 1e-6), np.full(transitions.shape, 1e-6)
    for _ in range(steps):
        raw = np.stack([np.bincount(owners, c[features], len(distinct)) for c in weights.T], axis=1)
        scores = np.exp(raw - raw.max(axis=1, keepdims=True))[ids]
        step = np.exp(transitions)
        forward, backward = messages(scores, lengths, step)
        expected = forward * backward
        error = (truth - expected / expected.sum(axis=2, keepdims=True)).reshape(-1, count)
        by_word = np.stack([np.bincount(ids.ravel(), e, len(distinct)) for e in error.T], axis=1)
        slope = np.stack([np.bincount(features, e[owners], len(weights)) for e in by_word.T], axis=1) - decay * weights
        squares += slope ** 2
        weights += rate * slope / np.sqrt(squares)
        # Expected transitions: the pair probabilities of neighbouring words, summed over all pairs.
        left, right = forward[:-1].reshape(-1, count), (scores * backward)[1:].reshape(-1, count)
        left = left / ((left @ step) * right).sum(axis=1, keepdims=True)
        slope = seen - step * (left.T @ right) - decay * transitions
        moved += slope ** 2
        transitions += rate * slope / np.sqrt(moved)
    return model


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def language_shares(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words, and its expected words by language."""
    numbers = _Numbers()
    found = [_WORD.findall(text.lower()) if text else [] for text in texts]
    counts = np.array([len(words) for words in found], np.int64)
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(found)), np.int64, counts.sum())
    shares = np.zeros((len(texts), len(model.languages)))
    if not len(ids):
        return counts, shares
    scores = _word_scores(model, list(numbers)).astype(np.float32)
    step = np.exp(model.transitions).astype(np.float32)
    each = -(-counts // RUN)
    text = np.repeat(np.arange(len(texts)), each)
    offset = (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * RUN
    starts = (np.cumsum(counts) - counts)[text] + offset
    lengths = np.minimum(counts[text] - offset, RUN)
    for low in range(0, len(text), 4096):
        part = slice(low, low + 4096)
        at = np.minimum(starts[part] + np.arange(RUN)[:, None], len(ids) - 1)
        sums = marginals(scores[ids[at]], lengths[part], step).sum(axis=0)
        np.add.at(shares, text[part], sums)
    return counts, shares


def labelled_pieces(docs: DataFrame, id_col: str, text_col: str, language_col: str, per_language: int,
                    length: int = 500) -> list[tuple[str, str]]:
    """About ``per_language`` pieces of ``length`` characters for each language, from anywhere in the texts."""
    docs = docs.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    counts = docs.groupBy(F.col(language_col).alias("__language")).agg(F.count("*").alias("__rows"))
    draw = F.xxhash64(F.col(id_col), F.lit("sample"))
    # One row for each language, so the counts go to the texts.
    chosen = docs.join(F.broadcast(counts), F.col(language_col) == F.col("__language")).where(
        F.pmod(draw, F.col("__rows")) < per_language)
    start = F.pmod(F.xxhash64(draw), F.greatest(F.lit(1), F.length(text_col) - length)).cast("int") + 1
    rows = chosen.select(draw, F.col("__language").cast("string"), F.substring(F.col(text_col), start, F.lit(length)))
    return [(language, piece) for _, language, piece in sorted(map(tuple, rows.collect()))]


def identify_languages(docs: DataFrame, model: Model, text_col: str = "text", result: str = "language") -> DataFrame:
    """Adds each text's language as a struct column ``result``.

    The struct holds ``language``, its ``score`` (the share of expected words,
    0 to 1), and ``shares`` of all languages found in at least a hundredth of the
    words. Null texts and texts without a letter are ``und`` with score 0; so is
    everything if the model has learned no language. Other columns stay; one
    named like ``result`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("language", pa.string()), ("score", pa.float64()),
                      ("shares", pa.map_(pa.string(), pa.float64()))])

    def identify(texts: pa.Array) -> pa.Array:
        model, rows = sent.value, []
        for low in range(0, len(texts), 1024):
            counts, shares = language_shares(model, texts[low:low + 1024].to_pylist())
            for n, own in zip(counts, shares):
                if not n or not len(own):
                    rows.append((UNDETERMINED, 0.0, []))
                    continue
                own = own / own.sum()
                best = int(own.argmax())
                rows.append((model.languages[best], min(1.0, float(own[best])),
                             [(model.languages[i], float(own[i])) for i in np.flatnonzero(own >= 0.01)]))
        return pa.array([dict(zip(("language", "score", "shares"), r)) for r in rows], kind)

    udf = F.arrow_udf(identify, "language string, score double, shares map<string, double>").asNondeterministic()
    return docs.withColumn(result, udf(F.col(text_col)))


def held_out(id_col: str) -> Column:
    """Whether a checksum of the id keeps a document out of learning (a fifth of all)."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def language_report(spark: SparkSession, folder: str, per_language: int = 600) -> DataFrame:
    """The language of each document of a folder's ``documents`` table, learned from four fifths of it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = train(labelled_pieces(docs.where(~held_out("doc_id")), "doc_id", "text", "lang", per_language))
    found = F.col("language")
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), found.language.alias("lang_pred"),
        found.score.alias("score"), found.shares.alias("shares"))
