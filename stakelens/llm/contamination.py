"""Finding benchmark texts inside training documents with suffix arrays.

Each task sorts the suffixes of its own documents (cut to the window length)
and binary-searches the window at every position of the benchmark in them. A
hit gives all places where that window occurs. Neighbouring hits that go on in
the benchmark too are joined into one verbatim match. Suffixes are only kept
where enough words of the benchmark's vocabulary follow one another, since no
other place can match.

The benchmark is sent to the tasks in blocks of at most ``block_words`` words,
so no broadcast grows with it. Documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.words import alphabet, slices, text_bytes, words_of

#: Words are runs of digits, letters and anything outside ASCII, read in lower case.
LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)

RESULT = ("n_words long, n_hit long, items array<string>, "
          "matches array<struct<start: long, length: long>>")

_MARKS = 1 << 20


class Index(NamedTuple):
    """One block of the benchmark: its vocabulary and its distinct windows."""

    vocabulary: np.ndarray  # sorted word hashes; a word's code is its place here plus one
    marks: np.ndarray       # which low bits of a hash occur in the vocabulary
    windows: np.ndarray     # codes of each distinct window, as sortable bytes
    lengths: np.ndarray     # words in each window
    owners: np.ndarray      # items of each window, one run after another
    bounds: np.ndarray      # where each window's run of owners starts
    follows: np.ndarray     # sorted pairs of windows that follow each other in an item
    ids: list[str]


def _keys(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int, fill: int = 0) -> np.ndarray:
    """The ``lengths`` codes from each start on as byte strings that sort like the codes."""
    at = np.arange(size)
    rows = codes[np.minimum(starts[:, None] + at, len(codes) - 1)]
    rows[at >= lengths[:, None]] = fill
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * size}").ravel()


def index_block(ids: list[str], texts: list[str], window: int) -> Index:
    """Builds the search block of some benchmark items; items without words own nothing."""
    words = words_of(*text_bytes(pa.array(texts, pa.large_string())), LETTERS)
    vocabulary, codes = np.unique(words.hashes, return_inverse=True)
    counts = np.diff(words.first)
    each = np.where(counts > 0, np.maximum(1, counts - window + 1), 0)
    item = np.repeat(np.arange(len(ids)), each)
    offset = np.arange(len(item)) - np.repeat(np.cumsum(each) - each, each)
    lengths = np.minimum(counts, window)[item]
    keys = _keys(codes + 1, words.first[item] + offset, lengths, window) if len(item) else np.zeros(0, f"S{4 * window}")
    distinct, first, number = np.unique(keys, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([number, item]), axis=1)
    ahead = (item[1:] == item[:-1]) if len(item) else np.zeros(0, bool)
    marks = np.zeros(_MARKS, bool)
    marks[vocabulary & np.uint64(_MARKS - 1)] = True
    return Index(vocabulary, marks, distinct, lengths[first], pairs[1],
                 np.searchsorted(pairs[0], np.arange(len(distinct) + 1)),
                 np.unique(number[:-1][ahead] * len(distinct) + number[1:][ahead]), ids)


def _runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of some runs of the given lengths."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def search(index: Index, hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the documents' words where a window of the benchmark starts, and which window."""
    none = np.zeros(0, np.int64)
    if not len(index.windows) or not len(hashes):
        return none, none
    codes = np.zeros(len(hashes) + 1, np.int64)
    maybe = np.flatnonzero(index.marks[hashes & np.uint64(_MARKS - 1)])
    found = np.minimum(np.searchsorted(index.vocabulary, hashes[maybe]), len(index.vocabulary) - 1)
    codes[maybe] = np.where(index.vocabulary[found] == hashes[maybe], found + 1, 0)
    # How many known words follow from each place on, up to the end of its text.
    stop = np.where(codes == 0, np.arange(len(codes)), len(codes))
    stop[first] = first
    after = np.minimum.accumulate(stop[::-1])[::-1][1:]
    known = np.flatnonzero(codes)
    room = after[known] - known
    keep = room >= index.lengths.min()
    places, room = known[keep], np.minimum(room[keep], size)
    if not len(places):
        return none, none
    suffixes = _keys(codes, places, room, size)
    order = np.argsort(suffixes, kind="stable")
    suffixes, places = suffixes[order], places[order]
    low = np.searchsorted(suffixes, index.windows, "left")
    # A short item matches every suffix that begins with it.
    last = index.windows.view(">u4").reshape(-1, size).astype(np.int64)
    last[np.arange(size) >= index.lengths[:, None]] = 0xFFFFFFFF
    last = np.ascontiguousarray(last.astype(">u4")).view(suffixes.dtype).ravel()
    counts = np.searchsorted(suffixes, last, "right") - low
    return places[np.repeat(low, counts) + _runs(counts)], np.repeat(np.arange(len(counts)), counts)


def _matches(index: Index, places: np.ndarray, windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Joins windows that follow each other both here and in the benchmark: starts and lengths."""
    whole = index.lengths[windows] == size
    short = ~whole
    order = np.argsort(places[whole], kind="stable")
    at, window = places[whole][order], windows[whole][order]
    goes_on = np.zeros(len(at), bool)
    if len(at) and len(index.follows):
        pair = window[:-1] * len(index.windows) + window[1:]
        seen = index.follows[np.minimum(np.searchsorted(index.follows, pair), len(index.follows) - 1)] == pair
        goes_on[1:] = seen & (at[1:] == at[:-1] + 1)
    begins = np.flatnonzero(~goes_on)
    lengths = np.diff(np.append(begins, len(at))) + size - 1
    return np.concatenate([at[begins], places[short]]), np.concatenate([lengths, index.lengths[windows[short]]])


def _scan(texts: pa.Array, indexes: list[Index], size: int) -> Iterator[pa.StructArray]:
    for low, high, data, bounds in slices(texts):
        words = words_of(data, bounds, LETTERS)
        docs, first = high - low, words.first
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        owned: list[list[str]] = [[] for _ in range(docs)]
        found: list[list[dict]] = [[] for _ in range(docs)]
        for index in indexes:
            places, windows = search(index, words.hashes, first, size)
            if not len(places):
                continue
            np.add.at(cover, places, 1)
            np.add.at(cover, places + index.lengths[windows], -1)
            pairs = np.unique((np.searchsorted(first, places, "right") - 1) * len(index.windows) + windows)
            doc, window = np.divmod(pairs, len(index.windows))
            for d in np.unique(doc):
                mine = window[doc == d] if len(doc) < 64 else window[np.searchsorted(doc, d):np.searchsorted(doc, d, "right")]
                counts = index.bounds[mine + 1] - index.bounds[mine]
                items = np.unique(index.owners[np.repeat(index.bounds[mine], counts) + _runs(counts)])
                owned[d].extend(index.ids[i] for i in items)
            starts, lengths = _matches(index, places, windows, size)
            for d, start, length in sorted(zip(np.searchsorted(first, starts, "right") - 1, starts, lengths)):
                found[d].append({"start": int(start - first[d]), "length": int(length)})
        hit = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
        yield pa.StructArray.from_arrays([
            pa.array(np.diff(first), pa.int64()), pa.array(hit[first[1:]] - hit[first[:-1]], pa.int64()),
            pa.array([sorted(set(x)) for x in owned], pa.list_(pa.string())),
            pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
        ], names=["n_words", "n_hit", "items", "matches"])


def benchmark_blocks(spark: SparkSession, items: DataFrame, id_col: str, text_col: str, window: int,
                     block_words: int) -> list[Broadcast]:
    """Sends the benchmark out in blocks; the driver holds one block at a time."""
    blocks: list[Broadcast] = []
    ids: list[str] = []
    texts: list[str] = []
    size = 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    for name, text in rows.toLocalIterator():
        ids.append(name if name is not None else "")
        texts.append(text)
        size += len(text) // 2 + 1  # at most so many words
        if size >= block_words:
            blocks.append(spark.sparkContext.broadcast(index_block(ids, texts, window)))
            ids, texts, size = [], [], 0
    if texts:
        blocks.append(spark.sparkContext.broadcast(index_block(ids, texts, window)))
    return blocks


def find_benchmark(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = 10, block_words: int = 4_000_000,
                   result: str = "benchmark") -> DataFrame:
    """Adds to each document what it shares with the benchmark, as a struct column ``result``.

    The struct holds ``n_words``; ``n_hit``, the words inside any occurrence of
    a window; ``items``, the ids of the items that own those windows, sorted as
    text; and ``matches``, each longest verbatim match by first word and length.
    A window is ``window`` consecutive words of an item, or the whole item if it
    is shorter. Null and empty texts have no words and match nothing, as do
    items without words. Repeated documents each get their own row. All columns
    of ``docs`` stay; one named like ``result`` is replaced.
    """
    blocks = benchmark_blocks(docs.sparkSession, items, item_id, item_text, window, block_words)

    @F.arrow_udf(RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = list(_scan(texts, [b.value for b in blocks], window))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                 ("matches", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))]))

    return docs.withColumn(result, scan.asNondeterministic()(F.col(text_col)))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document of a folder's ``documents`` table shares with its ``benchmark`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.col("benchmark")
    return found.select(
        "doc_id", hit.n_words.alias("n_words"), hit.n_hit.alias("n_hit"),
        F.size(hit["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hit["items"], ","), 256).alias("items_sha256"),
        (hit.n_hit > 0).alias("contaminated"), hit.matches.alias("matches"))
