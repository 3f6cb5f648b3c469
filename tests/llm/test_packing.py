"""Packing against whole-text tokens and exact bin counts."""

from __future__ import annotations

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from stakelens.llm.packing import best_fit, lower_bound, pack, packing_report

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest_bins(lengths, capacity):
    """The smallest number of bins, by trying all packings."""
    @lru_cache(maxsize=None)
    def search(left, room):
        if not left:
            return 0
        first, rest = left[0], left[1:]
        options = [1 + search(rest, tuple(sorted((*room, capacity - first))))]
        for i, free in enumerate(room):
            if free >= first:
                options.append(search(rest, tuple(sorted((*room[:i], free - first, *room[i + 1:])))))
        return min(options)
    return search(tuple(sorted(lengths, reverse=True)), ())


def test_bounds_never_exceed_the_fewest_bins():
    rng = random.Random(6)
    tight = 0
    for _ in range(300):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 7))]
        needed = fewest_bins(lengths, 20)
        bound = lower_bound(*np.unique(lengths, return_counts=True), 20)[0]
        assert bound <= needed <= len(best_fit(sorted(lengths, reverse=True), 20)[2])
        tight += bound == needed
    assert tight > 270


@pytest.mark.parametrize("kind", ["small", "halves", "thirds", "mixed"])
def test_groups_need_hardly_more_bins_than_one_packing_of_all(spark, kind):
    rng = np.random.default_rng(3)
    lengths = {"small": rng.integers(0, 60, 4000), "halves": rng.integers(48, 54, 4000), "thirds": rng.integers(25, 50, 4000),
               "mixed": np.concatenate([rng.integers(1, 101, 3000), np.full(1000, 100)])}[kind]
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "key long, length long").repartition(4)
    found = pack(rows, capacity=100, group_size=200).toPandas()
    assert sorted(found["key"]) == list(range(len(lengths)))
    found["length"] = lengths[found["key"]]
    for _, own in found.sort_values(["offset", "length"]).groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 100
    whole = len(best_fit(sorted(lengths.tolist(), reverse=True), 100)[2])
    assert lower_bound(*np.unique(lengths, return_counts=True), 100)[0] <= found["sequence_id"].nunique() <= 1.02 * whole


def test_report_matches_whole_text_tokens(spark, tmp_path):
    rng = random.Random(2)
    words = ["Tree", "don't", "naïve", "ΣΑΣ", "木の下", "12:30", "é", "a b", "<|endoftext|>", "x" * 700, "\x1c", "!?..."]
    docs = [(i, "".join(w + rng.choice([" ", "\n\n", "\t"]) for w in rng.choices(words, k=rng.choice([0, 1, 30, 300])))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, " \n"), (63, "tree river " * 9000), (64, "tree " * 4095), (65, "tree " * 4096), (65, "tree")]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = packing_report(spark, str(tmp_path))
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    tokenizer, expected = Tokenizer.from_file(TOKENIZER), []
    for doc, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            own = np.array(ids[at:at + 4096], "<u4")
            expected.append((doc, piece, at, len(own), zlib.crc32(own.tobytes())))
    rows = found.collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    assert len({r.sequence_id for r in rows}) == -(-sum(r.length for r in rows) // 4096)


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert packing_report(spark, str(tmp_path)).collect() == []
