"""Importance resampling and its checksums against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from stakelens.llm.checksums import REACH, range_checksums
from stakelens.llm.resampling import resample, resampling_report

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("longest", [1, 7, REACH, REACH + 1, 3 * REACH, 70_000])
def test_range_checksums(longest):
    rng = np.random.default_rng(longest)
    data = rng.integers(0, 256, 400_000, dtype=np.uint8)
    lengths = rng.integers(1, longest + 1, 300)
    lengths[0] = longest
    ends = np.cumsum(lengths + rng.integers(0, 3, 300))
    ends = ends[ends <= len(data)]
    starts = ends - lengths[:len(ends)]
    assert range_checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert len(range_checksums(data, starts[:0], ends[:0])) == 0


def features(text):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [zlib.crc32(f) % 10_000 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]


def expected(docs, target):
    corpus = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    rows, can = {}, []
    for doc, text in docs:
        n, own = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc] = [doc, len(own), weight, score, None]
        if n >= 20:
            can.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(can)[:25 * len(can) // 100], 1):
        rows[doc][4] = rank
    return sorted(map(tuple, rows.values()))


def test_report_matches_plain_python(spark, tmp_path):
    rng = random.Random(4)
    words = ["Tree", "river", "naïve", "42", "Straße", "木", "don't", "a_b", "x" * 300, "end."]
    docs = [(i, "".join(w + rng.choice([" ", "\n", ", ", "--"]) for w in rng.choices(words, k=rng.choice([0, 1, 19, 20, 60]))))
            for i in range(300)]
    docs += [(300, None), (301, ""), (302, "..."), (303, "tree " * 40_000), (304, "z" * 500_000)]
    target = ["river Tree river", None, "", "a tree at the river"]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(t,) for t in target], "text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert sorted(map(tuple, resampling_report(spark, str(tmp_path)).collect())) == expected(docs, target)


def test_repeated_null_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "river tree " * 10)] * 10 + [(None, "tree " * 30)] * 10, "weight long, score string")
    target = spark.createDataFrame([("tree",)], "score string")
    found = resample(docs, target, "weight", "score", percent=55).toPandas()
    assert len(found) == 20 and sorted(found["rank"].dropna()) == list(range(1, 12))
    assert resample(docs.limit(0), target.limit(0), "weight", "score").collect() == []
