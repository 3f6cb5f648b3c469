"""Text operators against brute force over small rows that hold odd cases."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_similar
from stakelens.llm.classifier import probabilities
from stakelens.llm.classifier import train as train_classifier
from stakelens.llm.contamination import find_benchmark
from stakelens.llm.credentials import find_secrets, guess_cost
from stakelens.llm.language import identify_languages
from stakelens.llm.language import train as train_languages
from stakelens.llm.lines import remove_repeated_lines
from stakelens.llm.mixing import mix_sources
from stakelens.llm.passages import remove_repeated_passages
from stakelens.llm.perplexity import ORDER, hash_arrays, judge_texts, spelled
from stakelens.llm.sharding import text_shards
from stakelens.llm.similar import similar_documents

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, set long"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    words = {"aa": ["tha", "ing", "oun", "ere", "wi"], "bb": ["zuk", "ßen", "öst", "keit", "vro"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(words[lang], k=rng.randint(1, 3))) for _ in range(n))

    shared = text("aa", 45)
    out = [(i, text(lang := rng.choice(["aa", "bb"]), rng.choice([3, 60, 200])), lang, f"s{i % 4}", i) for i in range(40)]
    out += [(40 + i, out[1 + i][1], None, None, 0) for i in range(5)]
    near = text("aa", 120).split()
    for i in range(12):
        copy = list(near)
        copy[rng.randrange(120)] = f"edit{i}"
        out.append((50 + i, " ".join(copy), "aa", "s1", 0))
    out += [(70 + i, f"{text('aa', 20)}\n{shared}\t{text('aa', 9)}", "aa", "s0", 0) for i in range(3)]
    out += [(80, None, None, None, None), (81, "", "aa", "s1", 0), (82, " \n\t ", "bb", "s1", 0), (83, "123 !!", "aa", "s2", 0),
            (84, text("bb", 30_000), "bb", "s3", 0), (85, "tha " * 90, "aa", "s0", 0), (85, "tha " * 90, "aa", "s0", 0)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, none):
    size = 35
    texts = [(i, SPACE.findall(t or "")) for i, t, *_ in rows]
    seen = Counter(tuple(w[i:i + size]) for _, w in texts for i in range(len(w) - size + 1))
    expected = []
    for doc, words in texts:
        cut = set()
        for i in range(len(words) - size + 1):
            if seen[tuple(words[i:i + size])] > 1:
                cut.update(range(i, i + size))
        expected.append((doc, len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut)))
    found = remove_repeated_passages(docs).select("doc_id", "deduplicated.*").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert remove_repeated_passages(none).count() == 0


def test_similar_documents(docs, rows, none):
    sets = {}
    for doc, text, *_ in rows:
        words = SPACE.findall((text or "").lower())
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    found = similar_documents(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}
    assert similar_documents(none).count() == 0


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    texts = [(1, first), (1, first), (2, first), (2, second), (None, third), (None, third), (None, first), (3, None), (3, None)]
    found = keep_one_of_similar(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, found)) == Counter([(1, first), (2, second), (None, third), (3, None), (3, None)])


def test_benchmark_search(spark, docs, rows, none):
    items = [(1, " ".join(rows[1][1].split()[:20])), (2, "Edit3"), (3, None), (4, ""), (None, "tha tha tha")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall((text or "").lower())
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add("" if item is None else str(item))
    for block_words in (4_000_000, 1):  # all items at once, and each in a block of its own
        found = find_benchmark(docs, bench, block_words=block_words).select("doc_id", "text", "benchmark.*").collect()
        for row in found:
            words, hit, owners = word.findall((row.text or "").lower()), set(), set()
            for window, own in windows.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        owners |= own
            assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(owners)), row.doc_id
    assert find_benchmark(none, bench).count() == 0


def test_mixing_meets_its_targets(docs, rows, none):
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        taken = sum(r.mix["size"] * r.mix.copies for r in own)
        assert all(0 <= r.mix.copies <= 2 for r in own)
        assert abs(taken - own[0].mix.target) <= max(r.mix["size"] for r in own)
        assert own[0].mix.target <= 2 * own[0].mix.source_size + 1e-6
    assert sum({r.source: r.mix.target for r in found}.values()) == pytest.approx(1.5 * sum(r.mix["size"] for r in found))
    assert mix_sources(none).count() == 0


@pytest.mark.parametrize("share", [0.1, 0.6])
def test_mixing_without_repeats_meets_its_targets(docs, share):
    found = mix_sources(docs, share=share, max_copies=1).collect()
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert {r.mix.copies for r in own} <= {0, 1}
        taken = sum(r.mix["size"] * r.mix.copies for r in own)
        assert abs(taken - own[0].mix.target) <= max(r.mix["size"] for r in own)


def test_shards_are_even_and_keep_equal_texts_together(docs, rows, none):
    found = text_shards(docs, shards=3).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(3)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(found) == len(rows)
    assert text_shards(none).count() == 0


def test_shards_cut_only_groups_larger_than_a_shard(spark):
    sizes = [250, 90, 60, 45, 40, 30, *[7] * 12, *[2] * 60]  # shards hold 100 rows
    texts = [f"text {i}" for i, n in enumerate(sizes) for _ in range(n)]
    texts += [f"single {i}" for i in range(1000 - len(texts))]
    found = text_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=10).collect()
    assert set(Counter(r.shard for r in found).values()) == {100}
    held = {}
    for row in found:
        held.setdefault(texts[row.doc_id], set()).add(row.shard)
    assert len(held.pop("text 0")) == 3 and all(len(shards) == 1 for shards in held.values())


def test_repeated_lines(spark, none):
    base = "one two three four five six seven"
    texts = [(1, f"{base}\nshort line"), (2, f"short line\n{base} eight\nx"), (3, base.replace("four", "4")),
             (4, base.replace("one", "1").replace("two", "2")), (5, None), (6, ""), (7, f"{base}\n\n{base}\n")]
    found = remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).select(
        "doc_id", "line_deduplicated.text").collect()
    assert {r.doc_id: r.text for r in found} == {
        1: texts[0][1], 2: "x", 3: "", 4: texts[3][1], 5: "", 6: "", 7: "\n"}
    assert remove_repeated_lines(none).count() == 0


def within_one_word(a, b):
    """Whether one word changed, added or left out turns one list of words into the other."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_repeated_lines_match_a_comparison_of_all_lines(spark):
    rng = random.Random(8)
    texts = []
    for i in range(60):
        lines = [" ".join(rng.choices("ab", k=rng.randint(3, 9))) for _ in range(rng.randint(0, 3))]
        texts.append((i, "\n".join(lines)))
    expected, seen = {}, []
    for i, text in texts:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            if not words or not any(words == other or min(len(words), len(other)) >= 6 and within_one_word(words, other)
                                    for other in seen):
                kept.append(line)
            seen.append(words)
        expected[i] = "\n".join(kept)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    for threshold in ("-1", "10MB"):  # shuffles both sides of the key join, or sends the keys to the texts
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            found = remove_repeated_lines(docs).collect()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert {r.doc_id: r.line_deduplicated.text for r in found} == expected


def test_secrets(spark, none):
    # Made-up credentials for the test.
    texts = [(1, 'é token: "abcdef12" password=short'), (2, f"AKIA{'Z9' * 8} {'0f' * 12}"), (3, None), (4, ""),
             (5, "the passphrase is xK9$vQ2!mZp7w. password is required"), (6, "token=abc:secret=abcdefg")]
    found = find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found}
    assert spans == {1: [("assign", 2, 18)], 2: [("access", 0, 20), ("hex", 21, 45)], 3: [], 4: [],
                     5: [("guess", 18, 32)], 6: [("assign", 10, 24)]}
    assert guess_cost("password1") < guess_cost("qwertyuiop99") < guess_cost("xK9$vQ2!mZp7w")
    assert find_secrets(none).count() == 0


def test_long_values_cost_as_much_and_take_no_time():
    rng = random.Random(6)
    for kinds in ("ab1-", "0123456789", "pasword", "qwertyuiop2024/"):
        for _ in range(200):
            value = "".join(rng.choices(kinds, k=rng.randint(1, 14)))
            whole = guess_cost(value)
            for enough in (3.0, 9.0):
                assert min(guess_cost(value, enough), enough) == min(whole, enough)
    start = time.process_time()
    for unit in ("=", "a", "ab1", "0123456789", "x7Kp2m", "password", "2024-01-02", "qwerty/"):
        guess_cost(unit * (1_000_000 // len(unit)), 9.0)
    assert time.process_time() - start < 16


def test_short_random_secrets(spark):
    # Made-up credentials for the test.
    secrets = ["kT9#vQ2x", "x7Kp2m", "k7x2m9", "q8$Zr!", "xkqzvbnw", "7Gh2kLp9"]
    plain = ["required", "mountain", "Incorrect", "knowledge", "different", "your-password", "changeme123", "summer2024",
             "********", "protected", "Password1", "(optional)", "yesterday", "somewhere", "${DB_PASS}"]
    texts = [(i, f"{'pwd:' if i % 2 else 'the password is'} {value} now") for i, value in enumerate(secrets + plain)]
    found = find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    guessed = {r.text[s.start:s.end] for r in found for s in r.secrets if s.kind == "guess"}
    assert guessed == set(secrets)


def test_languages_and_their_shares_in_mixed_text(docs, rows, none):
    model = train_languages([(lang, text) for i, text, lang, *_ in rows if text and lang and i % 5 and i < 60])
    found = {r.doc_id: r.language for r in identify_languages(docs, model).collect()}
    held_out = [r for r in rows if r[0] % 5 == 0 and r[0] < 40]
    assert all(found[i].language == lang for i, _, lang, *_ in held_out)
    assert all(found[i].language == "und" for i in (80, 81, 82, 83))
    mixed = docs.limit(1).select(F.lit("thaing ounere " * 20 + "keitöst zukvro " * 20).alias("text"))
    shares = identify_languages(mixed, model).first().language.shares
    assert shares["aa"] == pytest.approx(0.5, abs=0.1) and shares["bb"] == pytest.approx(0.5, abs=0.1)
    assert identify_languages(none, train_languages([])).count() == 0


def test_perplexity_rejects_noise(spark, docs, rows, none):
    noise = "".join(random.Random(1).choices("xqzjk#%0123456789 ", k=2000))
    found = {r.doc_id: r for r in judge_texts(docs.unionByName(
        spark.createDataFrame([(99, noise, "aa", None, 0)], SCHEMA))).collect()}
    assert not found[99].base_failed and not found[99].kept
    assert all(found[i].base_failed and not found[i].kept for i in (80, 81, 82, 83, 85))
    assert found[85].n_repeat_words == found[85].n_words == 90 and found[84].n_words == 30_000
    clean = [i for i, text, *_ in rows if i < 40 and len(text.split()) >= 50]
    assert all(found[i].kept for i in clean)
    assert judge_texts(none).count() == 0


def test_words_out_of_order_surprise(spark):
    """Made-up sentences whose words follow one another by a rule, and the same words shuffled."""
    rng = random.Random(3)
    after = {w: rng.sample(range(60), 6) for w in range(60)}
    names = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(60)]

    def walk():
        at, out = rng.randrange(60), []
        for _ in range(150):
            out.append(names[at])
            at = rng.choice(after[at])
        return out
    texts = [walk() for _ in range(80)]
    shuffled = [rng.sample(t, len(t)) for t in texts[:4]]
    rows = [(i, " ".join(t), "aa", None, 0) for i, t in enumerate(texts + shuffled)]
    found = {r.doc_id: r for r in judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert max(found[i].log_perplexity for i in range(80)) < min(found[i].log_perplexity for i in range(80, 84))
    assert all(found[i].kept == (i < 80) for i in range(84))


def test_grams_reach_back_to_the_word_before():
    rng = random.Random(4)
    texts = ["", " \t", *("".join(rng.choices("ab cß\n\t😀\x1f", k=rng.randrange(14))) for _ in range(200)), ""]
    grams, first = spelled(texts)
    for i, text in enumerate(texts):
        expected, last = [], []
        for word in SPACE.findall(text):
            own = [ord(c) % 4093 + 2 for c in word] + [1]
            seen = [0] * ORDER + last + own
            expected += [sum(x << 12 * k for k, x in enumerate(seen[len(seen) - len(own) + j::-1][:ORDER])) for j in range(len(own))]
            last = own
        assert grams[first[i]:first[i + 1]].tolist() == expected


def test_every_gram_keeps_its_own_value(spark):
    grams = spark.range(50_000).selectExpr("id % 3 as language", "5 as level", "id as gram", "double(id) as value")
    model = hash_arrays(grams, grams)
    assert len(set(model.grams.tolist())) == 50_000 and sorted(model.log_p.tolist()) == list(range(50_000))


def test_quality_by_compression():
    rng = random.Random(3)
    good = [" ".join(rng.choices(["river", "stone", "cloud", "under", "green", "walks"], k=80)) for _ in range(60)]
    bad = [" ".join(rng.choices(["BUY!!", "$$$", "click###", "now!!", "FREE%%"], k=80)) for _ in range(60)]
    model = train_classifier(good[:40] + bad[:40], [1] * 40 + [0] * 40, 16 << 10)
    assert probabilities(model, good[40:]).min() > 0.5 > probabilities(model, bad[40:]).max()
    assert 0 <= probabilities(model, [""])[0] <= 1 and 0 <= probabilities(train_classifier([], [], 1024), ["x"])[0] <= 1
