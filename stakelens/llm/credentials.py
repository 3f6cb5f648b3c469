"""Finding secrets in texts: known formats, and values that are hard to guess.

Three patterns find assigned secrets, cloud access keys and long hexadecimal
strings. Beyond them, any value that stands where a credential would (after
``password:``, ``pwd =``, ``passphrase is`` and the like) is judged by the
guesses it would take: the cheapest way to cut it into common words, other runs
of letters that read like a word, dates, repeats, keyboard walks and random
characters. A random character costs more the more kinds of characters the value
has. Placeholders and plain words are cheap and pass; generated values are
expensive and are reported, most of them from six characters on if they mix letters and digits.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import inf, log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A word for a credential, then a sign or "is", then the value.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private)[_ -]?key)["']?"""
    r"""(?:\x20*(?:=>|[:=])\x20*|\x20(?:is|was)\x20)["']?([^\s"'`<>,;]{6,})""", re.ASCII | re.IGNORECASE)

#: Words that people put into passwords and placeholders, most common first.
COMMON_WORDS = """
password pass admin user test love login welcome secret hello master dragon monkey letmein sunshine princess
football baseball shadow summer winter spring autumn soccer hockey killer freedom whatever trust super batman
example sample change changeme please your my the this here value string token key api access private public
default none null true false empty required invalid expired optional missing unknown placeholder redacted hidden
enter insert replace new old reset forgot wrong correct strong weak database server client service account
email name root guest demo temp temporary system config setting environment variable production development
protected encrypted generated provided stored shared incorrect mandatory necessary different important available
settings options header cookie session request response process env self get set not only case sensitive
""".split()

_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 2)}
_LONGEST = max(map(len, COMMON_WORDS))
_LEET = str.maketrans("@4831!05$7", "aabeiiosst")
#: Keys that lie side by side, and characters that people count through.
_ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {a + b for row in _ROWS for a, b in zip(row, row[1:])}
#: Letters that often follow each letter within words.
_FOLLOWS = """
a:bcdfgiklmnprstuvwy b:aeilorsuy c:acehiklortu d:adegilorsu e:abcdefgilmnopqrstvwxy f:aefilortuy g:aehilnorsu
h:aeiort i:abcdefgklmnoprstvxz j:aeou k:aeins l:adefilostuy m:abeimopsu n:acdefgiklnostuvy o:abcdefgiklmnoprstuvw
p:aehiloprstu q:u r:acdefgiklmnoprstuvy s:acefhiklmopqstuwy t:aehilorstuwy u:abcdegilmnprst v:aeio w:aehinors
x:aceipt y:eilmopst z:aeioz
""".split()
_SPELLED = {row[0] + letter for row in _FOLLOWS for letter in row[2:]}
_LONGEST_SPELLED = 20
#: Longer walks count as several; those that go round in circles also count as repeats.
_LONGEST_WALK = 64
#: Kinds of characters, with how many there are of each; other characters count as a hundred.
_CLASSES = ((re.compile(r"[a-z]"), 26), (re.compile(r"[A-Z]"), 26), (re.compile(r"[0-9]"), 10),
            (re.compile(r"[!-/:-@\[-`{-~]"), 32), (re.compile(r"[^!-~]"), 100))
_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01]))?|"
                   r"(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d")
#: A variable's name in a template, such as ``${DB_PASS}``.
_REFERENCE = re.compile(r"\$?\{+[A-Za-z_][\w.]*\}+", re.ASCII)
_REPEAT = re.compile(r"(.{1,16}?)\1+", re.DOTALL)


def _walk(text: str, at: int) -> int:
    """End of the keyboard walk or count that starts at ``at``."""
    end, most = at + 1, min(len(text), at + _LONGEST_WALK)
    for pair in (lambda a, b: a + b, lambda a, b: b + a):
        to = at + 1
        while to < most and pair(text[to - 1], text[to]) in _NEXT:
            to += 1
        end = max(end, to)
    return end


def _spelled(text: str, at: int) -> int:
    """End of the run of letters from ``at`` that reads like a word: in one case, or with a capital first."""
    end = at + 1
    while (end < min(len(text), at + _LONGEST_SPELLED) and text[end - 1:end + 1].lower() in _SPELLED
           and (text[end].islower() or text[at:end].isupper())
           and (text[end].isupper() or end == at + 1 or text[end - 1].islower())):
        end += 1
    return end


#: Texts without any of these, or without a long run of hexadecimal digits, skip the slower patterns.
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key")
_IS_HEX = bytes(ord("x") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))


@lru_cache(maxsize=10_000)
def guess_cost(value: str, enough: float = inf) -> float:
    """The decimal logarithm of the guesses needed for ``value``, by its cheapest segmentation.

    A cost of ``enough`` or more may come out as infinite. Costs only grow along a
    value, so the search goes on only from places below that; on long random
    values it thus ends after a few characters.
    """
    lower = value.lower()
    plain = lower.translate(_LEET)
    best = [0.0] + [inf] * len(value)
    random = log10(max(10, sum(size for kind, size in _CLASSES if kind.search(value))))

    reached = 0  # the furthest place that costs less than enough

    def offer(start: int, end: int, cost: float) -> None:
        nonlocal reached
        best[end] = min(best[end], best[start] + cost)
        if best[end] < enough:
            reached = max(reached, end)

    for at in range(len(value)):
        if at > reached:
            return inf
        if best[at] >= enough:
            continue
        offer(at, at + 1, 1.0 if value[at] in "-_.:=/" else random)  # signs that join parts are easy to guess
        for end in range(at + 4, _spelled(value, at) + 1):
            offer(at, end, 1 + 0.6 * (end - at - 1))  # four guesses for each letter after the first
        for end in range(at + 2, min(len(value), at + _LONGEST) + 1):
            rank = _RANKS.get(lower[at:end]) or 2 * _RANKS.get(plain[at:end], 0)
            if rank:
                offer(at, end, log10(rank) + (0 if value[at:end].islower() else log10(2)))
        if reference := _REFERENCE.match(value, at):
            offer(at, reference.end(), 3.0)
        if date := _DATE.match(value, at):
            offer(at, date.end(), log10(120 if date.end() - at == 4 else 120 * 366))
        if repeat := _REPEAT.match(value, at):
            unit = len(repeat[1])
            offer(at, repeat.end(), unit * random + log10((repeat.end() - at) / unit))
        for end in range(at + 3, _walk(lower, at) + 1):
            offer(at, end, log10(40 * (end - at)))
    return best[-1]


def secret_spans(text: str, least_cost: float) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end), in the order of start and kind."""
    spans = [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    lower = text.lower()
    if any(hint in lower for hint in _HINTS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [("guess", *m.span(1)) for m in _CONTEXT.finditer(text)
                  if guess_cost(m[1].rstrip(".!?)"), least_cost) >= least_cost]
    if b"x" * 24 in text.encode("utf-8", "replace").translate(_IS_HEX):
        spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, text_col: str = "text", least_cost: float = 9.0,
                 result: str = "secrets") -> DataFrame:
    """Adds the secrets of each text as an array column ``result`` of (kind, start, end).

    Positions count code points and ends are exclusive. ``guess`` spans cover
    values in a credential's place that take at least ``10 ** least_cost``
    guesses; they may lie within spans of other kinds. Six letters of one
    case, or eight digits, are too few for that. Null and empty texts have
    none. Other columns stay; one named like ``result`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "", least_cost)]
                         for t in texts], kind)

    udf = F.arrow_udf(scan, "array<struct<kind: string, start: long, end: long>>").asNondeterministic()
    return docs.withColumn(result, udf(F.col(text_col)))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document of a folder's ``documents`` table: counts by kind, a digest, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.col("secrets")
    found = find_secrets(docs)
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    known = F.filter(spans, lambda s: s["kind"] != "guess")
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(spans).alias("spans"))
