"""Secrets in text: fixed formats, and values that would take long to guess.

Fixed formats find assigned credentials, access keys and hexadecimal keys.
Beyond these, any value behind a credential word is weighed by how many guesses
an attacker needs who tries words, dates, repeats and keyboard walks before
brute force.  The cheapest way to build the value from such segments gives the
number of guesses, found by dynamic programming over its prefixes.  Words cost
by their rank among the words of all documents, so that ordinary prose such as
"the password is case-sensitive" stays cheap.
"""

from __future__ import annotations

import re
from math import log10

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In this order spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
CREDENTIAL_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_KEY = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS_KEY = 12, 18

#: Words that announce a credential, also outside assignments in code.
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "key", "credential", "auth", "bearer", "login")
#: The credential word may be part of a longer name, such as DB_PASSWORD or clientSecret, but not of compass or author.
#: A match takes the whole name even without a value behind it, so that long names are read once.
CONTEXT = re.compile(
    r"""(?ai:(?:(?<!com)(?<!sur)(?<!tres)(?<!by)pass(?!age|eng|ing|ion|iv|port)|pwd|secret(?!ar)|token"""
    r"""|(?:api|private|access|encryption|signing)[_-]?key|credential|auth(?!or(?!i[sz]))|login)[a-z0-9_-]*+)"""
    r"""(?:["']?(?:\x20*[:=]\x20*|\x20is\x20)["']?(?ai:(?:basic|bearer)\x20)?([^\s"'<>,;]{6,}))?"""
    r"""|(?ai:\bbearer)\x20([^\s"'<>,;]{6,})"""
)
#: Values that take at least ten to this power guesses are secrets.
MIN_GUESSES = 9.0
#: The same for letters alone in the case of ordinary words, which are mostly rare words of prose.
MIN_GUESSES_OF_LETTERS = 13.0

#: Common parts of passwords, the most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "login", "master", "dragon", "monkey", "football", "baseball",
    "iloveyou", "sunshine", "princess", "shadow", "superman", "michael", "jordan", "hunter", "secret", "summer",
    "winter", "spring", "autumn", "hello", "freedom", "whatever", "trustno", "batman", "test", "guest",
    "root", "user", "default", "changeme", "pass", "love", "star", "king", "queen", "home",
    "example", "token", "value", "your", "here", "none", "null", "true", "false", "string",
)
RANKS = {word: i + 1 for i, word in enumerate(COMMON_WORDS)}
#: Words of the documents that are ranked. A rarer word costs hardly less than its letters do.
VOCABULARY = 50_000
#: A word or compound that stands alone. What follows "is", a colon or an equals sign may be a secret, which must not make itself common.
WORD = r"""(?<!\S)(?<![:=]\s)(?<!\bis\s)["'(]*+(\p{L}++(?:[-'’]\p{L}++)*+)["').,;:!?]*+(?!\S)"""
#: Marks that join words. Between two letters, one of them is soon guessed.
JOINERS = "-_.’"
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "qazwsxedcrfvtgbyhnujm")
WALKS += tuple(w[::-1] for w in WALKS)
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d[-/.]?[0-3]\d)?|[0-3]\d[-/.]?[01]\d[-/.]?(?:19|20)\d\d")
LONGEST_SEGMENT = 24


def word_ranks(documents: DataFrame, text: str = "text", size: int = VOCABULARY) -> dict[str, int]:
    """Ranks from 1 of the ``size`` most frequent words of all texts, and of :data:`COMMON_WORDS`.

    A compound such as "well-known" counts as a word, and so do its parts.
    """
    found = documents.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(1))).alias("word")).groupBy("word").count()
    parts = F.array_distinct(F.concat(F.array("word"), F.split("word", "[-'’]")))
    words = found.select(F.explode(parts).alias("word"), "count").where(F.char_length("word").between(2, LONGEST_SEGMENT))
    ranked = words.groupBy("word").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect()
    ranks = {row["word"]: i + 1 for i, row in enumerate(ranked)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in RANKS.items()}


def _brute_force(char: str) -> float:
    """Powers of ten of guesses for one character."""
    return 1.0 if char.isdigit() else log10(26) if char.isalpha() else log10(33)


def _segment(part: str, ranks: dict[str, int]) -> float | None:
    """Powers of ten of guesses for a word, date, repeat or keyboard walk; null if it is none."""
    low = part.lower()
    case = 0.0 if part == low else log10(2) if part[0] != low[0] and part[1:] == low[1:] else 1.0
    found = []
    if low in ranks:
        found.append(log10(ranks[low] + 1) + case)
    if len(part) >= 4 and DATE.fullmatch(part):
        found.append(2.1 if len(part) == 4 else 4.9)
    if len(part) >= 3:
        for unit in (1, 2, 3, 4):
            times, rest = divmod(len(part), unit)
            if times >= 2 and not rest and part == part[:unit] * times and len(part) > unit + 1:
                found.append(sum(map(_brute_force, part[:unit])) + log10(times))
        if any(low in w for w in WALKS):
            found.append(2.0 + log10(len(part)) + case)
    return min(found, default=None)


def guess_cost(value: str, enough: float = float("inf"), ranks: dict[str, int] = RANKS) -> float:
    """Powers of ten of guesses that the cheapest segmentation of ``value`` takes.

    Stops early with a lower bound once no way to go on can cost less than ``enough``.
    """
    best = [0.0]
    for end in range(1, len(value) + 1):
        joins = value[end - 1] in JOINERS and value[max(0, end - 2)].isalpha() and value[end : end + 1].isalpha()
        cheapest = best[end - 1] + (log10(len(JOINERS)) if joins else _brute_force(value[end - 1]))
        for start in range(max(0, end - LONGEST_SEGMENT), end - 1):
            if best[start] < cheapest and (cost := _segment(value[start:end], ranks)) is not None:
                cheapest = min(cheapest, best[start] + cost)
        best.append(cheapest)
        if end >= LONGEST_SEGMENT and min(best[-LONGEST_SEGMENT:]) >= enough:
            return min(best[-LONGEST_SEGMENT:])
    return best[-1]


def find_secrets(text: str | None, ranks: dict[str, int] = RANKS) -> list[tuple[str, int, int]]:
    """All secrets of a text as ``(kind, start, end)``: fixed formats, then ``guess`` spans that overlap none."""
    if not text:
        return []
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in CREDENTIAL_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= MIN_ACCESS_KEY]
    spans += [("hex", *m.span()) for m in HEX_KEY.finditer(text)]
    spans.sort(key=lambda s: (s[1], BASE_KINDS.index(s[0])))
    if any(word in lowered for word in CONTEXT_WORDS):
        spans = _with_guessed(text, spans, ranks)
    return spans


def _with_guessed(text: str, spans: list, ranks: dict[str, int]) -> list:
    merged, i, taken = [], 0, 0
    for match in CONTEXT.finditer(text):
        if not match.lastindex:
            continue
        start, end = match.span(match.lastindex)
        while i < len(spans) and spans[i][1] < end:
            taken = max(taken, spans[i][2])
            merged.append(spans[i])
            i += 1
        value = text[start:end].rstrip(".!?)")
        like_a_word = value.isalpha() and (value[1:].islower() or value.isupper())
        enough = MIN_GUESSES_OF_LETTERS if like_a_word else MIN_GUESSES
        if taken <= start and len(value) >= 6 and guess_cost(value, enough, ranks) >= enough:
            merged.append(("guess", start, start + len(value)))
    return merged + spans[i:]


def secret_spans(text: str, ranks: Broadcast | None = None) -> Column:
    """Secrets of a text column: an array of ``kind, start, end``, by start.

    ``start`` and ``end`` count code points, ``end`` exclusive.  Kinds are
    ``assign``, ``access``, ``hex`` and ``guess``; the first three may overlap
    each other.  A null or empty text has none.  ``ranks`` is the broadcast
    result of :func:`word_ranks`; without it only :data:`COMMON_WORDS` are words.
    """

    def find_all(texts: pd.Series) -> pd.Series:
        known = RANKS if ranks is None else ranks.value
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, known)] for t in texts], dtype=object)

    return F.pandas_udf(find_all, "array<struct<kind: string, start: int, end: int>>")(F.col(text))


def redact(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(done: Column, span: Column) -> Column:
        before = F.substr(F.col(text), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        fresh = span["start"] >= done["at"]
        piece = F.when(fresh, F.concat(before, F.lit(mark))).otherwise("")
        return F.struct(F.concat(done["out"], piece).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(F.col(spans), start, cut, lambda done: F.concat(done["out"], F.substr(F.col(text), done["at"] + 1)))
