"""Line-first cleaning of documents.

Rules look at one line at a time and remove the lines that fail: lines of
symbols or shouting, menus and tables, long lines without any sentence, and
boilerplate such as licence notices or a line that the document already had.
A document that loses too much of its text this way is rejected, as is one that
is too short or repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
#: Marks that prose has few of.
LOUD_MARKS = "#*$%&<>!{}="
#: What separates the entries of a menu or the cells of a table.
SEPARATORS = "|›»•·"
#: Also of Chinese and Japanese, Indic scripts, Arabic and Urdu, Armenian, Ethiopic, Burmese, Khmer and Tibetan.
SENTENCE_END = re.compile(r"[.!?…。！？｡।॥؟۔։՜՞።፧။។།]")
#: Phrases of licence, cookie and sharing notices, in lower case.
BOILERPLATE = (
    "licensed under",
    "released under the",
    "all rights reserved",
    "terms of use",
    "privacy policy",
    "we use cookies",
    "accept cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "share on facebook",
    "skip to content",
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of a document's characters that its removed lines may hold.
MAX_LOST = 0.5
#: From this many words on, a line needs the end of a sentence.
SENTENCE_WORDS = 12

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_removed_lines long, removed_chars long, shorter_text string"
)


def failed_rule(line: str) -> str | None:
    """The rule that a line with at least one word fails, if any."""
    n_words = len(line.split())
    if sum(map(line.count, SEPARATORS)) >= max(3, 0.2 * n_words):
        return "navigation"
    if sum(map(line.count, LOUD_MARKS)) > max(2, 0.3 * n_words):
        return "punctuation"
    if n_words >= SENTENCE_WORDS and not SENTENCE_END.search(line):
        return "punctuation"
    lowered = line.lower()
    if n_words < 40 and any(phrase in lowered for phrase in BOILERPLATE):
        return "boilerplate"
    return None


def repeated_words(words: list) -> int:
    """Words in three-word windows that occur at least twice, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def inspect(text: str | None) -> tuple:
    """What :data:`SCHEMA` lists for one text; ``shorter_text`` is null if no line was removed."""
    text = text or ""
    words = text.encode().split()
    seen, kept = set(), []
    n_dup = n_removed = removed_chars = 0
    for line in text.split("\n"):
        if line.strip(SPACE):
            repeated = line in seen
            seen.add(line)
            n_dup += repeated
            if repeated or failed_rule(line):
                n_removed += 1
                removed_chars += len(line)
                continue
        kept.append(line)
    return (
        len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), n_dup,
        repeated_words(words), n_removed, removed_chars, "\n".join(kept) if n_removed else None,
    )


def _inspect_all(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([inspect(t) for t in texts], columns=[c.split()[0] for c in SCHEMA.split(", ")])


def judge_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """Judge every document: ``document`` (a struct of all input columns), ``found``, ``base_failed, kept``.

    ``found`` holds what was counted (see :data:`SCHEMA`).  ``base_failed`` says
    that the text is too short or repeats itself; ``kept`` that it is not, and
    lost at most :data:`MAX_LOST` of its characters with its failing lines.  A
    null or empty text fails.  Each row is judged on its own, repeated ones alike.
    """
    judged = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.pandas_udf(_inspect_all, SCHEMA)(F.col(text)).alias("found")
    )
    base_failed = (F.col("found.n_words") < MIN_WORDS) | (
        100 * F.col("found.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("found.n_words")
    )
    lost = F.col("found.removed_chars") / F.greatest(F.char_length(F.col("document")[text]), F.lit(1))
    return judged.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & (lost <= MAX_LOST))


def clean_documents(documents: DataFrame, text: str = "text", length: str | None = None) -> DataFrame:
    """The documents worth keeping, without their failing lines and with the input's columns.

    ``length`` names a column that holds the text's number of characters, if there is one.
    """
    cleaned = F.coalesce("found.shorter_text", F.col("document")[text])
    new = {text: cleaned} | ({length: F.char_length(cleaned).cast(documents.schema[length].dataType)} if length else {})
    columns = [new.get(c, F.col("document")[c]).alias(c) for c in documents.columns]
    return judge_documents(documents, text).where("kept").select(*columns)
