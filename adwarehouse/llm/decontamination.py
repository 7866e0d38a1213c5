"""Finding passages of benchmark items in documents.

An item is cut into windows of consecutive words.  A document that holds a
window holds all of its words, the rarest included.  So each window is looked up
by that one word alone: the join of document words with rare words proposes a
place, the bounds of the document's length reject places where the window would
not fit, and a comparison of all words in a row confirms it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwarehouse.llm.text import BROADCAST_ROWS, ascii_lower, materialize, small_side, text_of

#: After A to Z are lower-cased, a word is a run of ASCII letters and digits or non-ASCII characters.
LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Windows that are broadcast; those of a larger benchmark meet the documents in a shuffle join.
BROADCAST_WINDOWS = 100_000
#: Bits of the map that tells which words can start a match in that join; 16 MB.
KEY_BITS = 1 << 27


def letters(text: Column) -> Column:
    """The text's lower-cased words, in order."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(LETTERS), F.lit(0))


def item_windows(items: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """``item_id, window``: every run of ``length`` words; a shorter item is one window."""
    words = F.col("_words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return (
        items.select(F.col(item_id).alias("item_id"), letters(text_of(text)).alias("_words"))
        .where(F.size("_words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice(words, s, length))).alias("window"))
        .distinct()
    )


def by_rarest_word(windows: DataFrame, words: DataFrame) -> DataFrame:
    """``windows`` with their rarest word as ``key``, its place in the window as ``offset`` and its count ``n``.

    ``words`` has the documents' ``word`` column, one row per occurrence.
    Words are counted over all documents; equally rare ones go by the alphabet.
    A window with a word that no document has is left out: nothing can hold it.
    """
    placed = windows.select("item_id", "window", F.posexplode("window").alias("offset", "key"))
    vocabulary = materialize(placed.select(F.col("key").alias("word")).distinct())
    if vocabulary.count() <= BROADCAST_ROWS:
        words = words.join(F.broadcast(vocabulary), "word")
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    rarest = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")
    return (
        placed.join(counts, placed["key"] == counts["word"], "left")
        .groupBy("item_id", "window")
        .agg(F.min(rarest).alias("_rarest"))
        .select("item_id", "window", "_rarest.key", "_rarest.offset", "_rarest.n")
        .where("n > 0")
    )


def among_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``word`` may be a ``key``: all that are, and a few others.

    The keys become bits of a map that never exceeds ``KEY_BITS``, however many there are.
    """

    def bit(word: str) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(KEY_BITS)) + 1

    maps = keys.groupBy(F.bitmap_bucket_number(bit("key")).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit("key"))).alias("_map")
    )
    at = F.bitmap_bit_position(bit("word"))
    byte = F.conv(F.hex(F.substring("_map", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.join(F.broadcast(maps), (F.bitmap_bucket_number(bit("word")) == F.col("_bucket")) & is_set, "left_semi")


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = 10,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """Benchmark passages per document: ``doc_id, n_words, spans, items``.

    ``spans`` lists the word ranges (``start``, ``end`` exclusive) that windows
    of ``length`` words cover, sorted, and ``items`` the ids they came from; both
    are empty for a clean document.  A null or empty text has no words.  An item
    without words is never found, an empty benchmark leaves all documents clean,
    and rows that share an id are reported as one document.

    Documents are read at most three times, whatever the size of the benchmark:
    to count words, to meet the broadcast windows, and to meet the others in a
    shuffle join.  The windows with the most frequent keys are the broadcast
    ones, so no frequent word is shuffled.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), letters(text_of(text)).alias("words"))
    windows = materialize(item_windows(benchmark, item_id, item_text, length))
    keyed = materialize(by_rarest_word(windows, texts.select(F.explode("words").alias("word"))))
    n_windows, rest = keyed.count(), None
    if n_windows > broadcast_windows:
        most = keyed.agg(F.percentile_approx("n", 1 - broadcast_windows / n_windows)).first()[0]
        keyed, rest = keyed.where(F.col("n") > most), keyed.where(F.col("n") <= most)

    # No word is empty. An empty one after the last word matches a row without a window, so that every
    # document gives one row with its number of words.
    ends = windows.sparkSession.range(1).select(
        F.lit(None).cast(windows.schema["item_id"].dataType).alias("item_id"),
        F.lit(None).cast("array<string>").alias("window"), F.lit("").alias("key"), F.lit(0).alias("offset"),
    )
    placed = texts.select("doc_id", "words", F.posexplode(F.array_append("words", F.lit(""))).alias("pos", "word"))
    start = F.col("pos") - F.col("offset")
    size = F.size("window")
    there = F.slice("words", F.greatest(start + 1, F.lit(1)), F.greatest(size, F.lit(0)))
    fits = (start >= 0) & (start + size <= F.size("words")) & (there == F.col("window"))
    span = F.struct(start.alias("start"), (start + size).alias("end"))
    found = placed.join(
        F.broadcast(keyed.drop("n").unionByName(ends)), (F.col("word") == F.col("key")) & (F.col("window").isNull() | fits)
    ).select(
        "doc_id", "item_id",
        F.when(F.col("window").isNull(), F.col("pos")).alias("n_words"),
        F.when(F.col("window").isNotNull(), span).alias("span"),
    )
    if rest is not None:
        # Only the words around a key travel; ``_before`` of them stand before it.
        before = F.least(F.col("pos"), F.lit(length - 1))
        near = among_keys(texts.select("doc_id", "words", F.posexplode("words").alias("pos", "word")), rest).select(
            "doc_id", "pos", "word", before.alias("_before"), F.slice("words", F.col("pos") - before + 1, before + length).alias("_around")
        )
        first = F.col("_before") - F.col("offset")
        holds = (first >= 0) & (F.slice("_around", F.greatest(first, F.lit(0)) + 1, size) == F.col("window"))
        found = found.unionByName(
            near.join(rest, (F.col("word") == F.col("key")) & holds).select("doc_id", "item_id", F.lit(None).cast("int").alias("n_words"), span.alias("span"))
        )
    return found.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.collect_set("item_id").alias("items"),
    )


def covered(spans: Column) -> Column:
    """Words that lie in at least one of the sorted ``spans``."""
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(seen["end"], span["start"]), F.lit(0))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["end"], span["end"]).alias("end"))

    return F.aggregate(spans, nothing, add, lambda seen: seen["n"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``documents`` without those that hold a benchmark passage; takes the options of :func:`find_benchmark_passages`."""
    found = find_benchmark_passages(documents, benchmark, doc_id=doc_id, **options)
    leaked = small_side(found.where(F.size("spans") > 0).select(F.col("doc_id").alias("_leaked")))
    return documents.join(leaked, documents[doc_id].eqNullSafe(leaked["_leaked"]), "left_anti")
