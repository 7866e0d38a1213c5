"""How the sources of each language differ in the words they use.

The vocabulary of a language is every term in enough of its documents.  Its terms
are built into minimal acyclic transducers, and all texts are streamed through
these to count each term in each source.  From the smoothed shares of the terms
follow the distance of every two sources of a language, and the terms that set a
source apart from its language.  A term's place in the sorted vocabulary stands for
it until the end, also where ties are broken.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwarehouse.llm.text import materialize, small_side, text_of
from adwarehouse.llm.vocabulary import Transducer, words_of

#: A run of letters in lower-cased UTF-8. Every character beyond ASCII is a letter.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Shares are whole numbers of this part, after adding :data:`PRIOR` occurrences to each term.
UNIT, PRIOR = 1_000_000_000, 5
#: Terms of one transducer. All texts are read once for each.
TERMS_PER_PASS = 1_000_000
#: Sources and terms that are compared at once.
SOURCES_AT_ONCE, TERMS_AT_ONCE = 256, 4096
#: Characters read, different terms counted and occurrences found before a task passes them on.
CHARS_AT_ONCE, TERMS_AT_HAND, HITS_AT_ONCE = 1 << 20, 500_000, 1 << 22


def _terms_of_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, term, n``: documents that hold the term, in parts that remain to be added up."""
    found: dict[str, Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, terms in found.items():
            words = pa.array(terms.keys(), pa.binary()).cast(pa.string())
            columns = [pa.array([lang] * len(terms), pa.string()), words, pa.array(terms.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "n"])

    for texts, keys in _pieces(batches):
        for text, (lang, _) in zip(texts, keys):
            found.setdefault(lang, Counter()).update(set(TERM.findall(text.encode().lower())))
        if sum(map(len, found.values())) >= TERMS_AT_HAND:
            yield from counted()
            found = {}
    yield from counted()


def _vocabulary(documents: DataFrame, min_documents: int) -> DataFrame:
    """``lang, term, place`` of all terms in at least ``min_documents`` documents of a language, sorted from place 0."""
    spread = documents.select("text", "lang", "source").mapInArrow(_terms_of_documents, "lang string, term string, n long")
    kept = spread.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("lang", "term")
    rows = materialize(kept.orderBy("lang", "term").withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    offsets = starts.select("part", (before - F.col("first")).alias("offset"))
    numbered = rows.withColumn("part", part).join(F.broadcast(offsets), "part")
    return materialize(numbered.select("lang", "term", (F.col("row") + F.col("offset")).alias("place")))


def _build(terms: pd.DataFrame) -> pd.DataFrame:
    terms = terms.sort_values("place")
    built = Transducer.build(zip(terms["lang"], terms["term"]))
    return pd.DataFrame({"first": [terms["place"].iloc[0]], "built": [pickle.dumps(built)]})


def _count(documents: DataFrame, built: bytes, first: int) -> DataFrame:
    """``lang, source, place, n``: occurrences of the transducer's terms, in parts that remain to be added up."""
    shared = documents.sparkSession.sparkContext.broadcast(built)
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("place", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pickle.loads(shared.value).open()
        groups: dict[tuple[str, str], int] = {}
        hits: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate([np.zeros(0, np.int64), *hits]), return_counts=True)
            names, at = list(groups), keys // terms.n_terms
            columns = [pa.array([g[i] for g in names], pa.string()).take(pa.array(at)) for i in (0, 1)]
            return pa.RecordBatch.from_arrays([*columns, pa.array(keys % terms.n_terms + first), pa.array(n)], schema=schema)

        for texts, keys in _pieces(batches):
            data, starts, text = words_of(texts)
            entry = np.array([terms.entries.get(k[0], (-1, 0)) for k in keys])
            group = np.array([groups.setdefault(k, len(groups)) for k in keys])
            known = entry[text, 0] >= 0
            starts, text = starts[known], text[known]
            place = terms.positions(data, starts, entry[text, 0], entry[text, 1])
            hits.append(group[text[place >= 0]] * terms.n_terms + place[place >= 0])
            if sum(map(len, hits)) >= HITS_AT_ONCE:
                yield summed()
                groups, hits = {}, []
        yield summed()

    return documents.select("text", "lang", "source").mapInArrow(count, "lang string, source string, place long, n long")


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], list[tuple[str, str]]]]:
    """Texts with their language and source, a bounded number of characters or a single text at a time."""
    for batch in batches:
        texts, keys, size = [], [], 0
        for text, lang, source in zip(*batch.columns):
            texts.append(text.as_py())
            keys.append((lang.as_py(), source.as_py()))
            size += len(texts[-1])
            if size >= CHARS_AT_ONCE:
                yield texts, keys
                texts, keys, size = [], [], 0
        if texts:
            yield texts, keys


def _share(n: Column, total: str, terms: str) -> Column:
    """Smoothed share of a term with ``n`` occurrences, in units, exact for any count."""
    above = (n + PRIOR).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    below = F.greatest(F.col(total) + PRIOR * F.col(terms), F.lit(1)).cast("decimal(20,0)")  # 0 without any term
    return (1 + F.call_function("div", above, below)).cast("long")


def _compare(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Distances of the sources in one group, as far as its terms add to them.

    Sources also differ by their shares of terms that neither has; the first group
    counts that difference for all terms, and each group takes it back for its own.
    """
    _, bucket, left, right = key
    marks = cells[cells["place"].isna()].drop_duplicates("source")
    names, rare, block = marks["source"].to_numpy(), marks["p"].to_numpy(np.int64), marks["block"].to_numpy()
    cells = cells[cells["place"].notna()]
    column, places = pd.factorize(cells["place"])
    shares = np.repeat(rare[:, None], len(places), axis=1)
    shares[pd.Index(names).get_indexer(cells["source"]), column] = cells["p"]
    found = []
    for i in range(len(names)):
        others = np.arange(i + 1, len(names))
        others = others[(block[others] != block[i]) | (left == right)]
        apart = np.abs(shares[others] - shares[i]).sum(axis=1)
        apart += ((int(marks["terms"].iloc[0]) if bucket == 0 else 0) - len(places)) * np.abs(rare[others] - rare[i])
        found.append(pd.DataFrame({"lang": key[0], "a": names[i], "b": names[others], "value": apart}))
    return pd.concat(found)


def _distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: distance of every two sources of a language, in both directions."""
    buckets = F.greatest(F.ceil(F.col("terms") / TERMS_AT_ONCE), F.lit(1))
    blocks = F.ceil(F.col("sources") / SOURCES_AT_ONCE)
    marks = groups.withColumn("bucket", F.explode(F.sequence(F.lit(0), buckets - 1))).withColumn("place", F.lit(None).cast("long"))
    marks = marks.withColumn("p", _share(F.lit(0), "total", "terms"))
    columns = ["lang", "source", "sources", "terms", "bucket", "place", "p"]
    rows = marks.select(columns).union(cells.withColumn("bucket", F.pmod("place", buckets)).select(columns))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("source"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pair = [F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")]
    parts = rows.groupBy("lang", "bucket", *pair).applyInPandas(_compare, "lang string, a string, b string, value long")
    both = F.inline(F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")]))
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", both, "value")


def source_divergence(documents: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """Distances between sources, and the terms that set each source apart.

    ``documents`` has ``text, lang, source``; null counts as empty in all three, and
    other columns are ignored.  Repeated rows count as often as they occur.  Returns
    ``lang, source, part, item, value, rank``.  For part ``pair``, ``item`` is another
    source of the language and ``value`` the sum of their differences in share over
    the vocabulary.  For part ``term``, ``item`` is one of the ``top`` terms whose
    share in the source exceeds that in the language the most, and ``value`` by how
    much.  Ranks start at 1 with the highest value, ties in the order of the items.
    """
    documents = documents.select(*[text_of(c).alias(c) for c in ("text", "lang", "source")])
    vocabulary = _vocabulary(documents, min_documents)
    block = (F.col("place") / TERMS_PER_PASS).cast("long").alias("block")
    built = materialize(vocabulary.groupBy(block).applyInPandas(_build, "first long, built binary"))
    parts = documents.sparkSession.createDataFrame([], "lang string, source string, place long, n long")
    for row in built.select("first").orderBy("first").collect():
        one = built.where(F.col("first") == row["first"]).first()
        parts = parts.union(_count(documents, bytes(one["built"]), one["first"]))
    counts = materialize(parts.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")))

    by_lang = Window.partitionBy("lang")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.fillna(0, ["total", "terms"]).withColumn("sources", F.count("*").over(by_lang))
    groups = small_side(groups.withColumn("lang_total", F.sum("total").over(by_lang)))
    cells = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), "total", "terms"))

    in_lang = F.sum("n").over(Window.partitionBy("place"))
    above = cells.withColumn("value", F.col("p") - _share(in_lang, "lang_total", "terms")).where("value > 0")
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    leading = above.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
    named = leading.join(vocabulary.select("place", "term"), "place")
    nearest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _distances(cells, groups).withColumn("rank", F.row_number().over(nearest))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").union(
        named.select("lang", "source", F.lit("term"), "term", "value", "rank")
    )
