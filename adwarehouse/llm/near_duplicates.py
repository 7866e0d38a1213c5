"""Groups of near-duplicate documents, by joining parity sketches.

A document is its set of five-word shingles.  Two documents whose sets have a
Jaccard similarity of at least 0.8 differ in at most a ninth of their summed
sizes.  A parity sketch turns that into equality joins:

1. Each set is dealt into a fixed number of blocks for its size band, and a
   block's shingle hashes are XOR-ed into one word.  A shingle that only one of
   two documents has changes one block, so the number of differing blocks never
   exceeds the number of differing shingles.
2. Hence similar documents agree in at least ``spare`` blocks.  Each document
   sets aside its ``spare - 1`` most widespread sketch words; by the pigeonhole
   principle two similar documents still share one of the others.  Common
   passages lose their pull this way, and most documents have no word left.
3. Documents that share a remaining word meet in a group, and exact set sizes
   decide which of them are linked.  Large groups are split into pairs of parts.
4. Links are followed to connected components.

No step drops a pair of similar documents.  Exact copies travel as one set.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from adwarehouse.llm.text import materialize, small_side

WORDS_PER_SHINGLE = 5
#: Least Jaccard similarity of linked documents, in percent.
SIMILARITY = 80
#: Upper bound of a size band over its lower bound.
BAND = 1.5
#: Blocks beyond the most that similar documents can differ in, as a share of those.
SPARE_BLOCKS = 0.15
#: Rows of a group that one task compares at once; larger groups are split into parts of half as many.
ROWS_AT_ONCE = 2048
#: Sets that a task remembers, so as not to sketch their copies again.
REMEMBERED_SETS = 1_000_000
COLUMNS_AT_ONCE = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of ``x``."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, with A to Z lower-cased.

    A text of fewer words than a shingle has is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(WORDS_PER_SHINGLE, len(words))
    rolled = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        rolled = rolled * _ODD + hashes[i : i + len(rolled)]
    return np.unique(_mixed(rolled))


def set_key(hashes: np.ndarray) -> int:
    """A signed 64-bit key that equal sets share."""
    return int(_mixed(np.array([np.bitwise_xor.reduce(_mixed(hashes + _ODD)) + np.uint64(len(hashes))]))[0].astype(np.int64))


def _most_differing(size: float, partner: float) -> int:
    """Most shingles that only one of two similar sets of these sizes can have."""
    return floor((size + partner) * (100 - SIMILARITY) / (100 + SIMILARITY) + 1e-9)


def sketch(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The set's sketch words and ``spare`` for each band in which it can have partners.

    That is the band of its size and, for a set that a set of the next band can
    resemble, the next one too.  Two similar sets meet in the larger one's band.
    """
    size, ratio = len(hashes), 100 / SIMILARITY
    own = floor(log(size) / log(BAND) + 1e-9)
    for band in (own, own + 1):
        start, end = BAND**band, BAND ** (band + 1)
        if size * ratio < start:
            continue
        most = _most_differing(end, end)
        n_blocks = most + 1 + max(2, int(most * SPARE_BLOCKS))
        blocks = (hashes >> np.uint64(20)) % np.uint64(n_blocks)
        order = np.argsort(blocks, kind="stable")
        filled = blocks[order]
        first = np.flatnonzero(np.r_[True, filled[1:] != filled[:-1]])
        words = np.zeros(n_blocks, np.uint64)
        words[filled[first].astype(np.int64)] = np.bitwise_xor.reduceat(hashes[order], first)
        places = np.arange(n_blocks, dtype=np.uint64) + np.uint64(band << 32)
        yield _mixed(words + places * _ODD).view(np.int64), n_blocks - _most_differing(size, min(size * ratio, end))


def shingle_sets(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id, n_shingles, set`` per document; the key ``set`` is null for a document without words."""

    def measure(texts: pd.Series) -> pd.DataFrame:
        found = [(len(s), set_key(s) if len(s) else None) for s in map(shingle_hashes, texts)]
        return pd.DataFrame({"n_shingles": [n for n, _ in found], "set": pd.array([key for _, key in found], dtype="Int64")})

    measure.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    found = F.pandas_udf(measure, "n_shingles long, set long")(F.col(text))
    return documents.select(F.col(doc_id).alias("doc_id"), found.alias("_f")).select("doc_id", "_f.*")


def sketch_words(documents: DataFrame, text: str) -> DataFrame:
    """``word, set, band, spare``: a row per sketch word; copies of a set may repeat its rows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            parts, n_rows = [], 0
            for value in batch.column(0):
                hashes = shingle_hashes(value.as_py())
                if not len(hashes) or (key := set_key(hashes)) in known:
                    continue
                if len(known) >= REMEMBERED_SETS:
                    known.clear()
                known.add(key)
                for nth, (words, spare) in enumerate(sketch(hashes)):
                    parts.append((words, key, nth, spare))
                    n_rows += len(words)
                if n_rows >= 1 << 18:
                    yield _table(parts)
                    parts, n_rows = [], 0
            if parts:
                yield _table(parts)

    return documents.select(text).mapInArrow(rows, "word long, set long, band int, spare int")


def _table(parts: list[tuple[np.ndarray, int, int, int]]) -> pa.RecordBatch:
    sizes = [len(words) for words, *_ in parts]
    _, keys, bands, spares = zip(*parts)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([words for words, *_ in parts])), pa.array(np.repeat(np.array(keys, np.int64), sizes)),
         pa.array(np.repeat(np.array(bands, np.int32), sizes)), pa.array(np.repeat(np.array(spares, np.int32), sizes))],
        names=["word", "set", "band", "spare"],
    )


def candidate_groups(words: DataFrame) -> DataFrame:
    """``leader, set``: similar sets have a leader in common."""
    same_word = Window.partitionBy("word")
    shared = (
        words.withColumn("leader", F.min("set").over(same_word))
        .withColumn("_last", F.max("set").over(same_word))
        .withColumn("n", F.count("*").over(same_word))
        .where("leader <> _last")
        .select("word", "set", "band", "spare", "n")
    )
    widest_first = Window.partitionBy("set", "band").orderBy(F.col("n").desc(), "word")
    # Copies of a set repeat its words: dense_rank counts each word once.
    left = shared.withColumn("_rank", F.dense_rank().over(widest_first)).where("_rank >= spare").select("word", "set")
    led = left.withColumn("leader", F.min("set").over(same_word)).withColumn("_last", F.max("set").over(same_word))
    return led.where("leader <> _last").select("leader", "set").distinct()


def linked_parts(keys: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest key that links among ``sets`` lead to."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    rows = np.repeat(np.arange(n), sizes.astype(np.int64))
    order = np.argsort(flat := np.concatenate(sets), kind="stable")
    rows, flat = rows[order], flat[order]
    starts = np.r_[True, flat[1:] != flat[:-1]]
    column = np.cumsum(starts) - 1
    shared = np.bincount(column)[column] > 1
    rows, (names, column) = rows[shared], np.unique(column[shared], return_inverse=True)
    common = np.zeros((n, n), np.float32)
    for first in range(0, len(names), COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        held = np.zeros((n, COLUMNS_AT_ONCE), np.float32)
        held[rows[low:high], column[low:high] - first] = 1
        common += held @ held.T
    linked = 100 * common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    labels = keys.copy()
    while True:
        lower = np.where(linked, labels[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def links(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b``: links that connect all similar sets; ``texts`` has one ``text`` for each ``set`` in ``groups``."""
    part_rows = ROWS_AT_ONCE // 2
    sized = groups.withColumn("_parts", F.ceil(F.count("*").over(Window.partitionBy("leader")) / part_rows))
    own = F.pmod(F.xxhash64("set"), F.col("_parts"))
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1),
        lambda other: F.struct(F.least(own, other).alias("_i"), F.greatest(own, other).alias("_j")),
    )
    # With one part the group meets as a whole; with more, each pair of parts meets.
    met = sized.select("leader", "set", F.inline(others))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["set"].to_numpy()
        found = linked_parts(keys, [shingle_hashes(t) for t in group["text"]])
        return pd.DataFrame({"a": keys[found != keys], "b": found[found != keys]})

    return met.join(texts, "set").groupBy("leader", "_i", "_j").applyInPandas(compare, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``: the smallest node that it is connected to.

    Every round each node takes the smallest label around it, and then that
    label's own label, so long chains shorten by half.
    """
    edges = materialize(edges)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("_near"))
        nearer = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new")
        )
        jump = nearer.select(F.col("node").alias("_at"), F.col("_new").alias("_further"))
        moved = materialize(
            nearer.join(jump, nearer["_new"] == jump["_at"]).select("node", "_old", F.least("_new", "_further").alias("component"))
        )
        labels = moved.select("node", "component")
        if moved.where("component <> _old").isEmpty():
            return labels


def duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``documents``.

    ``component_id`` is the smallest id among the documents that links lead to,
    the document itself included.  A document without words, null texts
    included, is linked with nothing.  Repeated rows stay and are linked.
    """
    members = materialize(shingle_sets(documents, doc_id, text))
    groups = materialize(candidate_groups(sketch_words(documents, text)))
    copies = members.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"))
    wanted = small_side(groups.select("set").distinct().join(copies, "set"))
    texts = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(wanted, F.col("_id") == F.col("first"))
    connected = components(links(groups, texts.select("set", "text").dropDuplicates(["set"])))
    merged = copies.join(connected, copies["set"] == connected["node"], "left").select(
        "set", "first", F.coalesce("component", "set").alias("_group")
    )
    smallest = merged.withColumn("component_id", F.min("first").over(Window.partitionBy("_group"))).select("set", "component_id")
    return members.join(smallest, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one document of each group of near duplicates, the one with the smallest id.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = duplicate_groups(documents, doc_id, text)
    surplus = small_side(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_surplus")))
    kept = documents.join(surplus, documents[doc_id] == surplus["_surplus"], "left_anti")
    counts = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_repeated")).count()
    repeated = small_side(counts.where("count > 1").select("_repeated"))
    if repeated.isEmpty():
        return kept
    again = F.col(doc_id) == F.col("_repeated")
    return kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates([doc_id]))
