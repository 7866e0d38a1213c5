"""Token ids in compressed byte planes.

A file row is a chunk: whole documents in order, with an index of their ids and
lengths.  The chunk's token ids, as 32-bit little-endian integers, are cut into
blocks of a fixed size.  Each block is transposed, so that the lowest bytes of
all ids lie together, then the next, and every such plane is compressed with
zstandard.  Upper bytes hardly vary and almost vanish.  The chunks are stored as
Parquet, so any store that Spark reaches can hold them, and a chunk is read
without its neighbours.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adwarehouse.llm.text import small_side

ID_BYTES = 4
IDS_PER_BLOCK = 1 << 16
#: A chunk ends with the document that brings it to this many ids.
IDS_PER_CHUNK = 1 << 20
#: Words whose ids a worker remembers; beyond that it keeps those it used last.
REMEMBERED_WORDS = 800_000
#: New words that are tokenized as one text.
WORDS_PER_CALL = 1_000
#: Characters that are tokenized at once.
CHARS_PER_CALL = 1 << 20


class Encoder:
    """Turns texts into token ids, as bytes.

    With ``by_word`` a word is tokenized once and then remembered.  That is right for
    tokenizers that drop white space, and gives the ids of the whole text.  New words
    are tokenized many at a time, with a special token of the tokenizer between them.
    If the tokenizer lower-cases texts, words that differ in case are remembered as one.
    """

    def __init__(self, definition: str, by_word: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = by_word
        self.known: dict[bytes, bytes] = {}
        settings = json.loads(definition)
        added = settings.get("added_tokens") or []
        self.added = [t["content"].encode() for t in added]
        plain = [t for t in added if t["special"] and not (t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"])]
        self.between = plain[0] if plain else None
        steps = settings.get("normalizer") or {}
        self.lower_cases = any(n["type"] == "Lowercase" for n in steps.get("normalizers", [steps]) if n)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack_ids(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def _learn(self, words: list[bytes]) -> None:
        if self.between is None:
            self.known.update(zip(words, self._ids([w.decode() for w in words])))
            return
        mark, mark_id = self.between["content"].encode(), self.between["id"]
        alone = [w for w in words if mark in w]
        self.known.update(zip(alone, self._ids([w.decode() for w in alone])))
        words = [w for w in words if mark not in w] if alone else words
        groups = [words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        for group, ids in zip(groups, self._ids([mark.join(g).decode() for g in groups])):
            ends = np.flatnonzero(np.frombuffer(ids, dtype="<u4") == mark_id) * ID_BYTES
            starts = [0, *(ends + ID_BYTES).tolist()]
            self.known.update((w, ids[i:j]) for w, i, j in zip(group, starts, [*ends.tolist(), len(ids)]))

    def _words(self, text: str) -> list[bytes]:
        written = text.encode()
        if self.lower_cases:
            lowered = written.lower()
            # The case of an added token decides whether it is one.
            if not any(t.lower() in lowered for t in self.added):
                return lowered.split()
        return written.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._ids(texts)
        words = [self._words(t) for t in texts]
        used = set().union(*words)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {w: self.known[w] for w in used.intersection(self.known)}
        self._learn(list(used.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def encoder(definition: str, by_word: bool) -> Encoder:
    """An encoder that the tasks of one worker process share, with the words it remembers."""
    return Encoder(definition, by_word)


def pack(ids: bytes, per_block: int = IDS_PER_BLOCK) -> list[bytes]:
    """The compressed planes of all blocks, block by block, lowest bytes first."""
    compress = zstandard.ZstdCompressor(level=3).compress
    rows = np.frombuffer(ids, dtype=np.uint8).reshape(-1, ID_BYTES)
    return [
        compress(np.ascontiguousarray(rows[i : i + per_block, plane]).tobytes())
        for i in range(0, len(rows), per_block)
        for plane in range(ID_BYTES)
    ]


def unpack(planes: Iterable[bytes]) -> bytes:
    """The ids that :func:`pack` compressed."""
    expand = zstandard.ZstdDecompressor().decompress
    flat = [np.frombuffer(expand(p), dtype=np.uint8) for p in planes]
    blocks = [np.stack(flat[i : i + ID_BYTES], axis=1) for i in range(0, len(flat), ID_BYTES)]
    return b"".join(b.tobytes() for b in blocks)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of some documents at a time, however long the texts are."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHARS_PER_CALL:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    by_word: bool = True,
    share_words: bool = True,
) -> None:
    """Tokenize all texts and write them to a new ``folder`` in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a definition for the tokenizers library, and
    ``end_id`` ends each document.  A null or empty text is the end id alone.  A
    null id comes first, and repeated rows are written as often as they occur.
    ``by_word`` is for tokenizers that drop white space, see :class:`Encoder`.
    With ``share_words`` a worker process keeps its remembered words for its next
    tasks.  That is faster, but holds some 150 MB a process after the job; without
    it, other Python stages in the same executors get that memory back.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = np.asarray([end_id], dtype="<u4").tobytes()
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = (encoder if share_words else Encoder)(definition, by_word).encode
        part, start = TaskContext.get().partitionId(), 0
        docs, ids, n_ids = [], [], 0

        def chunk() -> pa.RecordBatch:
            lengths = [len(x) // ID_BYTES for x in ids]
            columns = {"part": [part], "start": [start], "n_ids": [n_ids], "doc_ids": [docs], "lengths": [lengths]}
            return pa.RecordBatch.from_pydict(columns | {"planes": [pack(b"".join(ids))]}, schema=arrow)

        for some, texts in _pieces(batches):
            for doc, encoded in zip(some, encode_texts(texts)):
                docs.append(doc)
                ids.append(encoded + end)
                n_ids += len(ids[-1]) // ID_BYTES
                if n_ids >= IDS_PER_CHUNK:
                    yield chunk()
                    start += n_ids
                    docs, ids, n_ids = [], [], 0
        if docs:
            yield chunk()

    from pyspark.sql.pandas.types import to_arrow_type

    arrow = pa.schema([
        ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(to_arrow_type(rows.schema["doc_id"].dataType))),
        ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
    ])
    schema = f"part int, start long, n_ids long, doc_ids array<{kind}>, lengths array<long>, planes array<binary>"
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, schema).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` are 32-bit
    little-endian integers.
    """
    chunks = spark.read.parquet(folder)
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    offsets = small_side(parts.select("part", F.coalesce(before, F.lit(0)).alias("offset")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, docs, lengths, planes = (column[i] for column in batch.columns)
                ids, sizes = unpack(p.as_py() for p in planes), np.asarray(lengths.values)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                cut = [ids[a * ID_BYTES : b * ID_BYTES] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(cut), pa.int32()), docs.values, pa.array(start.as_py() + ends[:-1]),
                     pa.array(sizes), pa.array(cut, pa.binary())],
                    names=["part", "doc_id", "first", "n_tokens", "ids"],
                )

    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"part int, doc_id {kind}, first long, n_tokens long, ids binary"
    documents = chunks.select("part", "start", "doc_ids", "lengths", "planes").mapInArrow(decode, schema)
    return documents.join(offsets, "part").select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )
