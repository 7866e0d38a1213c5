"""Repair of conversations that lost, repeated or mislabelled turns.

A repaired conversation is empty, or a system turn, if any, and then user and
assistant in turn, ending with the assistant.  Rows are kept, given the other role
or deleted, and empty turns are inserted.  The cheapest edits are the shortest path
through four grammar states, found with costs that run backwards over the rows.

A conversation can be far longer than what one task should hold, so sorted rows are
cut into chunks.  A chunk does not know the costs behind its end.  It starts from
speculative ones, a vector for each state.  Vectors that have come to differ only by
constants are one from then on, which happens within a few rows as a rule.  Small
summaries of the chunks are then stitched together, and a second pass over the chunks
starts from the real costs.  Most conversations lie within one chunk and skip all that.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adwarehouse.llm.text import small_side
from adwarehouse.session import new_folder

ROWS_PER_CHUNK, CHARS_PER_CHUNK = 10_000, 1 << 22
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

#: States: 0 at the start, 1 after a system turn, 2 after a user, 3 after an assistant. A turn that fits leads from each to:
FITTING = (2, 2, 3, 2)
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: Costs and edits behind the last row.
AT_END, LAST_EDITS = (0.0, 4.0, 2.0, 0.0), ("", "II", "I", "")
BLANK, DUPLICATE, OTHER = "_", "-", "?"
LEGAL = {"su", "ua", "au"}
_LAST_CHAR = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

CHUNK = (
    "conv_id {id}, chunk long, whole boolean, codes string, keys array<string>, first_role string, last_role string, "
    "illegal long, first_turn long, last_turn long, gaps long, roles array<string>, texts array<string>"
)
PIECE = "conv_id {id}, chunk long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"


@lru_cache(maxsize=100_000)
def _before(code: str, after: tuple) -> tuple[tuple, float]:
    """Costs from each state before a row, given those after it: a vector whose least is 0, and the constant taken off."""
    costs = [DELETE + c for c in after]
    if code not in (BLANK, DUPLICATE):
        extra = TRUNCATED if code.isupper() or code == OTHER * 2 else 0
        kept = KEPT.get(code[0].lower(), (None,) * 4)
        for state in range(4):
            costs[state] = min(costs[state], REROLE + extra + after[FITTING[state]])
            if kept[state] is not None:
                costs[state] = min(costs[state], extra + after[kept[state]])
    costs[2], costs[3] = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    costs[:2] = [min(c, INSERT + costs[2]) for c in costs[:2]]
    least = min(costs)
    least = 0.0 if least == inf else least
    return tuple(c - least for c in costs), least


@lru_cache(maxsize=100_000)
def _edits(code: str, after: tuple, state: int) -> tuple[str, int]:
    """The first in the alphabet of the cheapest edits that take in a row, and the state after it."""
    done = ""
    while True:
        vector, least = _before(code, after)
        cost = vector[state] + least
        if DELETE + after[state] == cost:
            return done + "D", state
        if INSERT + vector[FITTING[state]] + least == cost:
            done, state = done + "I", FITTING[state]
            continue
        extra = TRUNCATED if code.isupper() or code == OTHER * 2 else 0
        kept = KEPT.get(code[0].lower(), (None,) * 4)[state]
        if kept is not None and extra + after[kept] == cost:
            return done + "K", kept
        return done + "R", FITTING[state]


def _code(role: str, text: str, repeated: bool) -> str:
    """A row's first fault and role: blank, duplicate, or the role's initial, in upper case if the text is cut off."""
    last = _LAST_CHAR.search(text)
    if not last:
        return BLANK
    if repeated:
        return DUPLICATE
    initial = role[:1] if role[:1] in KEPT else OTHER
    return initial if last[0] in ".!?" else initial.upper() if initial in KEPT else OTHER * 2


def _walk(codes: list[str], after: tuple, state: int) -> tuple[list[str], int]:
    """Edits of each row from ``state`` on, and the state behind the last."""
    behind = []
    for code in reversed(codes):
        behind.append(after)
        after = _before(code, after)[0]
    edits = []
    for code, costs in zip(codes, reversed(behind)):
        edit, state = _edits(code, costs, state)
        edits.append(edit)
    return edits, state


def _speculate(codes: list[str]) -> list[float]:
    """For each state at the end, the costs from all states at the start: 16 numbers."""
    vectors = [tuple(0.0 if s == end else inf for s in range(4)) for end in range(4)]
    constants = [0.0] * 4
    for code in reversed(codes):
        before = {v: _before(code, v) for v in set(vectors)}
        constants = [c + before[v][1] for c, v in zip(constants, vectors)]
        vectors = [before[v][0] for v in vectors]
    return [c + x for c, v in zip(constants, vectors) for x in v]


def _cut(batches: Iterable[pa.RecordBatch], schema: pa.Schema, longest: int) -> Iterator[pa.RecordBatch]:
    """Sorted rows as chunks. Only those that the partition's edges or the limits cannot have split are ``whole``."""
    part, number, rows, size, split = TaskContext.get().partitionId(), 0, [], 0, True

    def chunk(whole: bool) -> pa.RecordBatch:
        nonlocal number
        number += 1
        roles, texts, seen, codes, keys = [r[2] for r in rows], [r[3] for r in rows], set(), [], []
        for role, text in zip(roles, texts):
            codes.append(_code(role, text, (role, text) in seen))
            seen.add((role, text))
            if not whole:
                keys.append(hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest())
        turns = sorted({r[1] for r in rows if r[1] is not None})
        initials = [r[:1] for r in roles]
        row = {
            "conv_id": rows[0][0], "chunk": (part << 32) + number, "whole": whole, "codes": " ".join(codes), "keys": keys,
            "first_role": initials[0], "last_role": initials[-1], "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
            "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None,
            "gaps": turns[-1] - turns[0] + 1 - len(turns) if turns else 0, "roles": roles, "texts": texts,
        }
        return pa.RecordBatch.from_pylist([row], schema=schema)

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns[:4])):
            if rows and row[0] != rows[0][0]:
                yield chunk(whole=not split)
                rows, size, split = [], 0, False
            elif len(rows) >= longest or size >= CHARS_PER_CHUNK:
                yield chunk(whole=False)
                rows, size, split = [], 0, True
            rows.append(row)
            size += len(row[3])
    if rows:
        yield chunk(whole=False)


def _stitch_back(chunks: pd.DataFrame) -> pd.DataFrame:
    """The real costs behind each chunk of one conversation."""
    chunks, after, found = chunks.sort_values("chunk", ascending=False), AT_END, []
    for speculative in chunks["costs"]:
        found.append(list(after))
        start = [min(after[end] + speculative[4 * end + s] for end in range(4)) for s in range(4)]
        after = tuple(c - min(start) for c in start)
    return pd.DataFrame({"conv_id": chunks["conv_id"], "chunk": chunks["chunk"], "after": found})


def _stitch_on(chunks: pd.DataFrame) -> pd.DataFrame:
    """The state before each chunk of one conversation, and what its edge to the chunk before adds to the counts."""
    chunks, state, role, turn, found = chunks.sort_values("chunk"), 0, None, None, []
    for c in chunks.itertuples():
        known = not pd.isna(c.first_turn)
        gap = max(0, c.first_turn - turn - 1) if known and turn is not None else 0
        found.append((state, role is not None and role + c.first_role not in LEGAL, gap, False))
        state, role, turn = c.ends[state], c.last_role, c.last_turn if known else turn
    found[-1] = (*found[-1][:3], True)
    edges = pd.DataFrame(found, columns=["state", "more_illegal", "more_gaps", "last"], index=chunks.index)
    return pd.concat([chunks[["conv_id", "chunk"]], edges], axis=1)


def _apply(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Trace and apply the edits of each chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            codes, state, repaired = row["codes"].split(" "), row["state"], []
            edits, end = _walk(codes, tuple(row["after"]), state)
            edits = [*edits, LAST_EDITS[end] if row["last"] else ""]
            truncated = [len(c) == 2 or c.isupper() for c in codes]
            for edit, role, text in zip(edits, [*row["roles"], ""], [*row["texts"], ""]):
                for letter in edit:
                    if letter == "K":
                        state = KEPT[role[:1]][state]
                        repaired.append({"role": role, "text": text})
                    elif letter != "D":
                        state = FITTING[state]
                        repaired.append({"role": "assistant" if state == 3 else "user", "text": text if letter == "R" else ""})
            audit = "".join(edits)
            cost = DELETE * audit.count("D") + INSERT * audit.count("I") + REROLE * audit.count("R")
            cost += TRUNCATED * sum(t and e[-1] != "D" for t, e in zip(truncated, edits))
            yield pa.RecordBatch.from_pylist([{
                "conv_id": row["conv_id"], "chunk": row["chunk"], "gaps": row["gaps"] + row["more_gaps"], "blank": codes.count(BLANK),
                "duplicate": codes.count(DUPLICATE), "truncated": sum(truncated), "illegal": row["illegal"] + row["more_illegal"],
                "cost": cost, "audit": audit, "repaired": repaired,
            }], schema=schema)


def _with_earlier(chunks: DataFrame) -> DataFrame:
    """Mark the rows of split conversations that repeat one of an earlier chunk as duplicates too."""
    keys = chunks.select("conv_id", "chunk", F.posexplode("keys").alias("at", "key"))
    places = keys.groupBy("conv_id", "key", "chunk").agg(F.min("at").alias("at")).groupBy("conv_id", "key")
    repeated = places.agg(F.sort_array(F.collect_list(F.struct("chunk", "at"))).alias("places")).where(F.size("places") > 1)
    later = repeated.select("conv_id", F.inline(F.slice("places", 2, F.size("places") - 1)))
    marks = later.groupBy(F.col("chunk").alias("marked")).agg(F.collect_set("at").alias("again"))
    joined = chunks.join(marks, F.col("chunk") == F.col("marked"), "left")

    def mark(code, i):
        return F.when(F.array_contains("again", i) & (code != BLANK), DUPLICATE).otherwise(code)

    codes = F.array_join(F.transform(F.split("codes", " "), mark), " ")
    return joined.withColumn("codes", F.when(F.col("again").isNull(), F.col("codes")).otherwise(codes)).drop("marked", "again", "keys")


def repair_conversations(rows: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """The cheapest repair of every conversation, in pieces.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored.  Rows are
    taken by turn, null first, and those of one turn by role and text.  A null role
    is unknown, a null text blank, and a null ``conv_id`` a conversation of its own.
    Blank rows and those whose role and text came before are always deleted.

    Returns a row for each chunk with its ``repaired`` turns, the ``audit`` of edits
    (D, I, K and R; of equally cheap ones the first in the alphabet), their ``cost``
    and the faults found.  Counts and costs of a conversation's chunks add up, and
    audits and turns follow each other in the order of ``chunk``.
    """
    spark = rows.sparkSession
    kind = rows.schema["conv_id"].dataType.simpleString()
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    ordered = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *text).repartitionByRange(*order).sortWithinPartitions(*order)
    stored = new_folder(spark, "conversations")
    _map(ordered, partial(_cut, longest=rows_per_chunk), CHUNK.format(id=kind)).write.parquet(stored)
    chunks = spark.read.parquet(stored)

    split = _with_earlier(chunks.where("NOT whole").drop("roles", "texts"))
    costs = F.pandas_udf(lambda codes: codes.map(lambda c: _speculate(c.split(" "))), "array<double>")
    speculative = split.select("conv_id", "chunk", costs("codes").alias("costs"))
    after = speculative.groupBy("conv_id").applyInPandas(_stitch_back, f"conv_id {kind}, chunk long, after array<double>")

    def ends(codes: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([[_walk(c.split(" "), tuple(a), s)[1] for s in range(4)] for c, a in zip(codes, after)], dtype=object)

    real = small_side(split.join(after.drop("conv_id"), "chunk").withColumn("ends", F.pandas_udf(ends, "array<int>")("codes", "after")))
    edge = f"conv_id {kind}, chunk long, state int, more_illegal int, more_gaps long, last boolean"
    narrow = real.select("conv_id", "chunk", "ends", "first_role", "last_role", "first_turn", "last_turn")
    edges = narrow.groupBy("conv_id").applyInPandas(_stitch_on, edge)
    columns = ["conv_id", "chunk", "codes", "illegal", "gaps", "roles", "texts", "after", "state", "more_illegal", "more_gaps", "last"]
    stitched = real.join(edges.drop("conv_id"), "chunk").join(chunks.where("NOT whole").select("chunk", "roles", "texts"), "chunk")
    alone = {"after": F.array(*map(F.lit, AT_END)), "state": F.lit(0), "more_illegal": F.lit(0), "more_gaps": F.lit(0), "last": F.lit(True)}
    both = chunks.where("whole").withColumns(alone).select(columns).union(stitched.select(columns))
    return _map(both, _apply, PIECE.format(id=kind))


def _map(rows: DataFrame, step, schema: str) -> DataFrame:
    """``mapInArrow`` with a function that also takes the Arrow schema of its result."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(lambda batches: step(batches, arrow), schema)
