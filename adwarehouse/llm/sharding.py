"""Resharding documents to equal sizes while moving the fewest bytes.

Documents lie in blocks, and each block belongs to a shard.  Moving a byte costs
one, leaving it costs nothing.  A minimum-cost flow over the shards says how much
each one gives or takes, and whole blocks that come closest to it travel.  The
plan needs the blocks' sizes alone: at most ``shards * blocks_per_shard``
numbers, whatever the number of documents.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adwarehouse.session import new_folder

BLOCKS_PER_SHARD = 256


@dataclass(frozen=True)
class Transfer:
    """One block that changes its shard."""

    block: int
    old: int
    new: int
    size: int


def cheapest_flow(arcs: list[tuple[int, int, int, int]], source: int, sink: int) -> list[int]:
    """Flow on each arc ``(from, to, capacity, cost)`` of the largest flow with the least cost.

    Sends as much as fits along the cheapest path that is left, until none is.
    """
    ends = [end for a, b, _, _ in arcs for end in (b, a)]  # each arc is followed by its way back
    left = [room for _, _, capacity, _ in arcs for room in (capacity, 0)]
    costs = [c for _, _, _, cost in arcs for c in (cost, -cost)]
    leaving: dict[int, list[int]] = {}
    for i, (a, b, _, _) in enumerate(arcs):
        leaving.setdefault(a, []).append(2 * i)
        leaving.setdefault(b, []).append(2 * i + 1)
    while True:
        cost, came, waiting = {source: 0}, {}, deque([source])
        while waiting:
            node = waiting.popleft()
            for i in leaving.get(node, ()):
                if left[i] and cost[node] + costs[i] < cost.get(ends[i], float("inf")):
                    cost[ends[i]], came[ends[i]] = cost[node] + costs[i], i
                    waiting.append(ends[i])
        if sink not in came:
            return left[1::2]
        path, node = [], sink
        while node != source:
            path.append(came[node])
            node = ends[came[node] ^ 1]
        sent = min(left[i] for i in path)
        for i in path:
            left[i] -= sent
            left[i ^ 1] += sent


def plan_transfers(blocks: dict[int, tuple[int, int]], capacities: list[float]) -> list[Transfer]:
    """The block moves that bring every shard near its capacity while moving the fewest bytes.

    ``blocks`` maps a block to its shard and size.  In the flow, a shard's bytes
    stay for nothing or travel at a cost of one.  For each amount that the flow
    sends from one shard to another, blocks that fit into it go, the largest
    first.  What whole blocks leave uneven is levelled with further
    blocks of the giving shards, so that no other shard has to be rewritten.
    """
    n = len(capacities)
    source, hub, sink = n, n + 1, n + 2
    held = [0] * n
    for shard, size in blocks.values():
        held[shard] += size
    total = sum(held)
    arcs = [(source, s, held[s], 0) for s in range(n)] + [(s, sink, ceil(c), 0) for s, c in enumerate(capacities)]
    arcs += [(s, hub, total, 1) for s in range(n)] + [(hub, s, total, 0) for s in range(n)]
    flow = cheapest_flow(arcs, source, sink)
    gives, takes = flow[2 * n : 3 * n], flow[3 * n :]
    travels: dict[int, dict[int, int]] = {s: {} for s in range(n)}
    for block, (shard, size) in blocks.items():
        if size and gives[shard]:
            travels[shard][block] = size
    surplus = [h - c for h, c in zip(held, capacities)]

    def move(block: int, old: int, new: int) -> None:
        size = travels[new][block] = travels[old].pop(block)
        surplus[old] -= size
        surplus[new] += size

    givers, takers = (sorted(range(n), key=amounts.__getitem__) for amounts in (gives, takes))
    while givers and takers:
        old, new = givers[-1], takers[-1]
        amount = min(gives[old], takes[new])
        gives[old] -= amount
        takes[new] -= amount
        for block, size in sorted(travels[old].items(), key=lambda b: -b[1]):
            if size <= amount:
                move(block, old, new)
                amount -= size
        if not gives[old]:
            givers.pop()
        if not takes[new]:
            takers.pop()
    levelled = False
    while not levelled:
        levelled = True
        under = min(range(n), key=surplus.__getitem__)
        for over in sorted(range(n), key=surplus.__getitem__, reverse=True):  # the fullest may hold one large block alone
            gap, wanted = surplus[over] - surplus[under], min(surplus[over], -surplus[under])
            wanted = wanted if wanted > 0 else gap / 2
            fitting = [(abs(size - wanted), block) for block, size in travels[over].items() if size + 0.5 < gap]
            if fitting:
                move(min(fitting)[1], over, under)
                levelled = False
                break
    return [
        Transfer(block, blocks[block][0], shard, size)
        for shard, inside in travels.items()
        for block, size in inside.items()
        if blocks[block][0] != shard
    ]


def stored_size(text: str) -> Column:
    """UTF-8 bytes of the text plus one for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def place_documents(
    documents: DataFrame,
    shards: int = 16,
    doc_id: str = "doc_id",
    text: str = "text",
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    level: bool = True,
) -> DataFrame:
    """New documents with nearly equal bytes per shard: ``document, shard, slot``.

    A document's id decides its block and so the shard that it arrives in; the
    planned transfers then level the shards, unless ``level`` is false.  ``document`` is a struct of all
    input columns and ``slot`` numbers a shard's documents from 0 without gaps.
    Null and empty texts take one byte.  Rows that share an id stay in one block
    and get slots of their own.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    n_blocks = shards * blocks_per_shard
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
        F.pmod(F.xxhash64(F.col(doc_id)), F.lit(n_blocks)).cast("int").alias("block"),
        F.col(doc_id).alias("_id"),
        F.xxhash64(F.col(text)).alias("_tie"),
        stored_size(text).alias("_size"),
    )
    found = {
        r["block"]: (r["bytes"], r["rows"])
        for r in rows.groupBy("block").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows")).collect()
    }
    capacity = sum(size for size, _ in found.values()) / shards
    shard_of = {b: b // blocks_per_shard for b in found}
    if level:
        moves = plan_transfers({b: (shard_of[b], size) for b, (size, _) in found.items()}, [capacity] * shards)
        shard_of |= {m.block: m.new for m in moves}
    first, layout = [0] * shards, []
    for block in sorted(found):
        layout.append((block, shard_of[block], first[shard_of[block]]))
        first[shard_of[block]] += found[block][1]
    places = spark.createDataFrame(layout, "block int, shard int, first long")
    within = F.row_number().over(Window.partitionBy("block").orderBy("_id", "_tie"))
    return (
        rows.withColumn("_nth", within)
        .join(F.broadcast(places), "block")
        .select("document", "shard", (F.col("first") + F.col("_nth") - 1).alias("slot"))
    )


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write placed documents as one Parquet folder per shard."""
    placed.select("document", "slot", "shard").write.partitionBy("shard").parquet(folder)


def reshard(
    spark: SparkSession,
    folder: str,
    shards: int,
    text: str = "text",
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    schema: StructType | None = None,
) -> DataFrame:
    """Level the documents stored in ``folder`` over ``shards`` shards, as ``document, slot, shard``.

    The stored shards may be uneven, and fewer or more than ``shards``.  Slots
    that are equal modulo ``blocks_per_shard`` make up a block of a shard.  Only
    shards that give blocks away are rewritten; see :func:`move_blocks`.  With the
    ``schema`` of the stored rows, a folder without any document gives no rows.
    """
    table = _stored(spark, folder, schema)
    part = F.pmod("slot", F.lit(blocks_per_shard)).cast("int")
    sizes = table.groupBy("shard", part.alias("part")).agg(F.sum(stored_size(f"document.{text}")).alias("size")).collect()
    blocks = {r["shard"] * blocks_per_shard + r["part"]: (r["shard"], r["size"]) for r in sizes}
    n_old = max((r["shard"] + 1 for r in sizes), default=0)
    capacity = sum(size for _, size in blocks.values()) / shards
    moves = plan_transfers(blocks, [capacity] * shards + [0] * (n_old - shards))
    return move_blocks(spark, folder, {(m.old, m.block % blocks_per_shard): m.new for m in moves}, blocks_per_shard, schema)


def _stored(spark: SparkSession, folder: str, schema: StructType | None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder).select("document", "slot", "shard")


def move_blocks(
    spark: SparkSession,
    folder: str,
    new_shard: dict,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    schema: StructType | None = None,
) -> DataFrame:
    """Apply a mapping of blocks ``(shard, part)``, or of whole shards, to the files in ``folder``.

    Shards that lose nothing keep their files, and what arrives there gets the
    slots after theirs.  The others are written to a new shared folder, with
    slots from 0.  Returns ``document, slot, shard`` over both.  The stored slots
    must run from 0 without gaps, as :func:`write_shards` leaves them.
    """
    table = _stored(spark, folder, schema)
    target = {}
    for old, new in new_shard.items():
        for block in [old] if isinstance(old, tuple) else [(old, part) for part in range(blocks_per_shard)]:
            if block[0] != new:
                target[block] = new
    changed = sorted({shard for shard, _ in target})
    if not changed:
        return table
    counts = {r["shard"]: r["count"] for r in table.groupBy("shard").count().collect()}
    first = {shard: 0 if shard in changed else count for shard, count in counts.items()}
    layout = []
    for shard in changed:
        for part in range(min(blocks_per_shard, counts.get(shard, 0))):
            new = target.get((shard, part), shard)
            layout.append((shard, part, new, first.setdefault(new, 0)))
            first[new] += (counts[shard] - part - 1) // blocks_per_shard + 1
    places = spark.createDataFrame(layout, "shard int, _part int, _new int, _first long")
    affected = table.where(F.col("shard").isin(changed)).withColumn("_part", F.pmod("slot", F.lit(blocks_per_shard)).cast("int"))
    slot = F.col("_first") + F.floor(F.col("slot") / blocks_per_shard)
    rewritten = new_folder(spark, "moved-shards")
    write_shards(affected.join(F.broadcast(places), ["shard", "_part"]).select("document", slot.alias("slot"), F.col("_new").alias("shard")), rewritten)
    return table.where(~F.col("shard").isin(changed)).unionByName(spark.read.parquet(rewritten))
