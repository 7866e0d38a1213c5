"""Mixing sources to target weights.

Words are summed per source, and each source's weight gives it a share of the
budget.  A source's repetition rate is its target over its size.  Each document
is emitted ``floor(rate)`` times, plus once more with a probability equal to the
rate's fraction.  That last draw hashes the document's id with a seed, so a
rerun or a retried task draws the same.  Each source takes, of several seeds, the
one whose draws come nearest to its target, which matters for small sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwarehouse.llm.text import materialize, small_side, text_of, word_count

SOURCE_WEIGHTS = (5, 2, 1)
#: Seeds that each source chooses from.
SEEDS = 32


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, budget: float = 1.5, max_repeat: float = 2.0
) -> DataFrame:
    """Target words per source: ``source, source_size, target``.

    ``sizes`` has a row per document with ``source`` and ``size``.  Sources in
    code-point order, null last, take ``weights`` in turn and share ``budget``
    times all words.  No target exceeds ``max_repeat`` times its source's size;
    what a full source leaves goes to the others by weight.

    The shares rise like water in vessels: going through sources from the first
    to fill up to the last, the level that the remaining budget would reach is
    highest exactly where no later source fills up, so the highest is the level.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    weighted = per_source.withColumn("_weight", F.get(choices, rank % len(weights))).withColumn(
        "_full", F.col("source_size") * F.lit(float(max_repeat))
    )
    filling = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(float(budget)) - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("_level", left / open_weight)
    level = F.max("_level").over(every)
    return levels.select("source", "source_size", F.least("_full", level * F.col("_weight")).alias("target"))


def _copies(rate: Column, seed: Column, doc_id: Column) -> Column:
    """The whole part of ``rate``, plus one if the number in [0, 1) that seed and id give is below its fraction."""
    drawn = F.pmod(F.xxhash64(seed, doc_id), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")


def nearest_seeds(sizes: DataFrame, targets: DataFrame, seed: int, seeds: int = SEEDS) -> DataFrame:
    """``targets`` with each source's ``rate`` and the ``seed`` whose draws come nearest to its target.

    ``sizes`` has ``source, id, size`` per document.  The seeds are ``seed`` and
    those after it; of equally near ones the smallest is taken.
    """
    rated = targets.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    by_source = rated.select(F.col("source").alias("_source"), "rate", "target")
    tried = range(seed, seed + seeds)
    sums = [F.sum(_copies(F.col("rate"), F.lit(s), F.col("id")) * F.col("size")).alias(f"_{s}") for s in tried]
    taken = sizes.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source", "target").agg(*sums)
    misses = [F.struct(F.abs(F.col(f"_{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in tried]
    chosen = taken.select("_source", F.array_min(F.array(*misses))["seed"].alias("seed"))
    return rated.join(chosen, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def plan_mixture(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    budget: float = 1.5,
    max_repeat: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``document`` (a struct of all input columns), ``size`` (words),
    ``source_size``, ``target`` and ``copies``.  Null and empty texts have size
    0, a null source is a source of its own, and rows that share an id are drawn
    alike.  An empty table gives an empty plan.
    """
    sized = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
        F.col(source).alias("source"),
        F.col(doc_id).alias("_id"),
        word_count(text_of(text)).alias("size"),
    )
    sizes = materialize(sized.select("source", F.col("_id").alias("id"), "size"))
    targets = small_side(source_targets(sizes, weights, budget, max_repeat))
    planned = small_side(nearest_seeds(sizes, targets, seed).withColumnRenamed("source", "_source"))
    copies = _copies(F.col("rate"), F.col("seed"), F.col("_id"))
    return sized.join(planned, F.col("source").eqNullSafe(F.col("_source"))).select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mixed documents: the input's columns, each row repeated as planned.

    Takes the options of :func:`plan_mixture`.
    """
    planned = plan_mixture(documents, **options).where("copies > 0")
    repeated = planned.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select("document.*")
