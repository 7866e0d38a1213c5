"""The text operators applied to a folder of tables.

Each function takes ``(spark, folder)``, reads whole tables from ``folder`` and
reports the operator's result as counts and digests that are easy to compare.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.llm.conversation_repair import repair_conversations
from adwarehouse.llm.decontamination import covered, find_benchmark_passages
from adwarehouse.llm.mixing import plan_mixture
from adwarehouse.llm.near_duplicates import duplicate_groups
from adwarehouse.llm.personal_data import KINDS, STRICT, find_personal_data, labelled_candidates, train_span_model
from adwarehouse.llm.quality import judge_documents
from adwarehouse.llm.secrets import BASE_KINDS as SECRET_KINDS
from adwarehouse.llm.secrets import secret_spans, word_ranks
from adwarehouse.llm.sharding import place_documents, reshard, stored_size, write_shards
from adwarehouse.llm.source_divergence import source_divergence
from adwarehouse.llm.tokens import read_tokens, write_tokens
from adwarehouse.llm.toxicity import toxicity, train_on_labels
from adwarehouse.llm.urls import judge_urls
from adwarehouse.session import new_folder

#: Host, path and verdict of the URL rules.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(values: Column, wanted) -> Column:
    """How often an array holds a value."""
    return F.size(F.filter(values, lambda v: v == wanted)).cast("long")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules counted in each document, and whether it is kept."""
    judged = judge_documents(_documents(spark, folder))
    counts = [f"found.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_lines")]
    return judged.select("document.doc_id", *counts, "base_failed", "kept")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the well-formed kinds, their digest, and all spans."""
    found = find_personal_data(_documents(spark, folder), train_span_model(labelled_candidates(spark)))
    counts = [_count(F.col("spans.kind"), i).alias(f"n_{k}") for i, k in enumerate(STRICT)]
    base = F.filter("spans", lambda s: s["kind"] < len(STRICT))

    def named(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.transform(spans, lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"], s["end"]))

    return found.select(
        "doc_id", *counts, F.sha2(_listed(named(base)), 256).alias("base_sha256"), _listed(named(F.col("spans"))).alias("spans")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the fixed formats, and all spans."""
    documents = _documents(spark, folder)
    ranks = spark.sparkContext.broadcast(word_ranks(documents))
    found = documents.select("doc_id", secret_spans("text", ranks).alias("found"))
    counts = [_count(F.col("found.kind"), k).alias(f"n_{k}") for k in SECRET_KINDS]
    base = F.filter("found", lambda s: s["kind"].isin(*SECRET_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return duplicate_groups(_documents(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from the token files."""
    return stored_tokens(spark, _documents(spark, folder))


def stored_tokens(spark: SparkSession, documents: DataFrame, share_words: bool = True) -> DataFrame:
    """Write the documents' token ids to a new shared folder and read them back."""
    written = new_folder(spark, "tokens")
    write_tokens(documents, written, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, share_words=share_words)
    return read_tokens(spark, written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    planned = plan_mixture(_documents(spark, folder))
    return planned.select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = find_benchmark_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = covered(F.col("spans"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents stored in 16 shards by their ids, and then levelled to nearly equal bytes."""
    written = new_folder(spark, "shards")
    placed = place_documents(_documents(spark, folder), shards=16, level=False)
    write_shards(placed, written)
    stored = reshard(spark, written, shards=16, schema=placed.schema)
    text = F.coalesce("document.text", F.lit(""))
    return stored.select(
        "document.doc_id", stored_size("document.text").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic. A fifth of the documents, chosen by id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = _documents(spark, folder)
    network = train_on_labels(documents.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet"))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", spark.sparkContext.broadcast(network)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return source_divergence(_documents(spark, folder))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation's repair, with a digest of the repaired turns."""
    pieces = repair_conversations(conversations)
    kind = pieces.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    ordered = pieces.select("conv_id", "chunk", lines.alias("lines")).repartition("conv_id").sortWithinPartitions("conv_id", "chunk")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read long conversations piece by piece."""
        done, conversation, first, so_far = [], None, True, None
        for batch in batches:
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(2)):
                if so_far is None or conv_id != conversation:
                    if so_far is not None:
                        done.append((conversation, so_far.hexdigest()))
                    conversation, first, so_far = conv_id, True, hashlib.sha256()
                for turn in turns.as_py():
                    so_far.update(("" if first else "\n").encode() + turn.encode())
                    first = False
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((batch.schema[0].type, pa.string()))], ["id", "repaired_sha256"])
            done = []
        if so_far is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], batch.schema[0].type), pa.array([so_far.hexdigest()])], ["id", "repaired_sha256"])

    digests = ordered.mapInArrow(digest, f"id {kind}, repaired_sha256 string")
    audits = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "audit"))), lambda p: p["audit"]), "")
    totals = pieces.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in counts], audits.alias("audit"))
    return totals.join(digests, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL rules on each page."""
    rules = spark.range(1).select(
        F.inline(F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("host", "path", "verdict"), r)]) for r in URL_RULES]))
    )
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
