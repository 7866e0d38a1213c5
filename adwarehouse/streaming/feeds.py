"""Streaming ingest and stream-static enrichment of the impression feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adwarehouse.functions.fields import field_count, split_fields
from adwarehouse.operators.joins import with_ads, with_users
from adwarehouse.schemas import FEED_SEP, IMPRESSIONS, WAREHOUSE, Layout
from adwarehouse.sources.feeds import parse_lines

_DAY_PREFIX = "feed_day="


def day_of_path(path: str | Column) -> Column:
    """The day named by the folder a landed file sits in: ``20260302`` or ``feed_day=20260302``.

    This runs for every line, so it cuts the path at its last slashes; searching
    it with a regular expression took most of a stream's time.
    """
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(F.startswith(folder, F.lit(_DAY_PREFIX)), F.substr(folder, F.lit(len(_DAY_PREFIX) + 1))).otherwise(folder)


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``feed_day, value`` from text files under dated folders."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(landing_dir).select(
        day_of_path("_metadata.file_path").alias("feed_day"), "value"
    )


def _split(lines: DataFrame, layout: Layout, sep: str) -> tuple[DataFrame, DataFrame]:
    short = field_count("value", sep) < len(layout)
    good = parse_lines(lines.where(~short), layout, sep, keep=("feed_day",))
    bad = lines.where(short).select("feed_day", "value")
    return good, bad


def _sink_frame(rows: DataFrame, rejects: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows and rejects in one schema, tagged by ``output``."""
    null = F.lit(None).cast("string")
    return rows.select(
        F.lit("rows").alias("output"), "feed_day", null.alias("value"), *columns
    ).unionByName(
        rejects.select(F.lit("rejects").alias("output"), "feed_day", "value", *[null.alias(c) for c in columns])
    )


def _tagged(lines: DataFrame, layout: Layout, sep: str) -> DataFrame:
    """Parsed rows and short lines as :func:`_sink_frame` gives them, in one pass over the lines.

    The fields are null as a whole for a short line, so that a line is split once for all columns.
    """
    short = field_count("value", sep) < len(layout)
    fields = F.when(~short, split_fields("value", sep))
    return lines.select(
        F.when(short, "rejects").otherwise("rows").alias("output"),
        "feed_day",
        F.when(short, F.col("value")).alias("value"),
        *[F.get(fields, i).alias(c) for i, c in enumerate(layout.columns)],
    )


def _start(frame: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        frame.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("output")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse landed impression lines into typed rows; short lines are rejects.

    Rows carry ``feed_day`` and the four impression fields.  ``trigger``
    takes ``DataStreamWriter.trigger`` keywords (default: ``availableNow``).
    """
    lines = read_landing(spark, landing_dir, max_files_per_trigger)
    return _start(_tagged(lines, IMPRESSIONS, FEED_SEP), sink_dir, checkpoint_dir, trigger)


def start_distinct_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Like :func:`start_ingest_stream`, but each row of a feed day lands once, however often it is delivered.

    Rows that differ only in extra fields are repeats; equal rows of different
    days are not.  A short line is rejected once per day.  Feed days must arrive in
    order.  The stream remembers the rows of the latest day and the calendar day
    before it, and forgets older ones, so its state stays as large as two days.
    For days of many million lines choose a state store that keeps its data on disk
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    lines = read_landing(spark, landing_dir, max_files_per_trigger)
    day = F.concat_ws("-", F.substring("feed_day", 1, 4), F.substring("feed_day", 5, 2), F.substr("feed_day", F.lit(7)))
    dated = _tagged(lines, IMPRESSIONS, FEED_SEP).withColumn("_day", day.cast("timestamp"))
    distinct = dated.withWatermark("_day", "25 hours").dropDuplicates()
    return _start(distinct.drop("_day"), sink_dir, checkpoint_dir, trigger)


def start_enrich_stream(
    spark: SparkSession,
    landing_dir: str,
    ads: DataFrame,
    users: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    broadcast_ads: bool = False,
    broadcast_users: bool = False,
    split_ads: dict[str, int] | None = None,
    split_users: dict[str, int] | None = None,
) -> StreamingQuery:
    """Join landed impression lines to fixed ads and users, appending warehouse rows.

    ``ads`` and ``users`` are static parsed tables.  Each micro-batch runs the
    same two inner joins as the batch load; short impression lines are
    rejects and never reach the joins.  Hot keys stay hot from day to day, so
    ``split_ads`` and ``split_users`` can come from an earlier sketch (for
    example :func:`adwarehouse.operators.skew.measured_pieces`).
    """
    good, bad = _split(read_landing(spark, landing_dir, max_files_per_trigger), IMPRESSIONS, FEED_SEP)
    carry = ("feed_day",)
    first = with_ads(good, ads, broadcast_ads, carry=carry, split=split_ads)
    rows = with_users(first, users, broadcast_users, carry=carry, split=split_users)
    return _start(_sink_frame(rows, bad, WAREHOUSE.columns), sink_dir, checkpoint_dir, trigger)


def read_sink(spark: SparkSession, sink_dir: str, output: str = "rows") -> DataFrame:
    """Committed content of a stream sink: ``rows`` or ``rejects``.

    Reading the sink root goes through its commit log, so files of an
    unfinished batch are never seen.
    """
    return spark.read.parquet(sink_dir).where(F.col("output") == output).drop("output")
