r"""Conversations as training text that reads back exactly.

A turn is written ``### role: text</turn>`` and a line break.  ``### `` and
``</turn>`` are control strings.  Before a turn is written, its plain rendering
is parsed; if the parser does not recover the same single turn, the turn is
escaped: ``\`` becomes ``\b``, ``#`` ``\h``, ``<`` ``\l`` and, in a role, ``:``
``\c``.  The parser undoes the escapes, so any text survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "### ", ": ", "</turn>"
#: The escaped characters; the backslash comes first, and is restored last.
ESCAPES = {"\\": "\\b", "#": "\\h", "<": "\\l", ":": "\\c"}


def escape(text: Column, role: bool = False) -> Column:
    for plain, escaped in ESCAPES.items():
        if role or plain != ":":
            text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(SEPARATOR))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role, text``."""
    pieces = F.split(formatted, START)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, SEPARATOR, 1)
        rest = F.substr(piece, F.char_length(role) + F.lit(len(SEPARATOR) + 1))
        body = F.substring_index(rest, END, 1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def format_conversations(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One training text per conversation: ``conv_id, formatted, segments, round_trips``.

    ``segments`` cuts ``formatted`` into pieces of ``text`` and ``loss``; ``loss``
    is true for the texts of ``learned_role``, which a model learns to write.
    ``round_trips`` says that the parser recovers every turn from ``formatted``.
    Turns go by number, ties by role and text, a null number first; repeated
    rows stay.  A null text or role is empty.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    plain = F.concat(_header(F.col("role")), "text", F.lit(END + "\n"))
    recovered = parse_turns(plain)
    survives = (F.size(recovered) == 1) & (recovered[0] == F.struct("role", "text"))
    written = rows.withColumn("_plain", survives).select(
        "conv_id", "turn", "role", "text",
        _header(F.when(F.col("_plain"), F.col("role")).otherwise(escape(F.col("role"), role=True))).alias("header"),
        F.when(F.col("_plain"), F.col("text")).otherwise(escape(F.col("text"))).alias("body"),
    )
    grouped = written.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", "header", "body"))).alias("_turns")
    )

    def segments_of(t: Column) -> Column:
        return F.array(
            F.struct(t["header"].alias("text"), F.lit(False).alias("loss")),
            F.struct(t["body"].alias("text"), (t["role"] == learned_role).alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")),
        )

    source = F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (
        grouped.withColumn("segments", F.flatten(F.transform("_turns", segments_of)))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .select("conv_id", "formatted", "segments", (parse_turns(F.col("formatted")) == source).alias("round_trips"))
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What a trainer reads from formatted conversations.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``: digests of all turns, and of the text under the loss mask.
    """
    learned = F.filter("segments", lambda s: s["loss"])
    lines = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parsed = formatted.select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"), lines.alias("_lines"),
        F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "").alias("_loss"),
    )
    return parsed.select(
        "conv_id",
        F.size("_lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("_lines", ""), 256).alias("turns_sha256"),
        F.char_length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
