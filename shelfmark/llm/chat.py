"""Chat formatting with a grammar round trip.

Every turn is written as ``<|im_start|>role``, a line feed, the text,
``<|im_end|>`` and a line feed. A deterministic parser reads the output back;
where a turn would not come back as it was, its conflicting content is escaped.

Grammar of the escape: ``<``, n backslashes and ``|`` become ``<``, n + 1
backslashes and ``|``. No control string remains in an escaped text, and taking
one backslash away restores it. In a role, a line feed becomes ``<|lf|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE_FEED = "<|im_start|>", "<|im_end|>", "<|lf|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: array of (role, text)."""

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(head) + 2, F.length(piece))
        return F.struct(
            unescape(F.replace(head, F.lit(LINE_FEED), F.lit("\n"))).alias("role"),
            unescape(F.substring_index(body, END, 1)).alias("text"),
        )

    pieces = F.split(formatted, r"\Q" + START + r"\E")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def write_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text).

    Returns ``formatted``; ``segments`` (array of text and ``learn``), the loss
    mask, whose texts put together are ``formatted``; ``n_turns``; ``n_escaped``,
    the turns whose content conflicted; and ``exact``, whether the parser gets
    every turn back. Rows are ordered by turn, then role and text, nulls first.
    A null role or text is empty; repeated rows are turns of their own; rows
    with a null conv_id form one conversation.
    """
    source = turns.select(
        "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    plain = parse(write_turn(F.col("role"), F.col("text")))
    as_is = F.array(F.struct("role", "text"))
    tried = source.withColumn("conflict", ~plain.eqNullSafe(as_is))
    head = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE_FEED))
    written = tried.select(
        "conv_id", "turn", "role", "text", "conflict",
        F.when(F.col("conflict"), head).otherwise(F.col("role")).alias("head"),
        F.when(F.col("conflict"), escape(F.col("text"))).otherwise(F.col("text")).alias("body"),
    )
    grouped = written.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "head", "body", "conflict"))).alias("turns")
    )
    segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), t["head"], F.lit("\n")), F.lit(False)),
        segment(t["body"], t["role"] == LEARNED_ROLE),
        segment(F.lit(END + "\n"), F.lit(False)),
    )))
    return (
        grouped.withColumn("segments", segments)
        .withColumn("formatted", F.array_join("segments.text", ""))
        .select(
            "conv_id", "formatted", "segments",
            F.size("turns").cast("long").alias("n_turns"),
            F.size(F.filter("turns", lambda t: t["conflict"])).cast("long").alias("n_escaped"),
            parse(F.col("formatted")).eqNullSafe(
                F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
            ).alias("exact"),
        )
    )


def digest_chats(chats: DataFrame) -> DataFrame:
    """Digests of what a reader gets back from :func:`format_chats`: of all
    turns (role, line feed, text, line feed), and of the learned text."""
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
    read = chats.select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("back"), loss.alias("loss"), "n_escaped", "exact"
    )
    lines = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped", "exact",
    )
