"""Chat training texts, rebuilt from a log of events.

A log may hold a message in pieces (streamed deltas), replace it (edits) or
start it again (regenerations). Events are folded into final messages, ordered
within their conversation, and rendered with turn markers. A long conversation
is put together in blocks of turns, so that only finished pieces meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
BLOCK_TURNS = 256


def escape(text: Column) -> Column:
    """Put a backslash into everything that could be read as a marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conversation``, ``position``, ``role``, ``text``.

    Events have ``conversation``, ``message``, ``seq``, ``kind``, ``role`` and
    ``text``. The text of a message is that of its last event that is not a
    ``delta``, followed by the later deltas; its position is that of its first
    event, and its role the last one given. An event that was logged twice
    counts once. Null texts and roles are empty.
    """
    log = F.array_distinct(F.sort_array(F.collect_list(F.struct("seq", "kind", "role", "text"))))
    messages = events.groupBy("conversation", "message").agg(F.min("seq").alias("position"), log.alias("log"))
    begun = F.array_max(F.transform(F.filter("log", lambda event: event["kind"] != "delta"), lambda event: event["seq"]))
    valid = F.filter("log", lambda event: F.col("begun").isNull() | (event["seq"] >= F.col("begun")))
    roles = F.filter(F.transform("log", lambda event: event["role"]), lambda role: role.isNotNull())
    return (messages.withColumn("begun", begun)
            .select("conversation", "position", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
                    F.array_join(F.transform(valid, lambda event: event["text"]), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation with its ``segments``: pieces of the formatted text, and whether a model learns them.

    Turns follow ``position``; role and text order those at one position.
    Null positions come first. The segments' texts joined are the formatted text.
    """
    turn = F.array(F.struct(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("text"), F.lit(False).alias("learned")),
                   F.struct(escape(F.col("text")).alias("text"), (F.col("role") == LEARNED_ROLE).alias("learned")),
                   F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))

    def joined(order: list[str]) -> Column:
        ordered = F.sort_array(F.collect_list(F.struct(*order, "segments")))
        return F.flatten(F.transform(ordered, lambda piece: piece["segments"])).alias("segments")

    return (messages.withColumn("segments", turn).withColumn("block", F.floor(F.col("position") / BLOCK_TURNS))
            .groupBy("conversation", "block").agg(joined(["position", "role", "text"]))
            .groupBy("conversation").agg(joined(["block"])))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda piece: piece["text"]), "")


def learned_text(segments: Column) -> Column:
    """The texts under the loss mask, as they were before escaping, one after the other."""
    return F.array_join(F.transform(F.filter(segments, lambda piece: piece["learned"]), lambda piece: unescape(piece["text"])), "")


def read_turns(formatted: Column) -> Column:
    """Role, line feed, text and line feed of every turn of a formatted text."""
    for marker, plain in ((TURN, ""), (TEXT, "\n"), (END, "\n")):
        formatted = F.replace(formatted, F.lit(marker), F.lit(plain))
    return unescape(formatted)


def count_turns(formatted: Column) -> Column:
    return ((F.length(formatted) - F.length(F.replace(formatted, F.lit(TURN), F.lit("")))) / len(TURN)).cast("long")
