"""Chat transcripts rebuilt from event logs and rendered for training.

A log row is one event of a conversation: ``start`` opens a message, ``delta`` adds to its text,
``edit`` replaces the text so far, ``regenerate`` discards it. Events are folded into final
messages by message, in order of their sequence number; messages follow in the order of their
first events.

In the rendered text every turn reads ``<|turn|>role<|says|>text<|end|>``. Control strings inside
a role or text (these markers and those of common chat formats) get a backslash after their first
character and backslashes are doubled, so no text can open or close a turn and
:func:`read_turns` gives back exactly what was said. The loss mask lists where the assistant's
texts lie.

Everything runs in Spark's own expressions. Defined results: a null text or role is empty; an
event delivered twice counts once; a message without a ``start`` has an empty role; other event
kinds are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Strings that chat formats read as control tokens.
CONTROL = (TURN, SAYS, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_CONTROL_START = "(?=" + "|".join(re.escape(c).replace("/", "\\/") for c in CONTROL) + ")(.)"


def escape(text: Column) -> Column:
    """The text with its control strings broken up; undone by :func:`unescape`."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(\\?)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``position`` (sequence number of the first event), ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq``, ``message_id``, ``event``, ``role`` and ``text``.
    """
    step = F.struct("seq", "event", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    known = events.where(F.col("event").isin("start", "delta", "edit", "regenerate"))
    logs = known.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_set(step)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["event"].isin("edit", "regenerate"), i).otherwise(F.lit(0)))
    kept = F.slice("log", F.array_max(resets) + 1, F.size("log"))
    said = F.filter(kept, lambda e: e["event"] != "regenerate")
    opened = F.filter("log", lambda e: e["event"] == "start")
    return logs.select(
        "conv_id",
        F.col("log")[0]["seq"].alias("position"),
        "message_id",
        F.coalesce(F.get(opened, F.lit(0))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(said, lambda e: e["text"]), "").alias("text"),
    )


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    The mask holds the ``start`` and ``length``, in characters, of each assistant text.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    head = F.concat(F.lit(TURN), role, F.lit(SAYS))
    turns = messages.select("conv_id", "position", "message_id", "role", head.alias("head"), text.alias("body"))
    size = F.length("head") + F.length("body") + F.lit(len(END))
    before = Window.partitionBy("conv_id").orderBy("position", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("begin", F.coalesce(F.sum(size).over(before), F.lit(0)))
    part = F.struct("begin", F.concat("head", "body", F.lit(END)).alias("turn"), (F.col("role") == "assistant").alias("learned"),
                    F.length("head").alias("lead"), F.length("body").alias("length"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    learned = F.filter("parts", lambda p: p["learned"])
    return whole.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: p["turn"]), "").alias("formatted"),
        F.transform(learned, lambda p: F.struct((p["begin"] + p["lead"]).alias("start"), p["length"].alias("length"))).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``(role, text)``."""
    pieces = F.filter(F.split(formatted, re.escape(END)), lambda p: p != "")
    said = lambda p: F.split(F.substr(p, F.lit(len(TURN) + 1)), re.escape(SAYS), 2)
    return F.transform(pieces, lambda p: F.struct(unescape(said(p)[0]).alias("role"), unescape(said(p)[1]).alias("text")))


def masked_text(formatted: str, loss_mask: str) -> Column:
    """All text under the loss mask, as it was said."""
    cut = F.transform(loss_mask, lambda m: F.substr(formatted, (m["start"] + 1).cast("int"), m["length"].cast("int")))
    return F.array_join(F.transform(cut, unescape), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Rebuild and render conversations, then read them back and report what they hold.

    One row per conversation: ``n_turns``, the SHA-256 of all turns (role, newline, text,
    newline), length and SHA-256 of the text under the loss mask, and the rendered length.
    """
    rendered = render_conversations(fold_events(events))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        rendered.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", masked_text("formatted", "loss_mask"))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
            F.length("learned").cast("bigint").alias("loss_chars"),
            F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
