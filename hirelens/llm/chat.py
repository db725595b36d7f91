"""Chat logs folded into conversations and rendered for training.

A log holds events: ``start`` opens a message, ``delta`` appends streamed text,
``edit`` replaces the text so far, ``regenerate`` discards it. Events are
partitioned by conversation and message, ordered by sequence number and folded;
what stands at the end is the message. Messages then follow each other in the
order in which they were opened.

Each turn renders as ``<|turn|>role<|text|>text<|end|>``. Control strings inside
texts, of this template and of others in use, get a backslash after their first
character, and those that have backslashes there already get one more, so a
rendered conversation reads back exactly. Spans of assistant text form the loss
mask.

Null texts and roles are empty. Events without a conversation id form one
conversation, repeated events count once, events before a message's start still
count, a message without a start has an empty role, and an empty log gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.shipping import ship_package

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LOSS_ROLE = "assistant"

# First character and rest of every control string that a text may not contain as such.
_CONTROL = re.compile(r"(<)(\\*)(?=\||/?s>|<SYS>>|</SYS>>)|(\[)(\\*)(?=/?INST\])")
_ESCAPED = re.compile(r"(<)\\(\\*)(?=\||/?s>|<SYS>>|</SYS>>)|(\[)\\(\\*)(?=/?INST\])")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

RENDERED_SCHEMA = "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>"


def escape(text: str | None) -> str:
    return _CONTROL.sub(lambda m: (m[1] or m[3]) + "\\" + (m[2] or m[4] or ""), text or "")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: (m[1] or m[3]) + (m[2] or m[4] or ""), text)


def render(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans of it that are trained on."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LOSS_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def fold_messages(events: DataFrame) -> DataFrame:
    """conv_id, opened (sequence number), role and text of each message in ``events``.

    ``events`` has conv_id, message_id, seq, kind, role and text. Text is
    gathered per message, so a long conversation is spread over tasks.
    """
    resets = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    piece = F.when(F.col("kind").isin("delta", "edit", "start"), F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))
    opened = F.min(F.struct((F.col("kind") != "start").alias("late"), "seq", "role"))
    messages = events.select("conv_id", "message_id", "seq", "kind", "role", "text").distinct()
    messages = messages.groupBy("conv_id", "message_id").agg(
        resets.alias("reset"), F.array_sort(F.collect_list(piece)).alias("pieces"), opened.alias("opened")
    )
    last = F.filter("pieces", lambda p: F.col("reset").isNull() | (p["seq"] >= F.col("reset")))
    role = F.when(~F.col("opened.late"), F.col("opened.role"))
    return messages.select("conv_id", F.col("opened.seq").alias("opened"), role.alias("role"), F.array_join(F.transform(last, lambda p: p["text"]), "").alias("text"))


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: its rendered text and loss spans.

    Tasks stream over their messages in order and hold one conversation at a time.
    """
    ship_package(messages.sparkSession)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, turns = None, []

        def done() -> pd.DataFrame:
            formatted, spans = render(turns)
            out = pd.DataFrame({"conv_id": [now], "formatted": [formatted], "loss_spans": [[{"start": a, "end": b} for a, b in spans]]})
            return out.astype({"conv_id": "Int64"})

        for rows in batches:
            ids = [None if none else int(i) for i, none in zip(rows["conv_id"], rows["conv_id"].isna())]
            for conv_id, role, text in zip(ids, rows["role"], rows["text"]):
                if turns and conv_id != now:
                    yield done()
                    turns = []
                now = conv_id
                turns.append((role, text))
        if turns:
            yield done()

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "opened")
    return ordered.select(F.col("conv_id").cast("long").alias("conv_id"), "role", "text").mapInPandas(run, RENDERED_SCHEMA)


def format_log(events: DataFrame) -> DataFrame:
    """The conversations of an event log, rendered."""
    return render_conversations(fold_messages(events))
