"""Chat logs to training text: events are folded into final messages, which a reversible template then marks up."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.session import ship_package

#: What an event does to its turn: add text, replace all text so far, or drop it and start the answer anew.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
CONTROL = re.compile(r"[\\<>]")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.DOTALL)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Put a backslash before each backslash and angle bracket, so that no text can hold a control string."""
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One marked-up turn, and where the text to learn from starts and ends in it; both are 0 for other roles."""
    head, body = f"<turn {escape(role)}>", escape(text)
    learned = (len(head), len(head) + len(body)) if role == LEARNED_ROLE else (0, 0)
    return f"{head}{body}</turn>\n", *learned


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_chats(events: DataFrame) -> DataFrame:
    """Fold (conv_id, turn, seq, kind, role, text) events and mark up each remaining turn.

    Returns (conv_id, turn, formatted, loss_start, loss_end).  A conversation's training text is its ``formatted``
    values joined in order of ``turn``; rows of one conversation come out next to each other and in that order.  The
    loss mask covers the characters from ``loss_start`` to ``loss_end`` of a turn.

    An edit or a regeneration also drops what later turns held before it.  A turn takes the role of its last event.
    Events are folded in order of ``seq``, then kind, role and text; a null text or role counts as empty, and a null
    kind as a delta.  A turn left without any event is left out.  Memory holds one turn at a time."""
    ship_package(events.sparkSession)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, role, parts, cut, own_cut = None, "", [], None, None
        out: list[tuple] = []
        for batch in batches:
            for conversation, turn, seq, kind, new_role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if at != (conversation, turn):
                    if at and parts:
                        out.append((*at, *render(role, "".join(parts))))
                    cut = max((x for x in (cut, own_cut) if x is not None), default=None) if at and at[0] == conversation else None
                    at, parts, own_cut = (conversation, turn), [], None
                if cut is not None and seq < cut:
                    continue
                if kind in (EDIT, REGENERATE):
                    parts, own_cut = [], seq
                parts.append(text)
                role = new_role
            if out:
                yield rows(out)
                out = []
        if at and parts:
            yield rows([(*at, *render(role, "".join(parts)))])

    def rows(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    own = events.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("seq").cast("long"), F.coalesce("kind", F.lit(DELTA)).alias("kind"), text("role"), text("text"))
    ordered = own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "kind", "role", "text")
    return ordered.mapInArrow(fold, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


def summarise(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, and digests of roles, texts and the text under the loss mask.

    Takes what ``format_chats`` returns, without a shuffle between.  Returns (conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars)."""
    import hashlib

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, out = None, []
        for batch in batches:
            for conversation, formatted, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if at is None or at != conversation:
                    if at is not None:
                        out.append((at, turns, told.hexdigest(), learned, mask.hexdigest(), size))
                    at, turns, told, learned, mask, size = conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                for role, text in parse(formatted):
                    turns += 1
                    told.update(f"{role}\n{text}\n".encode())
                under_mask = unescape(formatted[start:end])
                learned += len(under_mask)
                mask.update(under_mask.encode())
                size += len(formatted)
            if out:
                yield rows(out)
                out = []
        if at is not None:
            yield rows([(at, turns, told.hexdigest(), learned, mask.hexdigest(), size)])

    def rows(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, schema)
