"""Training text from conversation logs: folded into messages, then rendered.

A log is a table of events: ``conv_id``, ``seq`` (its order), ``kind``,
``target`` (the ``seq`` of the event that began the message), ``role``, ``text``.

* ``message`` begins a message with a role and a text;
* ``delta`` adds its text to the end of the target, as a streamed answer does;
* ``edit`` replaces the target's text;
* ``regenerate`` drops the target's text for the deltas that follow.

The template marks where turns begin and end.  Texts can't imitate its marks: a
back slash goes into whatever looks like one, and comes out again on reading.

Events are dealt by conversation once, and everything after is done within that
order with built-in functions.  Only a conversation's final text must fit in
memory, since it is one value; superseded deltas and versions only pass by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<turn ", "\n</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a mark: ``</turn`` becomes ``<\\/turn``."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def fold_events(log: DataFrame) -> DataFrame:
    """The final messages of a log: ``conv_id``, ``seq`` of their first event, ``role``, ``text``.

    An event that comes again (equal conversation, target, ``seq`` and kind)
    counts once; of different ones, the greatest text.  Null texts are empty,
    a null kind is a message and a null target the event itself.  A message's
    role is the first that its events name, or empty.  Events whose target never
    began still make a message.  A null ``seq`` comes first.
    """
    events = log.select("conv_id", "seq", F.coalesce("target", "seq").alias("message"), F.coalesce("kind", F.lit("message")).alias("kind"),
                        "role", F.coalesce("text", F.lit("")).alias("text"))
    newest_first = ["message", F.desc("seq"), F.desc("kind"), F.desc("text")]
    # The first window deals events by conversation; what follows keeps to that.
    same = [F.lag(c).over(Window.partitionBy("conv_id").orderBy(*newest_first)).eqNullSafe(F.col(c)) for c in ("message", "seq", "kind")]
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*newest_first))
    events = events.withColumn("again", same[0] & same[1] & same[2] & (number > 1)).where(~F.col("again"))
    later = Window.partitionBy("conv_id", "message").orderBy(*newest_first[1:]).rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("replaced", F.count_if(F.col("kind") != "delta").over(later) > 0)
    kept = F.when(~F.col("replaced") & (F.col("kind") != "regenerate"), F.struct("seq", "text"))
    named = F.when(F.col("role").isNotNull(), F.struct("seq", "role"))
    messages = events.groupBy("conv_id", "message").agg(F.min(named).alias("first"), F.array_sort(F.collect_list(kept)).alias("parts"))
    return messages.select("conv_id", F.col("message").alias("seq"), F.coalesce("first.role", F.lit("")).alias("role"),
                           F.array_join("parts.text", "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row for each conversation: its formatted text in ``pieces`` of ``text`` and ``trained``.

    The pieces joined are the formatted text (:func:`whole_text`).  The loss
    counts in those with ``trained``, which hold the assistant's texts and nothing else.
    """
    head = F.concat(F.lit(BEGIN), _escape_role(F.col("role")), F.lit(">\n"))
    body = escape(F.col("text"))
    piece = lambda text, trained: F.struct(text.alias("text"), F.lit(trained).alias("trained"))
    pieces = F.when(F.col("role") == TRAINED_ROLE, F.array(piece(head, False), piece(body, True), piece(F.lit(END), False))).otherwise(
        F.array(piece(F.concat(head, body, F.lit(END)), False)))
    turns = messages.select("conv_id", F.struct("seq", pieces.alias("pieces")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.flatten("turns.pieces").alias("pieces"))


def whole_text(pieces: str) -> Column:
    return F.array_join(f"{pieces}.text", "")


def trained_text(pieces: str) -> Column:
    """All text that the loss counts, as it was before escaping."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescape(p["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    turns = F.split(formatted, END)
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def read(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        role = F.substr(head, F.lit(len(BEGIN) + 1), F.length(head) - len(BEGIN) - 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(F.substr(turn, F.length(head) + 2)).alias("text"))

    return F.transform(turns, read)
