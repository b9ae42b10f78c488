"""Chat transcripts rebuilt from event logs and rendered for training.

A log has one row for each event of a conversation: conv_id, seq, message (the
message it belongs to), kind, role and text.

- message: a whole message
- delta: more text at the end of the message
- edit, regenerate: the text so far is dropped and starts anew with this one

Rendered transcripts consist of turns written as

    <turn role="user">text</turn>

with a line feed after each.  In texts and roles, & < and " are written as
&amp; &lt; and &quot;, so no text can open or close a turn, and `read_turns`
gives back exactly what was rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSE = "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;"))
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """One row for each message: conv_id, at (the seq of its first event), role and text.

    The text is that of the last message, edit or regenerate event and all
    deltas after it; null text is empty.  The role is the first one given.
    Events of equal seq are ordered by kind (delta last) and text.  Rows with
    a null conv_id form one conversation, those with a null message one message.
    """
    starts = F.coalesce(F.col("kind") != "delta", F.lit(True))
    order = F.struct("seq", (~starts).alias("later"), F.coalesce("text", F.lit("")).alias("text"))
    messages = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("at"),
        F.min_by("role", F.when(F.col("role").isNotNull(), order)).alias("role"),
        F.max(F.when(starts, order)).alias("start"),
        F.sort_array(F.collect_list(order)).alias("events"),
    )
    last = F.filter("events", lambda e: F.col("start").isNull() | (e > F.col("start")))
    text = F.concat(F.coalesce("start.text", F.lit("")), F.array_join(F.transform(last, lambda e: e["text"]), ""))
    return messages.select("conv_id", "message", "at", "role", text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id and its transcript.

    Messages are ordered by at, then message.  A null role is written as empty.
    """
    turn = F.concat(F.lit('<turn role="'), escape(F.coalesce("role", F.lit(""))), F.lit('">'), escape(F.col("text")), F.lit(CLOSE))
    turns = F.sort_array(F.collect_list(F.struct("at", "message", turn.alias("turn"))))
    return messages.groupBy("conv_id").agg(F.array_join(F.transform(turns, lambda t: t["turn"]), "").alias("transcript"))


def read_turns(transcript: Column) -> Column:
    """The turns of a transcript as an array of (role, text, learned).

    learned marks the texts under the loss mask: those of the assistant.
    """
    written = F.split(transcript, CLOSE, -1)
    parts = F.transform(F.slice(written, 1, F.size(written) - 1), lambda t: F.split(t, '">', 2))

    def turn(part: Column) -> Column:
        role = unescape(F.substring_index(part[0], '"', -1))
        return F.struct(role.alias("role"), unescape(part[1]).alias("text"), (role == LEARNED_ROLE).alias("learned"))

    return F.transform(parts, turn)
