"""Chat logs to training text.

A log holds events: ``message`` opens a message, ``delta`` appends streamed
text to it, ``edit`` and ``regenerate`` throw its text away and begin anew.
``fold_messages`` replays the events of each message in sequence;
``transcripts`` renders whole conversations with a mask of the text to learn.

Control strings inside texts are escaped: ``<|`` becomes ``<||``, so no text can
open or close a turn, and ``read_turns`` gets every text back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def fold_messages(events: DataFrame) -> DataFrame:
    """The final messages of an event log.

    ``events`` has conversation, turn, seq, kind, role and text; other columns
    are ignored.  Returns conversation, turn, part, role and text, where part
    numbers the messages that were opened at one turn, repeated rows included.
    Events of equal seq are taken in the order of their kind, role and text.  An unknown or
    null kind opens a message; a null text is empty; a null role is the one
    the message had before, or empty.
    """
    order = Window.partitionBy("conversation", "turn").orderBy("seq", "kind", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    goes_on = F.coalesce(F.col("kind").isin("delta", "edit", "regenerate"), F.lit(False))
    appends = F.coalesce(F.col("kind") == "delta", F.lit(False))
    steps = events.select(
        "conversation", "turn", "role", F.coalesce("text", F.lit("")).alias("text"),
        F.row_number().over(order).alias("step"),
        F.sum(F.when(goes_on, 0).otherwise(1)).over(so_far).alias("part"),
        F.sum(F.when(appends, 0).otherwise(1)).over(so_far).alias("draft"))
    drafts = steps.groupBy("conversation", "turn", "part", "draft").agg(
        F.sort_array(F.collect_list(F.struct("step", "text"))).alias("pieces"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("step"))).alias("role"))
    return drafts.groupBy("conversation", "turn", "part").agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("draft"))), F.lit("")).alias("role"),
        F.array_join(F.max_by("pieces.text", "draft"), "").alias("text"))


def transcripts(messages: DataFrame) -> DataFrame:
    """One row per conversation: its segments in order, and the formatted text.

    A segment is text and whether the model learns it; the formatted text is
    all segments joined.  One conversation is one value, as a trainer reads it.
    """
    def render(m: Column) -> Column:
        role = F.replace(escape(m["role"]), F.lit("\n"), F.lit(LINE))
        return F.array(
            F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("learn")),
            F.struct(escape(m["text"]).alias("text"), (m["role"] == LEARNED_ROLE).alias("learn")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))

    turns = F.sort_array(F.collect_list(F.struct("turn", "part", "role", "text")))
    return (messages.groupBy("conversation").agg(turns.alias("turns"))
            .select("conversation", F.flatten(F.transform("turns", render)).alias("segments"))
            .select("conversation", "segments", F.array_join("segments.text", "").alias("formatted")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text, unescaped."""
    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substr(turn, F.char_length(role) + 2,
                        F.char_length(turn) - F.char_length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"),
                        unescape(text).alias("text"))

    turns = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(turns, F.lit(2), F.size(turns)), parse)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of conv_id, turn, role and text, and describe each
    conversation by what can be read back from its formatted text."""
    events = conversations.select(
        F.col("conv_id").alias("conversation"), "turn", F.col("turn").alias("seq"),
        F.lit("message").alias("kind"), "role", "text")
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"]))
    return (transcripts(fold_messages(events))
            .select("conversation", "formatted", read_turns(F.col("formatted")).alias("turns"),
                    F.array_join(learned, "").alias("learned"))
            .select(F.col("conversation").alias("conv_id"),
                    F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
