"""Conversations as training text with a loss mask, in Spark expressions only.

Turns are sorted, neighbouring turns of one role become one message, and the
messages are joined in this template:

    <|start|>role
    first text<|turn|>next text of the same role<|end|>

Control strings inside a text get a tilde behind their first character
(``</s>`` becomes ``<~/s>``, and one that has tildes gets one more), so
``read_chats`` restores every text exactly and no text can forge a turn.
``loss_spans`` marks the assistant's texts, as ranges of characters of
``formatted``.

Turns are ordered by ``turn``, nulls first, then by role and text; repeated
rows are turns of their own.  Null roles and texts count as empty.  An empty
table gives an empty table.  A conversation has to fit a row, as its output does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopsense.llm.work import WorkFolder

START, TURN, END = "<|start|>", "<|turn|>", "<|end|>\n"
LOSS_ROLE = "assistant"

# What may not stand in a text as it is: this template's marks and those of common others.
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(~*){_CONTROL}", "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])~(~*){_CONTROL}", "$1$2$3")


def _escape_role(role: Column) -> Column:
    """A role stands on a line of its own."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _messages(turns: Column) -> Column:
    """Sorted turns with neighbours of one role merged."""

    def add(done: Column, turn: Column) -> Column:
        last = F.element_at(done, -1)
        merged = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["role"] == turn["role"])
        return F.when(same, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(merged))).otherwise(F.concat(done, F.array(new)))

    return F.aggregate(turns, F.expr("cast(array() as array<struct<role:string,texts:array<string>>>)"), add)


def _pieces(message: Column) -> Column:
    """A message's template and texts in order, and which of them carry loss."""
    loss = message["role"] == LOSS_ROLE
    texts = F.transform(
        message["texts"],
        lambda text, i: F.array(
            F.struct(F.when(i > 0, F.lit(TURN)).otherwise("").alias("text"), F.lit(False).alias("loss")), F.struct(escape(text).alias("text"), loss.alias("loss"))
        ),
    )
    mark = lambda text: F.array(F.struct(text.alias("text"), F.lit(False).alias("loss")))
    return F.concat(mark(F.concat(F.lit(START), _escape_role(message["role"]), F.lit("\n"))), F.flatten(texts), mark(F.lit(END)))


def _spans(pieces: Column) -> Column:
    def add(state: Column, piece: Column) -> Column:
        end = state["at"] + F.char_length(piece["text"])
        span = F.array(F.struct(state["at"].alias("first"), end.alias("last")))
        return F.struct(end.alias("at"), F.when(piece["loss"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("spans"))
    return F.aggregate(pieces, start, add, lambda state: state["spans"])


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = grouped.select("conv_id", F.flatten(F.transform(_messages(F.col("turns")), _pieces)).alias("pieces"))
    return pieces.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), _spans(F.col("pieces")).alias("loss_spans"))


def read_chats(chats: DataFrame) -> DataFrame:
    """``chats`` with ``turns`` (role and text of every turn) and ``loss_text`` (all text under the mask), as they were before formatting."""

    def turns_of(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.char_length(role) + 2, F.char_length(message) - F.char_length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|turn\|>", -1), lambda text: F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text")))

    messages = F.slice(F.split("formatted", r"<\|start\|>", -1), 2, 2**31 - 2)
    under_mask = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["first"] + 1, s["last"] - s["first"])))
    return chats.withColumns({"turns": F.flatten(F.transform(messages, turns_of)), "loss_text": F.array_join(under_mask, "")})


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and write all conversations, read them back, and give sizes and digests of what was read."""
    chats = read_chats(WorkFolder(turns.sparkSession, "chats").store(format_chats(turns), "chats"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"), F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
