"""Format conversations as training texts with Spark expressions only.

The turns of a conversation are collected, sorted and joined to one text. Adjacent turns of
one role share a block. Control strings inside the texts are escaped, so nothing that a user
wrote can open or close a turn, and the conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
#: Characters that control strings begin with, and what stands for them inside a text.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def escape(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for plain, safe in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, segments, formatted): one row per conversation.

    ``turns`` has conv_id, turn, role and text. ``segments`` are pieces of the training text
    in order, each with ``loss``: whether a model learns from it, true for the texts of
    ``learned_role`` alone. ``formatted`` is all of them joined.

    Null roles and texts count as empty; a null turn number comes first; rows that repeat a
    number are ordered by role and text, and repeated rows all stay. Rows without ``conv_id``
    form one conversation. Other columns are ignored; no rows give an empty result.
    """
    one = turns.select(
        "conv_id", F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.col("text")).alias("text"),
        ).alias("said"))
    sorted_turns = one.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))

    def pieces(turn: Column, number: Column) -> Column:
        before = F.get(F.col("said"), number - 1)["role"]
        opening = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        mark = F.when(number == 0, opening).when(before == turn["role"], F.lit(MORE)).otherwise(
            F.concat(F.lit(END), opening))
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(turn["text"].alias("text"), (turn["role"] == learned_role).alias("loss")))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return sorted_turns.select(
        "conv_id", F.concat(F.flatten(F.transform("said", pieces)), last).alias("segments"),
    ).withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""

    def block_turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, TEXT, 1))
        body = F.replace(F.substring_index(block, TEXT, -1), F.lit(END), F.lit(""))
        return F.transform(
            F.split(body, r"<\|more\|>"),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block_turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    learned = F.filter(segments, lambda piece: piece["loss"])
    return F.array_join(F.transform(learned, lambda piece: unescape(piece["text"])), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of what the formatted conversations contain, to compare with the source."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(said, ""), "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"), "formatted_chars")
