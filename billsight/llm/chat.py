"""Format conversations for training, each along the best path through its replies.

Messages answer one another, so a conversation is a tree. Self-joins that
double their reach with each round lead from every message to its root, which
gives the score of each whole path. The best paths of a tree are then
unrolled, again in doubling steps, and each is written as one text with marks
around its turns. Everything is a DataFrame operation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsight.llm.staging import stage


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, and which strings no text may hold as they are.

    A control string in a text gets a backslash behind its first character, one
    more than it has there already, so that taking one away gives the text back.
    None may hold its own first character, or that of another, further on.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)

    def _inside(self) -> str:
        return "|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in self.controls)

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(), r"\\")

    def plain(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"(?:{self._inside()})\\", "")

    def head(self, role: Column) -> Column:
        """What stands before a turn's text. Ordinary roles are written as they are, other characters URL-encoded."""
        return F.concat(F.lit(self.begin), F.url_encode(role), F.lit("\n"))

    def turns(self, formatted: Column) -> Column:
        """The turns of a formatted conversation, as an array of (role, text)."""
        parts = F.split(formatted, re.escape(self.end).replace("\\\n", "\\n"))

        def cut(part: Column) -> Column:
            return F.locate("\n", part)

        return F.transform(
            F.slice(parts, 1, F.size(parts) - 1),
            lambda part: F.struct(
                F.url_decode(F.substring(part, F.lit(len(self.begin) + 1), cut(part) - len(self.begin) - 1)).alias("role"),
                self.plain(F.substring(part, cut(part) + 1, F.length(part))).alias("text"),
            ),
        )

    def loss_text(self, formatted: Column, spans: Column) -> Column:
        """All text under the loss mask, as it was before it was escaped."""
        data = formatted.cast("binary")
        return F.array_join(F.transform(spans, lambda s: self.plain(F.substring(data, s.begin + 1, s.end - s.begin).cast("string"))), "")


CHATML = ChatTemplate()


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Messages from rows (conv_id, turn, role, text), each answering the turn before it.

    Turns are numbered anew from 0, so gaps don't matter. Rows of one turn, and
    those whose turn is NULL, which come first, stand in order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", (F.row_number().over(order) - 1).alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 0, F.col("message_id") - 1)
    return stage(numbered.select("conv_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score")), "messages")


def _reaches(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """How messages lead to their roots, in steps of 1, 2, 4, ... messages, and the score and length of each whole way.

    Each table of steps holds the message reached (``up``), with the score and
    steps so far. A message that has reached its root takes no part in later rounds.
    """
    own = messages.groupBy("conv_id", "message_id").agg(F.min(F.struct("parent_id", "score")).alias("m")).select("conv_id", "message_id", "m.*")
    known = own.select("conv_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    reach = own.join(known, ["conv_id", "parent_id"], "left").select(
        "conv_id", "message_id", "up", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).alias("steps")
    )
    reach = stage(reach, "reach")
    levels, whole, under_way = [], reach.where("up IS NULL"), reach.where("up IS NOT NULL")
    left, left_before = under_way.count(), None
    while left and left != left_before:
        levels.append(under_way)
        far = whole.union(under_way).toDF("conv_id", "up", "next", "more", "on")
        reach = under_way.join(far, ["conv_id", "up"]).select(
            "conv_id", "message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("steps") + F.col("on")).alias("steps")
        )
        reach = stage(reach, "reach")
        whole, under_way = whole.union(reach.where("up IS NULL")), reach.where("up IS NOT NULL")
        left, left_before = under_way.count(), left
    return levels, whole


def best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best paths from the root to a leaf of every conversation, a row for each message on them.

    ``messages`` has conv_id, message_id, parent_id (NULL for a root), role,
    text and score. A path's score is the mean of its messages'; among equals
    the longer path wins, then the smaller leaf. Returns conv_id, leaf, rank
    (1 is the best), place (0 is the root), role and text.

    NULL scores count as 0. A message whose parent is missing is a root. Of rows
    that repeat a message_id the smallest parent, role and text are taken. Rows
    without conv_id or message_id, and replies that lead in a circle, have no
    path and are left out.
    """
    levels, whole = _reaches(messages.where("conv_id IS NOT NULL AND message_id IS NOT NULL"))
    leaves = whole
    if levels:
        leaves = whole.join(levels[0].select("conv_id", F.col("up").alias("message_id")), ["conv_id", "message_id"], "left_anti")
    order = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("steps")), F.desc("steps"), "message_id")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    path = chosen.select("conv_id", F.col("message_id").alias("leaf"), "rank", "message_id", (F.col("steps") - 1).alias("place"))
    for number, level in reversed(list(enumerate(levels))):
        # Every distance from the leaf is a sum of different powers of two, so each message is met once.
        above = F.struct(F.col("up").alias("message_id"), (F.col("place") - (1 << number)).alias("place"))
        both = F.filter(F.array(F.struct("message_id", "place"), above), lambda m: m.message_id.isNotNull())
        path = path.join(level.select("conv_id", "message_id", "up"), ["conv_id", "message_id"], "left")
        path = path.select("conv_id", "leaf", "rank", F.explode(both).alias("m")).select("conv_id", "leaf", "rank", "m.*")
    return path.join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"]).drop("message_id")


def formatted_paths(paths: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Write each path of ``best_paths`` as one text: conv_id, leaf, rank, formatted and loss_spans.

    loss_spans are the places of the texts to learn from, as begin and end in
    the UTF-8 bytes of ``formatted``. They hold whole texts of the template's
    trained roles and none of its marks. NULL roles and texts are written as ''.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = paths.select("conv_id", "leaf", "rank", "place", role.alias("role"), template.head(role).alias("head"), text.alias("plain"))
    rows = rows.withColumn("text", template.escaped(F.col("plain")))
    before = Window.partitionBy("conv_id", "leaf").orderBy("place", "role", "plain")
    size = F.octet_length("head") + F.octet_length("text") + len(template.end.encode())
    end = F.sum(size).over(before.rowsBetween(Window.unboundedPreceding, 0)) - len(template.end.encode())
    rows = rows.withColumn("last", F.lag("place").over(before)).where("last IS NULL OR last != place").withColumn("end", end.cast("int"))
    turn = F.struct(
        "place", F.concat("head", "text", F.lit(template.end)).alias("turn"),
        (F.col("end") - F.octet_length("text")).alias("begin"), "end", F.col("role").isin(*template.trained).alias("trained"),
    )
    held = rows.groupBy("conv_id", "leaf", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return held.select(
        "conv_id", "leaf", "rank", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.trained), lambda t: F.struct(t.begin.alias("begin"), t.end.alias("end"))).alias("loss_spans"),
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Read formatted conversations back: their turns and the text to learn from, counted and as digests."""
    read = formatted.select(
        "conv_id", "formatted", template.turns(F.col("formatted")).alias("turns"),
        template.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format rows (conv_id, turn, role, text), and read the result back as ``conversation_digests``."""
    paths = best_paths(turns_as_replies(turns))
    return conversation_digests(stage(formatted_paths(paths, template), "formatted"), template)
