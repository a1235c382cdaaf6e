"""Conversations for training, taken from reply trees and written in one chat template.

In a reply tree every message answers another one, so each path from the root
to a leaf is a conversation of its own. Repeated self-joins double the number
of steps that a link spans; with those links a leaf finds all messages above it
in as many joins as its depth has binary digits.

A turn reads ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
A text that holds ``<|`` gets a backslash between the two characters, so no
text can end its turn or start another one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.session import stage

START, END = "<|im_start|>", "<|im_end|>\n"
#: Messages of a tree that are brought together in one task; those of larger trees meet by message.
MOST_TOGETHER = 1_000_000
TREE_LINKS = ("tree_id", "message_id", "parent_id", "score", "copies")


def escape(text: str) -> str:
    """The text with no ``<|`` left in it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One text of all (role, text) turns, and the start and end of each text whose role is ``learn``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        body = escape(text)
        start = at + len(START) + len(name) + 1
        at = start + len(body) + len(END)
        if role == learn:
            spans.append((start, start + len(body)))
        parts.append(f"{START}{name}\n{body}{END}")
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        name, _, body = part.removesuffix(END).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
        turns.append((role, unescape(body)))
    return turns


def _same(tree: str, left: str, right: str) -> str:
    return f"a.tree_id = {tree}.tree_id AND a.{left} = {tree}.{right}"


def _climbs(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links of 1, 2, 4, ... steps up (tree_id, below, above, gain), and those from messages that never reach a root.

    ``gain`` sums the scores of the messages that a link passes, its upper end included.
    """
    first = nodes.alias("a").join(nodes.alias("b"), F.expr(_same("b", "parent_id", "message_id")))
    climbs = [stage(first.selectExpr("a.tree_id", "a.message_id AS below", "b.message_id AS above", "b.score AS gain"), "replies")]
    digits = nodes.count().bit_length()
    while len(climbs) <= digits and not climbs[-1].isEmpty():
        last = climbs[-1]
        further = last.alias("a").join(last.alias("b"), F.expr(_same("b", "above", "below")))
        climbs.append(stage(further.selectExpr("a.tree_id", "a.below", "b.above", "a.gain + b.gain AS gain"), "replies"))
    return climbs[:-1], climbs[-1]


def reply_paths(links: DataFrame, branches: int | None = 1) -> DataFrame:
    """Paths from the root to the best leaves of each tree: tree_id, leaf_id, height over the leaf, message_id and copies.

    ``links`` has the columns TREE_LINKS. A branch's score is the sum of its
    messages' scores, null counting as 0; among equals the least leaf comes
    first. ``branches`` is the number of branches taken per tree, None for all.
    A message whose parent is null or missing is a root. Messages that answer
    each other in a ring, and all that hang on them, have no root and no path.
    """
    nodes = stage(links.select(*TREE_LINKS).fillna(0.0, ["score"]), "messages")
    climbs, rootless = _climbs(nodes)
    parents = nodes.alias("b")
    leaves = nodes.alias("a").join(parents, F.expr(_same("b", "message_id", "parent_id")), "left_anti")
    leaves = leaves.alias("a").join(rootless.alias("b"), F.expr(_same("b", "message_id", "below")), "left_anti")
    leaves = leaves.selectExpr("tree_id", "message_id AS leaf_id", "message_id AS at", "score AS total")
    if branches is not None:
        for climb in reversed(climbs):
            leaves = leaves.alias("a").join(climb.alias("b"), F.expr(_same("b", "at", "below")), "left").selectExpr(
                "a.tree_id", "leaf_id", "coalesce(above, at) AS at", "total + coalesce(gain, 0) AS total"
            )
        best = Window.partitionBy("tree_id").orderBy(F.col("total").desc(), "leaf_id")
        leaves = leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    paths = leaves.selectExpr("tree_id", "leaf_id", "leaf_id AS at", "0L AS height")
    for k, climb in reversed(list(enumerate(climbs))):
        both = f"array_compact(array(struct(at, height), if(above IS NULL, NULL, struct(above AS at, height + {1 << k}L AS height))))"
        paths = paths.alias("a").join(climb.alias("b"), F.expr(_same("b", "at", "below")), "left").selectExpr("a.tree_id", "leaf_id", f"inline({both})")
    paths = paths.withColumnRenamed("at", "message_id")
    return paths.join(nodes.select("tree_id", "message_id", "copies"), ["tree_id", "message_id"])


def _with_texts(messages: DataFrame, paths: DataFrame, large: DataFrame) -> DataFrame:
    """Each path entry with its message's role and text.

    Texts and entries of a tree meet in one place, in order and without being
    held, so a text is moved once. Those of trees in ``large`` are joined by
    message and moved again by path.
    """
    apart = not large.isEmpty()
    near, entries = messages, paths
    if apart:
        near, entries = (d.join(F.broadcast(large), "tree_id", "left_anti") for d in (messages, paths))
    rows = near.unionByName(entries, allowMissingColumns=True).repartition("tree_id")
    of_message = Window.partitionBy("tree_id", "message_id").orderBy(F.col("leaf_id").asc_nulls_first(), "role", "text")
    found = rows.withColumns({c: F.first(c).over(of_message.rowsBetween(Window.unboundedPreceding, 0)) for c in ("role", "text")})
    found = found.where("leaf_id IS NOT NULL")
    if apart:
        far, entries = (d.join(F.broadcast(large), "tree_id", "left_semi") for d in (messages, paths))
        far = far.groupBy("tree_id", "message_id").agg(F.min(F.struct("role", "text")).alias("m")).select("tree_id", "message_id", "m.*")
        found = found.unionByName(entries.join(far, ["tree_id", "message_id"]))
    return found


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            turns = [(t["role"], t["text"]) for t in batch.column("turns")[i].as_py() for _ in range(t["copies"])]
            text, spans = format_turns(turns)
            loss = pa.array([[{"start": a, "stop": b} for a, b in spans]], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(i, 1) for c in ("tree_id", "leaf_id")), pa.array([text]), loss], ["tree_id", "leaf_id", "text", "loss"]
            )


def format_paths(messages: DataFrame, links: DataFrame, branches: int | None = 1, most_together: int = MOST_TOGETHER) -> DataFrame:
    """One formatted conversation per chosen path: tree_id, leaf_id, text and the spans of assistant texts (loss).

    ``messages`` has tree_id, message_id, role and text, ``links`` the columns
    of ``reply_paths``. Null roles and texts count as empty. A message with
    several ``copies`` stands that often in a row. Both ids are integers.
    """
    messages = messages.select("tree_id", "message_id", "role", "text").fillna("", ["role", "text"])
    paths = reply_paths(links, branches)
    large = stage(links.groupBy("tree_id").count().where(F.col("count") > most_together).select("tree_id"), "large_trees")
    turns = _with_texts(messages, paths, large).groupBy("tree_id", "leaf_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("place"), "role", "text", "copies"))).alias("turns")
    )
    return turns.mapInArrow(_formatted, "tree_id bigint, leaf_id bigint, text string, loss array<struct<start: bigint, stop: bigint>>")


def format_reply_trees(messages: DataFrame, branches: int | None = 1, most_together: int = MOST_TOGETHER) -> DataFrame:
    """``format_paths`` of messages that name their parent: tree_id, message_id, parent_id, role, text and score.

    Rows without a tree_id or message_id belong to no conversation. Rows that
    share both count as one message: the least parent, the greatest score and
    the least role with its text. Other columns are ignored.
    """
    messages = messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
    links = messages.groupBy("tree_id", "message_id").agg(
        F.min("parent_id").alias("parent_id"), F.max(F.col("score").cast("double")).alias("score"), F.lit(1).alias("copies")
    )
    return format_paths(messages, links, branches, most_together)


def format_conversations(turns: DataFrame, most_together: int = MOST_TOGETHER) -> DataFrame:
    """``format_paths`` of plain conversations, in which each turn answers the one before: conv_id, turn, role and text.

    Turns go by number, null first; those with the same number by a hash of
    role and text. Rows that are equal in all four columns all stay. Rows
    without a conv_id belong to no conversation.
    """
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").alias("tree_id"), "turn", "role", "text").fillna("", ["role", "text"])
    turns = turns.withColumn("message_id", F.xxhash64(F.col("turn").isNull(), "turn", "role", "text"))
    in_order = Window.partitionBy("tree_id").orderBy(F.col("turn").asc_nulls_first(), "message_id")
    links = turns.groupBy("tree_id", "turn", "message_id").agg(F.count("*").cast("int").alias("copies")).select(
        "tree_id", "message_id", F.lag("message_id").over(in_order).alias("parent_id"), F.lit(0.0).alias("score"), "copies"
    )
    return format_paths(turns, links, None, most_together)
