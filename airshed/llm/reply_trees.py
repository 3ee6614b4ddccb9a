"""Formatting reply trees as chat transcripts for training.

Each message names the one it replies to. Repeated self-joins, each doubling the distance covered, sum the scores on
the way from every message to its root. The best leaves of a conversation then give its chosen branches, and each
branch is written as one transcript with role marks and a loss mask over what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands before and after a text, by role; other roles are named inside their own marks.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER = "<<ROLE>>", "<</ROLE>>", "<</TEXT>>"

#: Control strings after their first character. Inside texts that character is followed by one more backslash.
_TAILS = r"(/?s>|/?INST\]|</?(?:SYS|ROLE|TEXT)>>)"


def escape(text: Column) -> Column:
    """Break up control strings inside a text, so that only the template can write them."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, "$1$2$3")


def threads(turns: DataFrame) -> DataFrame:
    """Conversations without branches as reply trees: every turn replies to the one before.

    Null roles and texts read as empty. Turns with one number stand in the order of role and text, repeated ones all
    stay, and a null turn comes first. Rows without a conv_id form one conversation.
    """
    own = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    node = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return own.withColumn("node", node).select(
        "conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def branches(tree: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each conversation by mean score, ties to the smaller leaf.

    ``tree`` has conv_id, node (unique in its conversation), parent (null at a root), role, text and score (null counts
    as 0). Returns a row for each message on a chosen path: conv_id, leaf, place (from 1), role, text. A message whose
    parent is missing counts as a root. Messages that reply to each other in a circle have no root and are left out.
    """
    tree = tree.checkpoint()
    nodes, parents = tree.alias("a"), tree.select("conv_id", F.col("node").alias("up")).alias("b")
    jumps = nodes.join(parents, F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.parent") == F.col("b.up")),
                       "left").select("a.conv_id", "a.node", "b.up", F.coalesce("a.score", F.lit(0.0)).alias("total"),
                                      F.lit(1).cast("long").alias("steps")).checkpoint()
    leaves = tree.alias("a").join(tree.alias("b"), F.col("a.conv_id").eqNullSafe(F.col("b.conv_id"))
                                  & (F.col("b.parent") == F.col("a.node")), "left_anti").select("conv_id", "node")
    # Messages that have reached their root stay as they are; only the others take part in the next doubling.
    levels, rooted = [jumps.where("up is not null")], jumps.where("up is null")
    longest = tree.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(levels) - 1) < longest and levels[-1].take(1):
        low, high = levels[-1].alias("a"), levels[-1].unionByName(rooted).alias("b")
        jumps = low.join(high, F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.up") == F.col("b.node"))) \
            .select("a.conv_id", "a.node", "b.up", (F.col("a.total") + F.col("b.total")).alias("total"),
                    (F.col("a.steps") + F.col("b.steps")).alias("steps")).checkpoint()
        levels.append(jumps.where("up is not null"))
        rooted = rooted.unionByName(jumps.where("up is null"))
    ranked = rooted.join(leaves.withColumnRenamed("conv_id", "_conv").withColumnRenamed("node", "_leaf"),
                         F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("node") == F.col("_leaf")), "left_semi")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy((F.col("total") / F.col("steps")).desc(), "node"))
    paths = ranked.withColumn("rank", rank).where(F.col("rank") <= best) \
        .select("conv_id", F.col("node").alias("leaf"), "node", F.col("steps").alias("place")).checkpoint()
    # Each step reads the paths twice, so without storing them the plan would double with every level.
    for distance, level in reversed(list(enumerate(levels))):
        low, high = paths.alias("a"), level.alias("b")
        above = low.join(high, F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.node") == F.col("b.node"))) \
            .select("a.conv_id", "a.leaf", F.col("b.up").alias("node"), (F.col("a.place") - 2 ** distance).alias("place"))
        paths = paths.unionByName(above).checkpoint()
    return paths.alias("a").join(tree.alias("b"), F.col("a.conv_id").eqNullSafe(F.col("b.conv_id"))
                                 & (F.col("a.node") == F.col("b.node"))) \
        .select("a.conv_id", "a.leaf", "a.place", "b.role", "b.text")


def format_branches(paths: DataFrame) -> DataFrame:
    """One transcript for each path: conv_id, leaf, ``formatted`` and ``loss_spans``.

    Loss spans are (start, length) in characters of what the assistant says. Null roles and texts read as empty.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    before = F.concat(F.lit(OTHER[0]), escape(role), F.lit(OTHER[1]))
    after = F.lit(OTHER[2])
    for name, (opening, closing) in MARKS.items():
        before, after = F.when(role == name, opening).otherwise(before), F.when(role == name, closing).otherwise(after)
    parts = paths.select("conv_id", "leaf", "place", (role == "assistant").alias("learned"), before.alias("before"),
                         text.alias("text"), after.alias("after"))
    so_far = Window.partitionBy("conv_id", "leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("before") + F.length("text") + F.length("after")
    parts = parts.withColumn("start", F.coalesce(F.sum(size).over(so_far), F.lit(0)) + F.length("before"))
    turns = F.array_sort(F.collect_list(F.struct("place", F.concat("before", "text", "after").alias("part"), "learned",
                                                 "start", F.length("text").alias("size"))))
    return parts.groupBy("conv_id", "leaf").agg(turns.alias("turns")).select(
        "conv_id", "leaf", F.array_join(F.col("turns.part"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(
            t["start"].alias("start"), t["size"].alias("size"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, as an array of (role, text), with control strings in texts restored."""
    quote = lambda mark: r"\Q" + mark + r"\E"
    ways = [quote(a) + "(?:.*?)" + quote(b) for a, b in MARKS.values()] + [quote(OTHER[0]) + "(?:.*?)" + quote(OTHER[2])]
    turn = F.regexp_extract_all(formatted, F.lit("(?s)" + "|".join(ways)), F.lit(0))

    def read(part: Column) -> Column:
        inner = F.substring(part, F.lit(len(OTHER[0]) + 1), F.length(part) - len(OTHER[0]) - len(OTHER[2]))
        at = F.instr(inner, OTHER[1])
        role = F.substring(inner, F.lit(1), at - 1)
        text = F.substring(inner, at + len(OTHER[1]), F.length(inner))
        for name, (opening, closing) in MARKS.items():
            own = part.startswith(opening)
            role = F.when(own, F.lit(name)).otherwise(role)
            text = F.when(own, F.substring(part, F.lit(len(opening) + 1), F.length(part) - len(opening) - len(closing))
                          ).otherwise(text)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turn, read)
