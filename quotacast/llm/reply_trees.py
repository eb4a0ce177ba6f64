"""Chat formatting: pick the best branch of each reply tree and write it as one training conversation.

Messages point to the message they answer. Repeated self-joins double the distance every message can look
back, so a tree of depth d takes log2(d) joins, however wide it is; the same jump tables then list the
messages of the chosen branches. Everything runs on built-in functions.

The template marks turns with control strings. Inside a role or text these strings are escaped by one
backslash, which reading back removes, so no text can end its own turn or open another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotacast.llm.text import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def reply_chains(turns: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: every turn answers the one before it.

    Turns are ordered by turn number, then role and text, missing values first; repeated rows all stay.
    Returns tree_id, message_id (from 0), parent_id, score, role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order) - 1
    return turns.select("conv_id", "role", "text", at.cast("long").alias("message_id")).select(
        F.col("conv_id").alias("tree_id"), "message_id",
        F.when(F.col("message_id") > 0, F.col("message_id") - 1).alias("parent_id"),
        F.lit(0.0).alias("score"), "role", "text",
    )


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.tree_id").eqNullSafe(F.col(f"{b}.tree_id"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the ``branches`` best root-to-leaf paths of each tree.

    A path's score is the mean score of its messages (a missing score counts as 0); ties go to the smaller
    leaf id. Message ids are unique within a tree. A message whose parent is missing from the tree is a root;
    messages that answer each other in a circle have no root and belong to no path. Returns tree_id, branch
    (from 1), message_id and depth (from 0 at the root).
    """
    ids = messages.select("tree_id", "message_id", "parent_id", "score")
    known = ids.select("tree_id", F.col("message_id").alias("parent_id"))
    up = F.when(F.col("b.parent_id").isNotNull(), F.col("a.parent_id"))
    level = stored(
        ids.alias("a")
        .join(known.alias("b"), _same("a", "b") & (F.col("a.parent_id") == F.col("b.parent_id")), "left")
        .select(
            "a.tree_id", "a.message_id", up.alias("up"), F.coalesce("a.score", F.lit(0.0)).alias("total"),
            F.lit(1).cast("long").alias("steps"),
        ),
        "reply-jumps",
    )
    # Only messages with further to look back are joined again; those that have reached their root are done.
    jumps, done = [level.where("up IS NOT NULL")], level.where("up IS NULL")
    largest = ids.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(jumps) - 1) < largest and not jumps[-1].isEmpty():
        level = stored(
            jumps[-1].alias("a")
            .join(jumps[-1].unionByName(done).alias("b"), _same("a", "b") & (F.col("a.up") == F.col("b.message_id")))
            .select(
                "a.tree_id", "a.message_id", F.col("b.up").alias("up"),
                (F.col("a.total") + F.col("b.total")).alias("total"), (F.col("a.steps") + F.col("b.steps")).alias("steps"),
            ),
            "reply-jumps",
        )
        jumps.append(level.where("up IS NOT NULL"))
        done = done.unionByName(level.where("up IS NULL"))
    answered = jumps[0].select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = done.alias("a").join(
        answered.alias("b"), _same("a", "b") & (F.col("a.message_id") == F.col("b.message_id")), "left_anti"
    )
    best = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("steps")).desc(), "message_id")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches).select(
        "tree_id", "branch", "message_id", (F.col("steps") - 1).alias("depth")
    )
    path = stored(chosen, "reply-paths")
    for k in range(len(jumps) - 1, -1, -1):
        above = (
            path.alias("a")
            .join(jumps[k].alias("b"), _same("a", "b") & (F.col("a.message_id") == F.col("b.message_id")))
            .select("a.tree_id", "a.branch", F.col("b.up").alias("message_id"), (F.col("a.depth") - 2**k).alias("depth"))
        )
        path = stored(path.unionByName(above), "reply-paths")
    return path


def escape(text: Column) -> Column:
    """Add a backslash inside every ``<|`` (and ``<\\|``, ``<\\\\|`` ...), so no control string remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: ``escape``, and a line feed as ``<n`` (``<n`` itself gets a backslash)."""
    return F.replace(F.regexp_replace(role, r"<(\\*)([|n])", r"<$1\\$2"), F.lit("\n"), F.lit("<n"))


def unescape_role(role: Column) -> Column:
    """Undo ``escape_role``."""
    return F.regexp_replace(F.replace(role, F.lit("<n"), F.lit("\n")), r"<\\(\\*)([|n])", r"<$1$2")


def format_branches(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen branch: tree_id, branch, formatted and loss_mask.

    ``loss_mask`` lists start (from 1) and length, in characters of ``formatted``, of each text by
    ``learn_from``; control strings and other roles lie outside. Missing roles and texts count as empty.
    """
    messages = stored(messages.select("tree_id", "message_id", "parent_id", "score", "role", "text"), "reply-trees")
    chosen = best_branches(messages, branches).alias("a").join(
        messages.alias("b"), _same("a", "b") & (F.col("a.message_id") == F.col("b.message_id"))
    )
    role, text = F.coalesce("b.role", F.lit("")), F.coalesce("b.text", F.lit(""))
    pieces = chosen.select(
        "a.tree_id", "a.branch", "a.depth", (role == learn_from).alias("learn"),
        F.concat(F.lit(TURN_START), escape_role(role), F.lit("\n")).alias("head"), escape(text).alias("body"),
    ).withColumn("size", F.length("head") + F.length("body") + len(TURN_END))
    before = Window.partitionBy("tree_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.select(
        "tree_id", "branch", "depth", "learn", F.concat("head", "body", F.lit(TURN_END)).alias("piece"),
        (F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length("head") + 1).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    turns = placed.groupBy("tree_id", "branch").agg(
        F.sort_array(F.collect_list(F.struct("depth", "piece", "start", "length", "learn"))).alias("turns")
    )
    mask = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["length"]))
    return turns.select("tree_id", "branch", F.array_join("turns.piece", "").alias("formatted"), mask.alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text, escapes undone."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.length(role) + 2
        text = F.substring(piece, start, F.length(piece) - start + 1 - len(TURN_END))
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def read_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, escapes undone, joined without a separator."""
    return F.array_join(
        F.transform(loss_mask, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), ""
    )
