"""Chat transcripts for training from trees of replies.

A transcript marks every turn with control strings. The same strings inside a
message are escaped by one backslash, so a message cannot open or close a turn
and every text can be read back unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
_LINE_IN_ROLE = "<|n|>"


def escape(text: Column) -> Column:
    """Adds a backslash after the ``<`` of every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(leaf, node, up) for every message ``up`` replies above a leaf.

    ``messages`` has node and parent, both comparable. Each self-join doubles the
    distance that pointers towards the root reach, so a thread of n messages takes
    log2(n) joins, and the rows made are exactly those of the paths. Messages that
    hang from a cycle of replies never reach a root and have no path."""
    nodes = messages.select("node")
    jump = stored(messages.join(nodes.withColumnRenamed("node", "parent"), "parent")
                  .select("node", F.col("parent").alias("above")).where("node <> above"), "reply_jumps")
    answered = jump.select(F.col("above").alias("node")).distinct()
    paths = stored(nodes.join(answered, "node", "left_anti")
                   .select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")), "reply_paths")
    roots = nodes.join(jump, "node", "left_anti")
    reach, most = 1, messages.count()
    while reach <= most and not jump.isEmpty():
        paths = stored(paths.union(paths.join(jump, "node")
                                   .select("leaf", F.col("above").alias("node"), F.col("up") + reach)), "reply_paths")
        further = jump.withColumnRenamed("above", "middle").join(
            jump.select(F.col("node").alias("middle"), "above"), "middle")
        jump = stored(further.select("node", "above"), "reply_jumps")
        reach *= 2
    whole = paths.join(roots, "node", "left_semi").select("leaf")
    return paths.join(whole, "leaf", "left_semi")


def format_replies(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One transcript per chosen branch: tree, branch (rank from 1), score,
    n_turns, formatted, and loss_spans, the (start, length) in code points of every
    assistant text in it.

    ``messages`` has tree, message, parent (null for a first message), role, text
    and score. Every path from a first message to one without replies is a branch.
    Branches of a tree are ranked by their mean score, ties by the last message's
    key; ``branches`` keeps that many of them, None keeps all.

    Null roles and texts count as empty and null scores as 0. A message whose
    parent is missing starts a tree of its own; of repeated keys (tree, message)
    one row counts. Replies in a cycle have no first message and are left out.
    Other columns are ignored; an empty table gives an empty result."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = escape(F.coalesce(F.col("text").cast("string"), F.lit("")))
    head = F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit("\n"), F.lit(_LINE_IN_ROLE)), F.lit("\n"))
    rows = (messages.select(F.struct("tree", "message").alias("node"),
                            F.when(F.col("parent").isNotNull(), F.struct("tree", F.col("parent").alias("message"))).alias("parent"),
                            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
                            head.alias("head"), text.alias("body"), (role == "assistant").alias("learn"))
            .dropDuplicates(["node"]))
    paths = reply_paths(rows.select("node", "parent"))
    turns = F.array_sort(F.collect_list(F.struct(-F.col("up"), "head", "body", "learn")))
    branch = (paths.join(rows.drop("parent"), "node").groupBy("leaf")
              .agg(F.avg("score").alias("score"), turns.alias("turns"))
              .withColumn("tree", F.col("leaf.tree")))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.col("leaf.message"))
    ranks = branch.select("leaf", "tree", "score").withColumn("branch", F.row_number().over(order))
    if branches is not None:
        ranks = ranks.where(F.col("branch") <= branches)
    parts = F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(TURN_END + "\n")))
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t.head) + F.length(t.body) + len(TURN_END) + 1).alias("at"),
            F.when(t.learn, F.concat(s.spans, F.array(F.struct((s["at"] + F.length(t.head)).alias("start"),
                                                               F.length(t.body).alias("length")))))
            .otherwise(s.spans).alias("spans")), lambda s: s.spans)
    return (branch.drop("tree", "score").join(ranks, "leaf")
            .select("tree", "branch", "score", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join(parts, "").alias("formatted"), spans.alias("loss_spans")))


def best_branches(messages: DataFrame) -> DataFrame:
    """The plain transcript of every reply tree's best branch: root_id, leaf_id, messages, transcript.

    ``messages`` has message_id, parent_id (null for a root), role, text and score. From
    the root on, the branch takes the reply with the highest score each time (null ranks
    lowest, ties go to the smallest id) until there is none. A transcript has a line
    ``role: text`` per message, texts unchanged, null as empty.

    Of repeated ids one row counts. Messages that no root leads to, because a parent is
    missing or replies run in a circle, are left out; an empty table gives an empty
    result. Replies are ranked by a grouped maximum, which is combined before the shuffle,
    so a message may have any number of them; with only the best reply of each message
    left, the paths together are no longer than the table."""
    rows = messages.dropDuplicates(["message_id"])
    best = (rows.where("parent_id is not null and parent_id <> message_id").groupBy("parent_id")
            .agg(F.max_by("message_id", F.struct(F.col("score").isNotNull(), "score", -F.col("message_id"))).alias("node"))
            .withColumnRenamed("parent_id", "parent"))
    links = stored(rows.select(F.col("message_id").alias("node"), F.col("parent_id").isNull().alias("root")).join(best, "node", "left"), "best_replies")
    paths = reply_paths(links.select("node", "parent"))
    lines = rows.select(F.col("message_id").alias("node"), F.concat(
        F.coalesce("role", F.lit("")), F.lit(": "), F.coalesce("text", F.lit("")), F.lit("\n")).alias("line"))
    turns = F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("place"), "node", "root", "line")))
    return (paths.join(links.select("node", "root"), "node").join(lines, "node").groupBy("leaf").agg(turns.alias("turns"))
            .where(F.col("turns")[0]["root"])
            .select(F.col("turns")[0]["node"].alias("root_id"), F.col("leaf").alias("leaf_id"), F.size("turns").cast("long").alias("messages"),
                    F.array_join(F.col("turns.line"), "").alias("transcript")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a transcript, as they were before formatting."""
    marked = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(marked, 2, F.size(marked)), lambda t: F.struct(
        unescape(F.replace(F.substring_index(t, "\n", 1), F.lit(_LINE_IN_ROLE), F.lit("\n"))).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1,
                          F.length(t) - F.locate("\n", t) - len(TURN_END) - 1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting, nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length))), "")


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees in which every row answers the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message"))
            .select(F.col("conv_id").alias("tree"), "message",
                    F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text",
                    F.lit(0.0).alias("score")))


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reports, per conversation, digests of what reads back from the transcript."""
    back = (format_replies(linear_messages(conversations))
            .withColumn("turns", F.transform(read_turns(F.col("formatted")),
                                             lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
            .withColumn("learned", read_loss_text(F.col("formatted"), F.col("loss_spans"))))
    return back.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
