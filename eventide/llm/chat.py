"""Chat formatting of reply trees, entirely in DataFrame operations.

Messages point at the message they answer. Self-joins that double their reach each time list
every root-to-leaf path, branches are ranked by score, and each chosen path becomes one
conversation in a marked-up text:

    <|im_start|>role
    text<|im_end|>

Control strings inside a text are escaped reversibly: a run of backslashes between ``<`` and
``|`` grows by one, so an escaped text never holds ``<|``. The positions of the assistant's texts
are kept beside the formatted text as its loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import save_intermediate

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def linear_replies(turns: DataFrame, tree: str = "conv_id", order: str = "turn") -> DataFrame:
    """``tree, node, parent, role, text, score`` of conversations without branches.

    Each row answers the one before it by ``order`` (missing last), then role and text; equal
    rows stay separate turns.
    """
    by = Window.partitionBy(tree).orderBy(F.col(order).asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last())
    node = F.row_number().over(by).cast("bigint")
    return turns.select(F.col(tree).alias("tree"), node.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """``tree, leaf, node, distance`` for every message on every root-to-leaf path.

    ``messages`` has ``tree, node, parent``; ``node`` is unique in its tree. A message whose
    parent is missing from the table is a root. Chains that run in a circle have no root and
    give no path. Each round doubles the distance the joins reach.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    steps = save_intermediate(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up")), "reply-steps")
    leaves = nodes.join(steps.select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    roots = nodes.join(steps, ["tree", "node"], "left_anti").select("tree", "node")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("distance"))
    reach, most = 1, nodes.count()
    while reach <= most and not steps.isEmpty():
        further = paths.join(steps, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), F.col("distance") + reach)
        paths = save_intermediate(paths.union(further), "reply-paths")
        beyond = steps.select("tree", F.col("node").alias("up"), F.col("up").alias("far"))
        steps = save_intermediate(steps.join(beyond, ["tree", "up"]).select("tree", "node", F.col("far").alias("up")), "reply-steps")
        reach *= 2
    rooted = paths.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def format_chats(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, leaf, score, formatted, loss`` for the ``branches`` best paths of each tree.

    ``messages`` has ``tree, node, parent, role, text, score``. A path scores the mean of its
    messages' scores (missing: 0); ties go to the smaller leaf. Null texts and roles count as
    empty. ``loss`` lists the start and length, in characters of ``formatted``, of every
    assistant text. Other columns are ignored.
    """
    paths = reply_paths(messages)
    scored = paths.join(messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "node"])
    best = Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf")
    ranked = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score")).withColumn("place", F.row_number().over(best))
    chosen = ranked.where(F.col("place") <= branches).drop("place")
    role = F.coalesce(F.col("role"), F.lit(""))
    text = escape(F.coalesce(F.col("text"), F.lit("")))
    head = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    turns = messages.select("tree", "node", (role == "assistant").alias("learned"), head.alias("head"), text.alias("text"))
    turns = paths.join(chosen, ["tree", "leaf"]).join(turns, ["tree", "node"])
    piece = F.concat("head", "text", F.lit(END))
    before = Window.partitionBy("tree", "leaf").orderBy(F.col("distance").desc()).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(piece)).over(before), F.lit(0)) + F.length("head")
    turns = turns.select("tree", "leaf", "score", "distance", "learned", piece.alias("piece"), start.alias("start"), F.length("text").alias("length"))
    row = F.struct((-F.col("distance")).alias("at"), "piece", "learned", "start", "length")
    chats = turns.groupBy("tree", "leaf", "score").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    learned = F.filter("turns", lambda t: t["learned"])
    return chats.select(
        "tree",
        "leaf",
        "score",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The ``role, text`` of every turn of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            F.url_decode(F.substring(role, len(START) + 1, 1 << 30)).alias("role"),
            unescape(F.substring(part, F.length(role) + 2, F.lit(1 << 30))).alias("text"),
        )

    return F.transform(parts, turn)


def read_learned(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    cut = lambda span: unescape(F.substring(formatted, (span["start"] + 1).cast("int"), span["length"]))
    return F.array_join(F.transform(loss, cut), "")


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format linear conversations and report what can be read back from the formatted text.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    chats = format_chats(save_intermediate(linear_replies(turns), "replies"))
    read = chats.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def chat_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``conversations`` table, formatted and read back."""
    return chat_digest(spark.read.parquet(f"{folder}/conversations.parquet"))
