"""Mix sources to target weights by Pareto order sampling, entirely in DataFrame operations.

Each source gets a target number of words. A target above the source's size first gives every
document its certain whole copies; the rest is a sample without replacement. A document's inclusion
probability in it is higher for short documents than for long ones, since one long text repeated
fills much of a mix. It draws a reproducible uniform number, and documents are ranked by the odds of
that number divided by the odds of their inclusion probability. The documents of lowest rank are
taken until their words reach the target, so the sample's size is fixed, not random. A document too
long for what is left is passed over for shorter ones further down.

The cut in the ranking is found by counting words in 4096 slots of the ranking, then in 4096
parts of the slot that holds the cut, then document by document in what is left, so no task
ever orders a whole source. At the end, the documents that bring a source closest to its target may
change sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.lookup import lookup_join
from eventide.session import save_intermediate

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096
HALF_SIZE = 500  # words at which a document's preference is half that of an empty one
PASSES = 2  # times a source's ranking is gone through for documents that still fit, at most
CLOSING_STEPS = 2  # documents of a source that may change sides to close its gap


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_key(source: Column) -> Column:
    """A join key that keeps a missing source apart from every named one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def preference(size: Column) -> Column:
    """How much a document of ``size`` words is preferred within its source, in thousandths.

    Whole numbers, so that their sums are the same in every run.
    """
    return F.floor(F.lit(1000.0 * HALF_SIZE) / (size + F.lit(HALF_SIZE)))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Add ``target`` to the rows of ``sources``: ``share`` of all words, dealt by weight.

    Weights repeat over the sources in code point order, a missing source last. A target stops at
    ``max_copies`` times its source's size and the excess is dealt again by weight. The final
    level (words per unit of weight) is the highest one found when sources are filled in the
    order in which they reach their limits.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_copies))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    words = F.sum("source_size").over(everything) * F.lit(float(share))
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", (words - filled) / open_weight)
        .withColumn("target", F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight")))
        .select(*sources.columns, "target")
    )


def with_rank(docs: DataFrame, targets: DataFrame, id_col: str, max_copies: int, seed: int) -> DataFrame:
    """Join each document's source and add its certain ``whole`` copies and its ``rank`` in (0, 1).

    Weighted by words, the inclusion probabilities average to what the whole copies leave of the target.
    """
    size = F.col("source_size")
    copies = F.when(size > 0, F.col("target") / size).otherwise(F.lit(0.0))
    whole = F.least(F.floor(copies), F.lit(max_copies - 1))
    mean = F.when(size > 0, F.col("preferred") / size).otherwise(F.lit(0.0))
    rest = copies - whole
    own = rest + F.least(rest, 1 - rest) * (preference(F.col("size")) - mean) / 1000
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("chance")))
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    joined = lookup_join(docs, targets, "key").withColumns({"whole": whole, "chance": own})
    return joined.withColumn("rank", odds / (1 + odds)).drop("chance", "preferred")


def _cut(ranked: DataFrame, budget: Column, part: Column) -> DataFrame:
    """Per source, the part of the ranking in which the words reach the budget, or else the last, and the budget left there."""
    parts = ranked.groupBy("key", part.alias("part")).agg(F.sum("size").alias("words"), F.first(budget).alias("budget"))
    before = F.coalesce(
        F.sum("words").over(Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    is_last = F.lead("part").over(Window.partitionBy("key").orderBy("part")).isNull()
    parts = parts.withColumn("before", before).withColumn("is_last", is_last)
    inside = (F.col("before") <= F.col("budget")) & ((F.col("before") + F.col("words") > F.col("budget")) | F.col("is_last"))
    return parts.where(inside).select("key", "part", (F.col("budget") - F.col("before")).alias("left"))


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 7,
) -> DataFrame:
    """One row per source: ``key, source, source_size, target`` and the cuts of its ranking.

    ``docs`` has the columns ``id_col, key, source, size``.
    """
    sources = docs.groupBy("key").agg(
        F.first("source").alias("source"),
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * preference(F.col("size"))).alias("preferred"),
    )
    targets = source_targets(sources, weights, share, max_copies)
    sizes = docs.select(id_col, "key", "size")
    nobody = F.array().cast(f"array<{docs.schema[id_col].dataType.simpleString()}>")
    size = F.col("source_size")
    certain = F.when(size > 0, F.least(F.floor(F.col("target") / size), F.lit(max_copies - 1)) * size).otherwise(F.lit(0))
    plan = targets.select(
        *targets.columns,
        (F.col("target") - certain).alias("gap"),
        F.array().cast("array<struct<size:double,edge:double>>").alias("cuts"),
        nobody.alias("changed"),
    )
    plan = save_intermediate(plan, "mixing-plan")
    steps = [_filled] * PASSES + [_closer] * CLOSING_STEPS
    for step in steps:
        # A source within half a percent of its target is left as it is.
        if plan.where(_is_open()).isEmpty():
            break
        plan = save_intermediate(step(sizes, plan, id_col, max_copies, seed), "mixing-plan")
    return plan


def _is_open() -> Column:
    return F.abs("gap") > F.greatest(F.lit(0.5), F.col("target") / 200)


def _sampled(id_col: str) -> Column:
    """Whether the sample takes a document, given its rank and its source's plan."""
    taken = F.exists("cuts", lambda cut: (F.col("size") <= cut["size"]) & (F.col("rank") <= cut["edge"]))
    return taken != F.coalesce(F.array_contains("changed", F.col(id_col)), F.lit(False))


def _filled(sizes: DataFrame, plan: DataFrame, id_col: str, max_copies: int, seed: int) -> DataFrame:
    """The plan after one pass down each open source's ranking, over the documents that still fit."""
    ranked = with_rank(sizes, plan.where(_is_open()), id_col, max_copies, seed)
    ranked = ranked.where(~_sampled(id_col) & (F.col("size") <= F.col("gap"))).select(id_col, "key", "size", "rank", "gap")
    slot = F.floor(F.col("rank") * SLOTS)
    first = save_intermediate(_cut(ranked, F.col("gap"), slot).withColumnsRenamed({"part": "slot", "left": "left1"}), "cuts")
    near = lookup_join(ranked, first, "key").where(slot == F.col("slot"))
    fine = F.floor(F.col("rank") * SLOTS * SLOTS)
    second = save_intermediate(_cut(near, F.col("left1"), fine).withColumnsRenamed({"part": "fine", "left": "left2"}), "cuts")
    last = lookup_join(near, second, "key").where(fine == F.col("fine"))
    up_to = F.sum("size").over(Window.partitionBy("key").orderBy("rank", id_col).rowsBetween(Window.unboundedPreceding, 0))
    taken = last.withColumn("up_to", up_to).where(F.col("up_to") <= F.col("left2"))
    edge = taken.groupBy("key").agg(F.max("rank").alias("edge"), F.sum("size").alias("words"))
    cuts = second.join(edge, "key", "left").select(
        "key",
        F.coalesce("edge", F.col("fine") / (SLOTS * SLOTS)).alias("edge"),
        (F.col("left2") - F.coalesce("words", F.lit(0))).alias("left"),
    )
    return plan.join(cuts, "key", "left").withColumns({
        "cuts": F.when(F.col("edge").isNull(), F.col("cuts")).otherwise(
            F.array_append("cuts", F.struct(F.col("gap").alias("size"), F.col("edge").alias("edge")))
        ),
        "gap": F.coalesce("left", "gap"),
    }).drop("edge", "left")


def _closer(sizes: DataFrame, plan: DataFrame, id_col: str, max_copies: int, seed: int) -> DataFrame:
    """The plan after one more document of each source has changed sides, where that closes its gap further."""
    added = F.when(_sampled(id_col), -F.col("size")).otherwise(F.col("size"))
    moves = with_rank(sizes, plan.where(_is_open()), id_col, max_copies, seed).withColumn("left", F.col("gap") - added)
    moves = moves.where(F.col(id_col).isNotNull() & (F.abs("left") < F.abs("gap")))
    best = moves.groupBy("key").agg(F.min(F.struct(F.abs("left").alias("off"), F.col(id_col).alias("id"), "left")).alias("best"))
    joined = plan.join(best, "key", "left")
    return joined.withColumns({
        "changed": F.when(F.col("best").isNull(), F.col("changed")).otherwise(F.array_append("changed", F.col("best.id"))),
        "gap": F.coalesce("best.left", "gap"),
    }).drop("best")


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", max_copies: int = 2, seed: int = 7) -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes each document."""
    copies = (F.col("whole") + _sampled(id_col).cast("int")).cast("int")
    ranked = with_rank(docs, plan, id_col, max_copies, seed)
    return ranked.withColumn("copies", copies).drop("whole", "rank", "cuts", "gap", "changed")


def sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id, key, source, size`` of every document: its words, 0 for a null text."""
    source = F.col(source_col).cast("string")
    return docs.select(id_col, source_key(source).alias("key"), source.alias("source"), word_count(F.col(text_col)).alias("size"))


def _draws(plan: dict) -> dict:
    return {name: plan[name] for name in ("max_copies", "seed") if name in plan}


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **plan) -> DataFrame:
    """One row per document: ``id, source, size, source_size, target, copies, taken``.

    Documents without words count 0 and add nothing; a missing source is a source of its own.
    Equal ids get equal draws, so reruns agree and repeated rows are taken alike. An empty table
    gives an empty result. Columns other than the three named are ignored.
    """
    sizes = save_intermediate(sized(docs, id_col, text_col, source_col), "document-sizes")
    mixed = with_copies(sizes.drop("source"), mixing_plan(sizes, id_col, **plan), id_col, **_draws(plan))
    return mixed.select(
        id_col, "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **plan) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it, with their own columns."""
    chosen = mixing_plan(save_intermediate(sized(docs, id_col, text_col, source_col), "document-sizes"), id_col, **plan)
    keyed = docs.select(
        source_key(F.col(source_col)).alias("key"), F.col(id_col), word_count(F.col(text_col)).alias("size"), F.struct(*docs.columns).alias("row")
    )
    taken = with_copies(keyed, chosen, id_col, **_draws(plan))
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed to 150 % of its words, sources weighing 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
