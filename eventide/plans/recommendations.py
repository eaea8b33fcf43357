"""Item recommendations from what users view, keep, put in the cart and buy.

Tastes are learnt as links between items: two items are close when the same users act on both within a
few hours, compared with how often each occurs at all. A user gets the closest neighbours of the
items already acted on, the stronger actions counting more, and popular items where these do not suffice.

Work stays in proportion to the log. An action meets only the few before it, an item keeps a fixed number
of neighbours, and popular items are looked up by rank, as many as the user has seen and a few more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_seconds
from eventide.operators.lookup import lookup_join
from eventide.operators.patterns import with_borders
from eventide.operators.sequence import BUCKET
from eventide.operators.windows import top_n_per_group
from eventide.session import save_intermediate
from eventide.sources.tables import read_table

WEIGHTS = {"pv": 1.0, "fav": 3.0, "cart": 3.0, "buy": 5.0}
STEPS = 5  # an action is compared with so many before it
NEIGHBOURS = 20  # kept for each item
SHRINKAGE = 2.0  # links seen only a few times count less


def actions(behavior: DataFrame) -> DataFrame:
    """``userId, itemid, timestamp, seq, weight`` of the actions that tell a taste, copies of a delivery once."""
    weight = F.coalesce(*[F.when(F.col("behavior") == name, F.lit(w)) for name, w in WEIGHTS.items()])
    known = F.col("userId").isNotNull() & F.col("itemid").isNotNull() & F.col("timestamp").isNotNull() & weight.isNotNull()
    return behavior.where(known).select("userId", "itemid", "timestamp", "seq", weight.alias("weight")).distinct()


def meetings(acted: DataFrame, reach: int, *about: str) -> DataFrame:
    """``one, other``: the items, with their columns ``about``, of two actions of a user that link them."""
    order = Window.partitionBy("userId", BUCKET).orderBy("timestamp", "seq", "itemid")
    item = F.struct("itemid", *about)
    before = F.array(*[F.struct(F.lag(item, k).over(order).alias("item"), F.lag("timestamp", k).over(order).alias("time")) for k in range(1, STEPS + 1)])
    placed = with_borders(acted.select("userId", "itemid", "timestamp", "seq", *about), "timestamp", reach, later=True, reaches=4)
    met = placed.select("_copy", "timestamp", item.alias("one"), before.alias("_before")).where(~F.col("_copy"))
    return met.select("timestamp", "one", F.explode("_before").alias("_p")).where(
        (F.col("timestamp") - F.col("_p.time") < reach) & (F.col("_p.item.itemid") != F.col("one.itemid"))
    ).select("one", F.col("_p.item").alias("other"))


def item_neighbours(acted: DataFrame, near: str = "6 hours", most: int = NEIGHBOURS) -> DataFrame:
    """``itemid, neighbour, closeness``: the ``most`` closest items of each item.

    Two actions of a user link their items when they are less than ``near`` and at most ``STEPS`` actions apart.
    """
    reach = duration_seconds(near)
    ends = meetings(acted, reach).select(F.explode(F.array("one.itemid", "other.itemid")).alias("itemid"))
    alone = save_intermediate(ends.groupBy("itemid").agg(F.count(F.lit(1)).alias("links")), "item-links")
    # The actions carry their items' links, as they are far fewer than the pairs of items.
    met = meetings(lookup_join(acted, alone, "itemid"), reach, "links")
    pair = met.select(
        F.least("one.itemid", "other.itemid").alias("a"), F.greatest("one.itemid", "other.itemid").alias("b"), (F.col("one.links") * F.col("other.links")).alias("links")
    )
    together = pair.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("links").alias("links"))
    closeness = F.col("n") / F.sqrt("links") * F.col("n") / (F.col("n") + SHRINKAGE)
    directions = F.array(*[F.struct(F.col(x).alias("itemid"), F.col(y).alias("neighbour")) for x, y in ("ab", "ba")])
    both = together.select(closeness.alias("closeness"), F.inline(directions))
    return top_n_per_group(both, "itemid", "closeness", "neighbour", most).select("itemid", "neighbour", "closeness")


def liked_items(tastes: DataFrame, near: DataFrame, n: int) -> DataFrame:
    """``userId, itemid, score, rk``: the ``n`` items closest to each user's ``tastes`` that are not among them.

    Each taste goes to its user with all neighbours of its item in one row, and everything else is done there.
    """
    lists = near.groupBy("itemid").agg(F.sort_array(F.collect_list(F.struct("closeness", "neighbour"))).alias("near"))
    # Two plain lists take less room than one of pairs.
    lists = lists.select("itemid", F.col("near.neighbour").alias("items"), F.col("near.closeness").alias("closeness"))
    met = tastes.join(lists, "itemid").select("userId", "liking", "itemid", "items", "closeness").repartition("userId")
    own = F.struct(F.col("itemid").alias("items"), F.lit(None).cast("double").alias("closeness"))
    met = met.select("userId", "liking", F.inline(F.concat(F.array(own), F.arrays_zip("items", "closeness"))).alias("itemid", "closeness"))
    scores = met.groupBy("userId", "itemid").agg(F.sum(F.col("liking") * F.col("closeness")).alias("score"), F.max(F.col("closeness").isNull()).alias("_own"))
    return top_n_per_group(scores.where(~F.col("_own")).drop("_own"), "userId", "score", "itemid", n)


def popular_items(acted: DataFrame, n: int) -> DataFrame:
    """``itemid, place``: the ``n`` items with the greatest weight of actions, placed from 1."""
    first = acted.groupBy("itemid").agg(F.sum("weight").alias("weight")).orderBy(F.desc("weight"), "itemid").limit(n)
    return first.select("itemid", F.row_number().over(Window.orderBy(F.desc("weight"), "itemid")).alias("place"))


def recommend(behavior: DataFrame, n: int = 10) -> DataFrame:
    """``n`` items for every user of the log that the user has not acted on: ``userId, rk, itemid, score, basis``.

    ``basis`` is ``taste`` for neighbours of the user's items, which come first, and ``popular`` for the rest. A
    user whose actions tell no taste gets popular items only. Users get fewer than ``n`` only where no other item is left.
    """
    acted = save_intermediate(actions(behavior), "actions")
    tastes = save_intermediate(acted.groupBy("userId", "itemid").agg(F.log1p(F.sum("weight")).alias("liking")), "tastes")
    near = save_intermediate(item_neighbours(acted), "item-neighbours")
    liked = save_intermediate(liked_items(tastes, near, n), "liked-items")

    # Whoever has fewer gets popular items: among as many as the user has seen and was given, and n more, n are new.
    users = behavior.where(F.col("userId").isNotNull()).select("userId").distinct()
    held = tastes.select("userId", "itemid", F.lit(0).alias("given")).union(liked.select("userId", "itemid", F.lit(1)))
    counts = held.groupBy("userId").agg(F.count(F.lit(1)).alias("held"), F.sum("given").alias("given"))
    short = users.join(counts, "userId", "left").fillna(0, ["held", "given"]).where(F.col("given") < n)
    short = save_intermediate(short, "users-with-few-items")
    most = (short.agg(F.max("held")).first()[0] or 0) + n
    places = short.select("userId", "given", F.explode(F.sequence(F.lit(1), (F.col("held") + n).cast("int"))).alias("place"))
    popular = lookup_join(places, save_intermediate(popular_items(acted, most), "popular-items"), "place").where(F.col("itemid").isNotNull())
    popular = popular.join(held.select("userId", "itemid"), ["userId", "itemid"], "left_anti")
    popular = top_n_per_group(popular.withColumn("_near", -F.col("place")), "userId", "_near", "itemid", n)
    popular = popular.withColumn("rk", F.col("rk") + F.col("given")).where(F.col("rk") <= n)
    columns = ["userId", F.col("rk").cast("int").alias("rk"), "itemid"]
    return liked.select(*columns, "score", F.lit("taste").alias("basis")).union(
        popular.select(*columns, F.lit(0.0), F.lit("popular"))
    )


# Entry point over a folder of raw tables.

def item_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend(read_table(spark, base_dir, "behavior_log"))
