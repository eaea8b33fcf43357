"""Connected components of a link table, by alternating star contractions.

Each round points every node at the least node among its neighbours, first for the larger
neighbours and then for the smaller ones, until the links are stars around the least node of
each component. Rounds grow with the logarithm of the longest chain. Links stay distributed
throughout, and each round is written to the shared folder, so a lost executor costs a reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import save_intermediate


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns ``a, b`` of one type, any order).

    ``component`` is the least node reachable. Self links and repeated links do no harm;
    nodes without a link to another node are absent.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    before = None
    while True:
        stars = save_intermediate(stars, "components")
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select("node", F.col("to").alias("component")).union(
                stars.select("to", "to").distinct()
            )
        before = state
        stars = _small_star(_large_star(stars))


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("to", "node"))
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("to")).alias("least"))
    return both.where(F.col("to") > F.col("node")).join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("to").alias("least"))
    moved = stars.join(least, "node").where(F.col("to") > F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(least.select("node", F.col("least").alias("to"))).distinct()
