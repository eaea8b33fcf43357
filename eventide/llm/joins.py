"""Joins of documents with smaller tables of ids or keys, and bounds for what is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.lookup import MAX_BROADCAST_ROWS
from eventide.session import save_intermediate


def bounded_join(facts: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join that broadcasts ``small`` up to a counted bound and shuffles both sides beyond it."""
    return facts.join(F.broadcast(small) if small.count() <= MAX_BROADCAST_ROWS else small, key, how)


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``rejected``, all columns as they were."""
    return bounded_join(docs, save_intermediate(rejected.select(key), "rejected"), key, "left_anti").select(*docs.columns)


def common_from(counts: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` rows reach with their ``n``."""
    sizes = {r["power"]: r["rows"] for r in counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    power = max(sizes, default=0) + 1
    while power and sizes.get(power - 1, 0) <= most:
        power -= 1
        most -= sizes.get(power, 0)
    return 2**power
