"""Per-row watermarks in arrival order, and the rows they make late.

The watermark of a row is the greatest event time among the rows that arrived before it
(smaller ``seq``), minus the allowed delay. Computing it is a prefix maximum over the
whole table in arrival order. A single ordered window would put every row in one task;
instead rows are cut into ``seq`` ranges (blocks): each block computes its own running
maximum, and a table with one row per block carries the maximum of all earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 250_000  # few enough that a table of millions of rows keeps many tasks busy


def prior_max(
    df: DataFrame, value_col: str, order_col: str = "seq", out: str = "prior_max", rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Add ``out``: the greatest non-null ``value_col`` over rows with a smaller ``order_col``."""
    o = F.col(order_col)
    stats = df.select(F.struct(F.min(o).alias("lo"), F.max(o).alias("hi"), F.count(F.lit(1)).alias("n"))).scalar()
    blocks = F.greatest(F.lit(1), F.ceil(stats["n"] / F.lit(rows_per_block)))
    width = F.greatest(F.lit(1.0), (stats["hi"] - stats["lo"] + F.lit(1)) / blocks)
    with_block = df.withColumn("_blk", F.floor((o - stats["lo"]) / width))
    within = F.max(value_col).over(
        Window.partitionBy("_blk").orderBy(o).rangeBetween(Window.unboundedPreceding, -1)
    )
    local = with_block.withColumn("_in_block", within)
    per_block = with_block.groupBy("_blk").agg(F.max(value_col).alias("_blk_max"))
    # One row per block: ceil(rows / rows_per_block) rows, so a single ordered pass is small.
    earlier = per_block.select(
        "_blk",
        F.max("_blk_max").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    joined = local.join(earlier, "_blk", "left")
    return joined.withColumn(out, F.greatest(F.col("_in_block"), F.col("_before"))).drop("_blk", "_in_block", "_before")


def late_rows(df: DataFrame, time_col: str, delay: int, seq_col: str = "seq", rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Rows whose event time is behind the watermark set by the rows that arrived before
    them, with ``watermark`` and ``lag`` (how far behind) in the unit of ``time_col``."""
    marked = prior_max(df, time_col, seq_col, "_prior", rows_per_block)
    wm = F.col("_prior") - F.lit(delay)
    late = marked.where(F.col(time_col).isNotNull() & (F.col(time_col) < wm))
    return late.withColumn("watermark", wm).withColumn("lag", wm - F.col(time_col)).drop("_prior")


def on_time_rows(df: DataFrame, time_col: str, delay: int, seq_col: str = "seq", rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The complement of ``late_rows``, with the row's watermark in ``watermark``."""
    marked = prior_max(df, time_col, seq_col, "_prior", rows_per_block)
    wm = F.col("_prior") - F.lit(delay)
    keep = F.col(time_col).isNull() | F.col("_prior").isNull() | (F.col(time_col) >= wm)
    return marked.where(keep).withColumn("watermark", wm).drop("_prior")
