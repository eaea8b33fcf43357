"""Approximate aggregates that merge across partitions.

Distinct counts use HyperLogLog sketches (Apache DataSketches, ``hll_sketch_agg``). With
``lg_k = 16`` the sketch stays in its exact list mode for small groups, so small counts
are exact, and its relative standard error is about 0.4% for large ones. Sketches are
built per partition and merged, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISTINCT_LG_K = 16


def approx_distinct(c: Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``c``; 0 when all are null."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("bigint")


def approx_quantiles(c: Column, qs: list[float], accuracy: int = 10000) -> Column:
    """Array of approximate quantiles of ``c``, each an actual value of the group.

    The rank error is at most ``n / accuracy`` positions.
    """
    return F.percentile_approx(c, qs, accuracy)
