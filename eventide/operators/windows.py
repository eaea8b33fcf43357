"""Sliding (hopping) and tumbling window counts, and top-N ranking per window.

Windows are epoch aligned and half open: a window starting at ``s`` holds event times
``s <= t < s + size``; starts are the multiples of ``slide``. Times are integers (epoch
seconds or milliseconds); window starts are returned in the same unit.

A row lies in a row of consecutive windows, its *span*, and equal spans of a key are counted
together first. A key's count changes only where one of its spans begins or ends, so a running
sum over these places gives its *runs*: consecutive windows with the same count. Only spans are
shuffled; the single windows, often over a hundred for each row, are listed from the runs
afterwards, in the task that needs them. Runs are kept within blocks of windows, so a key with
rows at all times is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.lookup import lookup_join
from eventide.session import save_intermediate

WINDOW_START = "w_start"
COUNTED_BLOCKS = 24  # blocks that plain counts take together, as each span cut at a block's end is one more to sort


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def window_spans(
    df: DataFrame, time_col: str, keys: str | Sequence[str], size: int, slide: int, closed: Column | None = None
) -> DataFrame:
    """``keys..., first, last, n``: the rows that lie in the windows starting from ``first`` to ``last``.

    Rows with a null time are ignored. Windows that end at or before ``closed`` are left out (none
    where it is null).
    """
    if size <= 0 or slide <= 0:
        raise ValueError("size and slide must be positive")
    t = F.col(time_col).cast("bigint")
    behind = t - F.lit(size)
    if closed is not None:
        behind = F.greatest(behind, closed - F.lit(size))
    first, last = behind - F.pmod(behind, F.lit(slide)) + F.lit(slide), t - F.pmod(t, F.lit(slide))
    spans = df.where(t.isNotNull()).groupBy(*_cols(keys), first.alias("first"), last.alias("last"))
    return spans.agg(F.count(F.lit(1)).alias("n")).where(F.col("first") <= F.col("last"))


def count_runs(
    spans: DataFrame, keys: str | Sequence[str], size: int, slide: int, count_col: str = "cnt", blocks: int = 1
) -> DataFrame:
    """``keys..., block, first, until, count_col``: the windows starting from ``first`` to before ``until`` that
    hold ``count_col`` rows of a key each; windows without any are left out. ``block`` is the start of the
    stretch of ``blocks`` times ``block_length`` that the run lies in."""
    keys, length = _cols(keys), blocks * block_length(size, slide)
    starts = F.sequence(*[F.col(c) - F.pmod(F.col(c), F.lit(length)) for c in ("first", "last")], F.lit(length).cast("bigint"))
    within = spans.select(*keys, "first", "last", "n", F.explode(starts).alias("block"))
    end = F.col("block") + F.lit(length)
    begins = F.struct(F.greatest("first", "block").alias("first"), F.col("n").alias("change"))
    ends = F.struct((F.col("last") + F.lit(slide)).alias("first"), (-F.col("n")).alias("change"))
    changes = within.select(*keys, "block", F.inline(F.when(F.col("last") + F.lit(slide) < end, F.array(begins, ends)).otherwise(F.array(begins))))
    order = Window.partitionBy(*keys, "block").orderBy("first")
    runs = changes.select(
        *keys,
        "block",
        "first",
        F.coalesce(F.lead("first").over(order), end).alias("until"),
        F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(count_col),
    )
    # Of several changes at one place, only the last has windows before the next.
    return runs.where((F.col("first") < F.col("until")) & (F.col(count_col) > 0))


def block_length(size: int, slide: int) -> int:
    """The time that one block of windows covers: at least ``size``, so that a span meets two blocks at most."""
    return -(-size // slide) * slide


def _windows(runs: DataFrame, slide: int) -> DataFrame:
    """Every single window of ``runs`` as ``w_start``."""
    starts = F.sequence(F.col("first"), F.col("until") - F.lit(slide), F.lit(slide).cast("bigint"))
    return runs.withColumn(WINDOW_START, F.explode(starts)).drop("block", "first", "until")


def window_counts(
    df: DataFrame, time_col: str, keys: str | Sequence[str], size: int, slide: int, count_col: str = "cnt"
) -> DataFrame:
    """Rows per (window start, keys) for every window holding at least one row.

    Rows with a null time are ignored; null keys form their own group. Output columns are
    ``keys..., w_start, count_col`` with ``w_start`` in the unit of ``time_col``.
    """
    return span_window_counts(window_spans(df, time_col, keys, size, slide), keys, size, slide, count_col)


def span_window_counts(spans: DataFrame, keys: str | Sequence[str], size: int, slide: int, count_col: str = "cnt") -> DataFrame:
    """``window_counts`` of rows given as spans; a key may hold a span several times."""
    keys = _cols(keys)
    if slide == size:
        return spans.groupBy(*keys, F.col("first").alias(WINDOW_START)).agg(F.sum("n").alias(count_col))
    return _windows(count_runs(spans, keys, size, slide, count_col, COUNTED_BLOCKS), slide).select(*keys, WINDOW_START, count_col)


def window_floors(
    spans: DataFrame, key: str, size: int, slide: int, n: int, groups: Sequence[str] = ()
) -> DataFrame:
    """``groups..., block, floor``: a count that ``n`` keys or more reach in every window of a block."""
    groups = list(groups)
    runs = count_runs(spans, [*groups, key], size, slide, "floor")
    whole = F.sum(F.col("until") - F.col("first")) == F.lit(block_length(size, slide))
    lowest = runs.groupBy(*groups, key, "block").agg(F.min("floor").alias("floor"), whole.alias("whole")).where("whole")
    ranked = top_n_per_group(lowest, [*groups, "block"], "floor", key, n)
    return ranked.where(F.col("rk") == n).select(*groups, "block", "floor")


def top_n_per_window(
    spans: DataFrame,
    key: str,
    size: int,
    slide: int,
    n: int,
    count_col: str = "cnt",
    groups: Sequence[str] = (),
    floors: DataFrame | None = None,
) -> DataFrame:
    """The ``n`` keys with the most rows in each window, within each of ``groups``, ranked as by ``top_n_per_group``.

    No window ranks a key below its floor, so only the runs that reach it are listed window by window.
    ``floors`` holds the saved ``window_floors``, where the caller removes them afterwards.
    """
    groups = list(groups)
    if floors is None:
        floors = save_intermediate(window_floors(spans, key, size, slide, n, groups), "window-floors")
    runs = count_runs(spans, [*groups, key], size, slide, count_col)
    # A null group finds no floor, so all of its runs are ranked.
    high = lookup_join(runs, floors, [*groups, "block"]).where(F.col("floor").isNull() | (F.col(count_col) >= F.col("floor")))
    return top_n_per_group(_windows(high.drop("floor"), slide), [WINDOW_START, *groups], count_col, key, n)


def top_n_per_group(
    df: DataFrame,
    group_cols: str | Sequence[str],
    score_col: str,
    tie_cols: str | Sequence[str],
    n: int,
    rank_col: str = "rk",
) -> DataFrame:
    """Keep the ``n`` rows with the highest ``score_col`` in each group, numbered 1..n.

    Ties are broken by ``tie_cols`` ascending, nulls first, in binary string order. The
    literal rank filter lets Spark plan a WindowGroupLimit that keeps only the top ``n``
    per group on the map side, before the exchange, so a group with many keys never
    ships them all to one task.
    """
    order: list[Column] = [F.col(score_col).desc()] + [F.col(c).asc_nulls_first() for c in _cols(tie_cols)]
    w = Window.partitionBy(*_cols(group_cols)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(int(n)))
