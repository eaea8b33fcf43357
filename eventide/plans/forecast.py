"""Next-hour view forecasts for popular items, from their sliding-window counts.

For a forecast origin ``T`` (a window boundary), an item's recent history is the view
count of each 1-hour window ending at ``T, T - slide, ..., T - (L - 1) * slide``, with
windows holding no view counted as zero. A least-squares line through those ``L``
points, extended to the window ``[T, T + 1 hour)``, is the forecast (never below zero).

Everything is aggregation: the line's sums (n, sum x, sum x^2, sum y, sum xy) come from
the windows that have views; the zero windows add only to sum x and sum x^2, which are
known in closed form. No series is gathered per item, and no windows are materialised
for the zeros. An item is popular when its history windows hold at least ``min_views``
views in total; a view lies in several overlapping windows and counts in each.

By default the origin is the latest one whose target hour is fully inside the data, so
each forecast comes with the actual count of that hour (a backtest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import duration_seconds, instant_from_seconds
from eventide.operators.windows import WINDOW_START, window_counts
from eventide.plans.rankings import views
from eventide.sources.tables import read_table

FORECAST = (
    "itemid STRING, origin TIMESTAMP, target_start TIMESTAMP, target_end TIMESTAMP, historyViews BIGINT, "
    "slope DOUBLE, forecastViews DOUBLE, actualViews BIGINT"
)


def item_view_forecast(
    behavior: DataFrame,
    origin: int | None = None,
    size: str = "1 hour",
    slide: str = "5 minutes",
    history: str = "6 hours",
    min_views: int = 24,
) -> DataFrame:
    """Forecast of each popular item's views in the hour after ``origin`` (epoch seconds)."""
    size_s, slide_s, hist_s = duration_seconds(size), duration_seconds(slide), duration_seconds(history)
    if hist_s % slide_s or size_s % slide_s:
        raise ValueError("the history and window size must be multiples of the slide")
    points = hist_s // slide_s
    counted = views(behavior)
    if origin is None:
        latest = counted.select(F.max("timestamp")).first()[0]
        if latest is None:
            return counted.sparkSession.createDataFrame([], FORECAST)
        origin = (latest + 1 - size_s) - (latest + 1 - size_s) % slide_s
    # Only the hours that the history and the target windows cover are read.
    needed = F.col("timestamp").between(origin - hist_s - size_s, origin + size_s)
    counts = window_counts(counted.where(needed), "timestamp", "itemid", size_s, slide_s, "cnt")
    ends = F.col(WINDOW_START) + F.lit(size_s)
    # x = 0 for the window ending at the origin, -1 for the one a slide earlier, ...
    past = counts.where((ends <= F.lit(origin)) & (ends > F.lit(origin - hist_s))).withColumn(
        "x", ((ends - F.lit(origin)) / F.lit(slide_s)).cast("double")
    )
    sums = past.groupBy("itemid").agg(
        F.sum("cnt").alias("historyViews"),
        F.sum(F.col("cnt") * F.col("x")).alias("sxy"),
    )
    popular = sums.where(F.col("historyViews") >= min_views)
    # Sums over all L points, zeros included: x runs over 0, -1, ..., -(L - 1).
    n = float(points)
    sx = -n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    denom = n * sxx - sx * sx
    sy = F.col("historyViews").cast("double")
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * sy) / F.lit(denom) if denom else F.lit(0.0)
    intercept = (sy - slope * F.lit(sx)) / F.lit(n)
    ahead = float(size_s // slide_s)  # the target window ends one window length after the origin
    target = counts.where(F.col(WINDOW_START) == F.lit(origin)).select("itemid", F.col("cnt").alias("actualViews"))
    fitted = popular.select(
        "itemid",
        "historyViews",
        slope.alias("slope"),
        F.greatest(F.lit(0.0), intercept + slope * F.lit(ahead)).alias("forecastViews"),
    )
    out = fitted.alias("f").join(target.alias("t"), F.col("f.itemid").eqNullSafe(F.col("t.itemid")), "left")
    return out.select(
        F.col("f.itemid").alias("itemid"),
        instant_from_seconds(F.lit(origin)).alias("origin"),
        instant_from_seconds(F.lit(origin)).alias("target_start"),
        instant_from_seconds(F.lit(origin + size_s)).alias("target_end"),
        "historyViews",
        "slope",
        "forecastViews",
        F.coalesce("actualViews", F.lit(0)).cast("bigint").alias("actualViews"),
    )


def item_view_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_view_forecast(read_table(spark, base_dir, "behavior_log"))
