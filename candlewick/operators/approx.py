"""Approximate aggregates: distinct symbols per date and quantiles of daily values.

HyperLogLog++ sketches and Greenwald-Khanna summaries are mergeable partial
aggregates, so these never gather a group's values into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; well inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
RETURN_QUANTILES = (0.01, 0.5, 0.99)


def active_symbols_daily(bars: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        bars.where(F.col("datetime").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("symbol", rsd).cast("bigint").alias("active_symbols"))
    )


def return_quantiles(daily: DataFrame, qs=RETURN_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per date and quantile q, an approximate cross-sectional quantile of percentage change."""
    per_date = (
        daily.where(F.col("percentage_change").isNotNull())
        .groupBy("date")
        .agg(F.percentile_approx("percentage_change", list(qs), accuracy).alias("v"))
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return per_date.select("date", F.inline(pairs)).select("date", "q", "value")


def volume_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per symbol, approximate median and 95th percentile of daily volume."""
    return (
        daily.where(F.col("volume").isNotNull())
        .groupBy("symbol")
        .agg(F.percentile_approx("volume", [0.5, 0.95], accuracy).alias("p"))
        .select("symbol", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))
    )
