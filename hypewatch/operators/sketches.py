"""Bounded-error summaries for data too large for exact per-key state.

Both are built-in aggregates whose partial results merge before the shuffle.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, error: float = 0.005,
                  name: str | None = None) -> DataFrame:
    """Keys with frequency at least ``support`` of all non-NULL keys.

    Returns every key whose true count is at least ``support * N`` and none
    below ``(support - error) * N``; ``n_est`` differs from the true count by
    less than ``error / 2 * N``. The frequent-items sketch tracks 16 / ``error``
    keys, whatever their number, and errs by at most 3.5 / tracked * N.
    """
    if not 0 < error < support:
        raise ValueError("error must be above 0 and below support; count exactly with a groupBy")
    tracked, most = math.ceil(16 / error), math.ceil(1 / (support - error)) + 1
    found = df.agg(F.call_function("approx_top_k", F.col(key).cast("string"), F.lit(most), F.lit(max(tracked, most))).alias("top"),
                   F.count(key).alias("total"))
    top = found.select("total", F.inline("top"))
    return (top.filter(F.col("item").isNotNull() & (F.col("count") >= (support - error / 2) * F.col("total")))
            .select(F.col("item").alias(name or key), F.col("count").alias("n_est")))


def approx_distinct_per_key(df: DataFrame, key: str, col: str, rsd: float = 0.01,
                            alias: str = "n_est") -> DataFrame:
    """Estimated distinct ``col`` values per ``key`` (HyperLogLog++, ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(alias))


def distinct_by_day(df: DataFrame, day, col: str, precision: int = 14) -> DataFrame:
    """One row ``(day, sketch)`` a day: a summary of the distinct values of ``col`` that can be merged.

    A sketch holds at most 2^``precision`` small registers, however many values there are,
    and estimates their number with a standard error of about 1 / sqrt(2^``precision``).
    """
    return (df.where(F.col(col).isNotNull()).groupBy(day.alias("day"))
            .agg(F.hll_sketch_agg(col, F.lit(precision)).alias("sketch")))


def distinct_over_periods(sketches: DataFrame, periods=(1, 7, 30)) -> DataFrame:
    """Estimated distinct values over the ``period_days`` that end with each day, from daily sketches alone.

    Every day from the first to the last sketch has a row for each period; ``n_est`` is 0 without any values.
    """
    lengths = F.explode(F.array(*map(F.lit, periods))).alias("period_days")
    span = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", lengths)
    merged = (sketches.select(F.col("day").alias("start"), "sketch", lengths)
              .select("sketch", "period_days", F.explode(F.sequence("start", F.expr("date_add(start, period_days - 1)"))).alias("day"))
              .groupBy("day", "period_days").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_est")))
    return (days.join(merged, ["day", "period_days"], "left")
            .select("day", "period_days", F.coalesce("n_est", F.lit(0)).cast("bigint").alias("n_est")))
