"""Counting lines per day: news dumps, press releases, raw tweet lines.

Every line counts once. Lines without a day share one NULL-day bucket, so the
counts always sum to the number of lines. Each count is one partial and one
final hash aggregate: the map side combines before the shuffle, so a hot day
(or the bucket) never lands on one task as raw rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypewatch.functions.dates import (
    dmy_date, long_date, shifted_utc_day, utc_day, zone_day,
)
from hypewatch.operators.tweets import read_tweet_fields


def count_by_day(df: DataFrame, day: Column, keep_unparsed: bool = True) -> DataFrame:
    """``(day, n)`` rows; NULL-day lines form one bucket unless dropped."""
    counts = df.select(day.alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    if not keep_unparsed:
        counts = counts.filter(F.col("day").isNotNull())
    return counts


def news_per_day(lines: DataFrame, keep_unparsed: bool = True) -> DataFrame:
    """Date lines of news dumps per day (lines starting like ``July 27, 2016``)."""
    return count_by_day(lines, long_date(F.col("value")), keep_unparsed)


def press_per_day(lines: DataFrame, keep_unparsed: bool = True) -> DataFrame:
    """Press-release date lines per day (whole line a real ``dd/MM/yyyy``)."""
    return count_by_day(lines, dmy_date(F.col("value")), keep_unparsed)


def raw_tweets_per_day(lines: DataFrame, tz: str = "UTC", relabel_hours: int = 0,
                       keep_unparsed: bool = True) -> DataFrame:
    """Raw tweet lines per calendar day of their creation instant.

    ``tz`` picks the calendar. ``relabel_hours`` moves every instant that
    many hours later before taking its UTC date; 4 reproduces counts made by
    relabelling ``+0000`` as US Eastern daylight time on a UTC machine.
    Lines without a readable creation time share the NULL-day bucket.
    """
    fields = read_tweet_fields(lines, keys=["created_at"])
    instant = F.col("created_at")
    if relabel_hours:
        day = shifted_utc_day(instant, relabel_hours)
    else:
        day = zone_day(instant, tz) if tz else utc_day(instant)
    return count_by_day(fields, day, keep_unparsed)


def fill_days(counts: DataFrame, start=None, end=None, values=("n",)) -> DataFrame:
    """Every day from ``start`` to ``end`` (default: the data's own span).

    Days without a row get 0 in each of ``values``; rows outside the span are
    dropped. The calendar is generated from one aggregated row, so its size
    is the number of days, not the number of input rows.
    """
    dated = counts.filter(F.col("day").isNotNull())
    if start is not None and end is not None:
        calendar = counts.sparkSession.range(1).select(
            F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    else:
        bounds = dated.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
        lo = F.lit(start).cast("date") if start is not None else F.col("lo")
        hi = F.lit(end).cast("date") if end is not None else F.col("hi")
        calendar = bounds.select(F.explode(F.sequence(lo, hi)).alias("day"))
    return (calendar.join(dated, "day", "left")
            .select("day", *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v) for v in values]))
