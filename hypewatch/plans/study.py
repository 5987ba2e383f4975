"""Parameters of the attention study and the series every job shares.

The defaults describe one study: a tracked coin hashtag, the most active
display name, the days collection of each source began, and the days the
tweet collector was down. Each is a keyword argument of the jobs that use it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.functions.dates import archive_day
from hypewatch.operators.counting import news_per_day, press_per_day, raw_tweets_per_day
from hypewatch.operators.rankings import rank_top
from hypewatch.sources.tables import read_table

HASHTAG = "orecoin"
TRACKED_USER = "OreWire Daily"
NEWS_START = "2014-02-09"
PRESS_START = "2014-01-27"
TWEET_OUTAGES = ("2016-07-02", "2016-07-03")
STREAM_START, STREAM_END = "2016-06-21", "2016-07-31"
SEARCH_REPORT = 1
SECOND_EXPORT = 3
LOCAL_ZONE = "America/New_York"
# Hours a tweet's instant moves when its +0000 offset is relabelled as US
# Eastern daylight time and read back on a UTC machine.
RELABEL_HOURS = 4
# Start of each time plot of the daily panel (None: all days).
PLOT_STARTS = {
    "price": "2010-04-10",
    "n_transactions": None,
    "n_tweets": None,
    "n_news": NEWS_START,
    "n_press": PRESS_START,
    "search_interest": "2011-01-01",
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def news_counts(spark: SparkSession, root: str) -> DataFrame:
    return news_per_day(table(spark, root, "news_lines"))


def press_counts(spark: SparkSession, root: str) -> DataFrame:
    return press_per_day(table(spark, root, "press_lines"))


def tweet_counts(spark: SparkSession, root: str) -> DataFrame:
    return raw_tweets_per_day(table(spark, root, "tweet_lines"))


def archive_with_day(spark: SparkSession, root: str) -> DataFrame:
    """The flat archive with the day cut out of each row's date text."""
    return table(spark, root, "tweet_archive").withColumn("day", archive_day(F.col("date")))


def user_day_counts(archive: DataFrame, key: str = "user") -> DataFrame:
    """Archive rows per ``(key, day)``; the building block of all user series."""
    return (archive.filter(F.col(key).isNotNull())
            .groupBy(key, "day").agg(F.count(F.lit(1)).alias("n")))


def top_names(per_user_day: DataFrame, k: int, key: str = "user") -> DataFrame:
    """``rank, key, n`` of the k keys with the most rows, from per-day counts."""
    totals = per_user_day.groupBy(key).agg(F.sum("n").cast("bigint").alias("n"))
    return rank_top(totals, key, k)


def top_user_series(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Daily counts of the k most active display names (``user, day, n``).

    The archive is aggregated once to ``(user, day)``; the ranking and the
    series both read that aggregate. The k names form a table of at most k
    rows, the only side that is broadcast.
    """
    per = user_day_counts(archive_with_day(spark, root))
    names = top_names(per, k).select("user")
    return per.join(F.broadcast(names), "user", "left_semi").select("user", "day", "n")

