"""Daily counts of news, press releases and raw tweet lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.functions.dates import dmy_date, long_date
from hypewatch.operators.counting import fill_days, raw_tweets_per_day
from hypewatch.operators.quality import dump_report
from hypewatch.plans import study
from hypewatch.plans.study import table


def news_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """News date lines per day; every other line in the NULL-day bucket."""
    return study.news_counts(spark, root)


def press_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Press-release date lines (exactly ``dd/MM/yyyy``) per day, plus the bucket."""
    return study.press_counts(spark, root)


def raw_tweet_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw tweet lines per UTC creation day; unreadable lines in the bucket."""
    return study.tweet_counts(spark, root)


def raw_tweet_daily_counts_relabel(spark: SparkSession, root: str,
                                   hours: int = study.RELABEL_HOURS) -> DataFrame:
    """Raw tweet lines per UTC day of the instant moved ``hours`` later.

    This reproduces counts made by relabelling the ``+0000`` offset as US
    Eastern daylight time on a UTC machine; shifting back gives the UTC count.
    """
    return raw_tweets_per_day(table(spark, root, "tweet_lines"), relabel_hours=hours)


def raw_tweet_daily_counts_in_zone(spark: SparkSession, root: str,
                                   tz: str = study.LOCAL_ZONE) -> DataFrame:
    """Raw tweet lines per calendar day of time zone ``tz``."""
    return raw_tweets_per_day(table(spark, root, "tweet_lines"), tz=tz)


def tweets_daily_with_outages(spark: SparkSession, root: str,
                              outages=study.TWEET_OUTAGES) -> DataFrame:
    """The tweet series the analysis consumes: zero days kept, outages NULL.

    Days run from the first to the last dated count; 0 means collected and
    quiet, NULL means not observed.
    """
    filled = fill_days(study.tweet_counts(spark, root))
    observed = ~F.col("day").isin([F.lit(d).cast("date") for d in outages])
    return filled.select("day", F.when(observed, F.col("n")).alias("n"))


def dump_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Per news and press dump: lines, empty lines, date lines and their span."""
    news = dump_report(table(spark, root, "news_lines"), long_date(F.col("value")), "news")
    press = dump_report(table(spark, root, "press_lines"), dmy_date(F.col("value")), "press")
    return news.unionByName(press)

