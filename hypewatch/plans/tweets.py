"""Jobs over landed tweet lines and the flat tweet archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.functions.dates import created_instant, utc_day
from hypewatch.functions.text import has_hashtag, retweeted_account
from hypewatch.operators import quality, rankings, sketches
from hypewatch.operators.counting import fill_days
from hypewatch.operators.tweets import (
    classify_lines, consolidate_lines, deleted_ids, filter_user, hashtag_lines, quarantined_lines,
    read_tweet_fields, tweet_details as details_of, tweet_objects, usable_tweets,
)
from hypewatch.plans import study
from hypewatch.plans.study import archive_with_day, table, user_day_counts


def _lines(spark, root):
    return table(spark, root, "tweet_lines")


def _archive(spark, root):
    return table(spark, root, "tweet_archive")


# --- landed lines ---------------------------------------------------------

def consolidate_tweet_batches(spark: SparkSession, root: str) -> DataFrame:
    """All landed batches as one flat archive of six fields; duplicates kept."""
    return consolidate_lines(_lines(spark, root))


def tweet_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every line that is not a usable tweet, with the first failing reason."""
    return quarantined_lines(_lines(spark, root))


def batch_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: lines, usable, quarantined, re-delivered and late lines."""
    return quality.batch_report(classify_lines(_lines(spark, root)))


def late_tweet_lines(spark: SparkSession, root: str) -> DataFrame:
    """Usable lines that landed more than 72 hours after creation."""
    return quality.late_lines(usable_tweets(_lines(spark, root)))


def hashtag_tweets(spark: SparkSession, root: str, tag: str = study.HASHTAG) -> DataFrame:
    """Tweet lines carrying ``#tag`` as a whole tag in any letter case."""
    return hashtag_lines(_lines(spark, root), tag).select(
        "line_id", "id", "created_at", "user_name", "text")


def tweet_details(spark: SparkSession, root: str) -> DataFrame:
    """Per tweet line: creation time, screen name, text, latitude, longitude."""
    return details_of(read_tweet_fields(_lines(spark, root)))


def collection_span(spark: SparkSession, root: str, tag: str = study.HASHTAG) -> DataFrame:
    """Lines, distinct tweets, first and last creation time and smallest id."""
    rows = hashtag_lines(_lines(spark, root), tag)
    return rows.agg(F.count(F.lit(1)).alias("n_lines"),
                    F.count_distinct("id").alias("n_tweets"),
                    F.min("created_at").alias("first_created"),
                    F.max("created_at").alias("last_created"),
                    F.min("id").alias("min_id"))


def tweet_page_by_id(spark: SparkSession, root: str, max_id=None, n: int = 1000,
                     tag: str = study.HASHTAG) -> DataFrame:
    """One page of the id-cursor search and the next cursor."""
    return rankings.page_by_id(hashtag_lines(_lines(spark, root), tag), max_id=max_id, n=n)


def page_through_tweets(spark: SparkSession, root: str, n: int = 1000, limit: int = 1_000_000,
                        tag: str = study.HASHTAG) -> DataFrame:
    """Page number of every collected id when paging the search to ``limit`` ids."""
    return rankings.page_through(hashtag_lines(_lines(spark, root), tag), n=n, limit=limit)


def top_retweeted(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most retweeted tweets with text, author and retweet count."""
    return rankings.top_retweeted(tweet_objects(_lines(spark, root)), k)


def top_raw_authors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Display names with the most landed tweet lines (re-deliveries count)."""
    return rankings.top_by_count(tweet_objects(_lines(spark, root)), "user_name", k)


def hashtag_daily_counts(spark: SparkSession, root: str, tag: str = study.HASHTAG,
                         start=study.STREAM_START, end=study.STREAM_END) -> DataFrame:
    """Distinct tagged tweets and their lines per UTC day, zero days kept."""
    rows = hashtag_lines(_lines(spark, root), tag).filter(F.col("created_at").isNotNull())
    per_day = (rows.withColumn("day", utc_day(F.col("created_at")))
               .filter(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
               .groupBy("day")
               .agg(F.count_distinct("id").alias("n_tweets"), F.count(F.lit(1)).alias("n_lines")))
    return fill_days(per_day, start, end, values=("n_tweets", "n_lines"))


def hashtag_top_authors(spark: SparkSession, root: str, k: int = 10, tag: str = study.HASHTAG) -> DataFrame:
    """Names with the most distinct tagged tweets (name of each id's first line)."""
    per_id = rankings.first_line_per_id(hashtag_lines(_lines(spark, root), tag), "user_name")
    return rankings.top_by_count(per_id, "user_name", k)


# --- the flat archive -----------------------------------------------------

def user_timestamp_counts(spark: SparkSession, root: str, name: str = study.TRACKED_USER) -> DataFrame:
    """Rows of one display name per exact creation text, newest text first."""
    return rankings.user_timestamp_counts(_archive(spark, root), name)


def user_daily_tweet_counts(spark: SparkSession, root: str, name: str = study.TRACKED_USER) -> DataFrame:
    """Daily rows of one display name (NULL day when the text is not a date)."""
    rows = filter_user(archive_with_day(spark, root), name)
    return (rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("user"), "day", "n"))


def top_users_ranking(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k display names with the most archive rows."""
    return rankings.top_by_count(_archive(spark, root), "user", k)


def top_user_daily_series(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Daily counts of each of the k most active display names."""
    return study.top_user_series(spark, root, k)


def all_user_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of every display name in the archive."""
    return user_day_counts(archive_with_day(spark, root)).select("user", "day", "n")


def user_daily_counts_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts per user id, so accounts sharing a name stay apart."""
    return user_day_counts(archive_with_day(spark, root), key="user_id").select("user_id", "day", "n")


def top_users_by_id(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k user ids with the most archive rows."""
    return rankings.top_by_count(_archive(spark, root), "user_id", k)


def tweets_per_day_filled(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows per day over the archive's span, zero days shown."""
    rows = archive_with_day(spark, root).filter(F.col("day").isNotNull())
    return fill_days(rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")))


def archive_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids stored on two or more archive rows and their number of versions."""
    return quality.duplicate_ids(_archive(spark, root))


def display_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Display names shared by several user ids."""
    return quality.name_collisions(_archive(spark, root))


# --- archive and batches together -----------------------------------------

def usable_flat(lines: DataFrame) -> DataFrame:
    """Usable lines as archive rows plus ``landed_at`` and ``line_id``."""
    usable = usable_tweets(lines)
    return usable.select(
        "id", F.col("text").alias("message"), F.col("created_text").alias("date"), "user_id",
        F.col("user_name").alias("user"), "followers", "landed_at", "line_id")


def archive_upsert_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Archive merged with all batches by id, each tweet in its latest version."""
    return quality.latest_versions(usable_flat(_lines(spark, root)), _archive(spark, root))


def archive_without_deleted_tweets(spark: SparkSession, root: str) -> DataFrame:
    """The merged archive without the tweets that delete notices of the stream name.

    A notice counts whether it landed before or after the tweet.
    """
    return archive_upsert_by_id(spark, root).join(deleted_ids(_lines(spark, root)), "id", "left_anti")


def top_users_all_sources(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Most active names over archive and batches, each tweet counted once."""
    latest = archive_upsert_by_id(spark, root)
    return rankings.top_by_count(latest, "user", k)


def tweet_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once, their delivery span and follower changes."""
    return quality.redeliveries(usable_tweets(_lines(spark, root)), _archive(spark, root))


def tweet_history_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tweets per UTC day over archive and batches, each id once.

    An id counts on the day of its earliest readable instant. One aggregate
    by id, one by day, then the calendar fill.
    """
    lines = usable_tweets(_lines(spark, root)).select("id", "created_at", F.lit(0).alias("a"))
    rows = (_archive(spark, root).filter(F.col("id").isNotNull())
            .select("id", created_instant(F.col("date")).alias("created_at"), F.lit(1).alias("a"))
            .filter(F.col("created_at").isNotNull()))
    per_id = (lines.unionByName(rows).groupBy("id")
              .agg(F.min("created_at").alias("first"), F.max("a").alias("in_archive")))
    per_day = (per_id.groupBy(utc_day(F.col("first")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n_tweets"), F.sum("in_archive").alias("n_from_archive")))
    return fill_days(per_day, values=("n_tweets", "n_from_archive"))



# --- bounded-error summaries ----------------------------------------------

def approx_top_users(spark: SparkSession, root: str, support: float = 0.01,
                     error: float = 0.005) -> DataFrame:
    """Heavy-hitter display names of the raw stream with bounded-error counts."""
    return sketches.heavy_hitters(tweet_objects(_lines(spark, root)), "user_name",
                                  support=support, error=error)


def approx_distinct_tweets_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tweets per UTC creation day despite re-deliveries."""
    usable = usable_tweets(_lines(spark, root)).withColumn("day", utc_day(F.col("created_at")))
    return sketches.approx_distinct_per_key(usable, "day", "id", rsd)


def hashtag_share_daily(spark: SparkSession, root: str, tag: str = study.HASHTAG) -> DataFrame:
    """Per UTC day: usable lines, those carrying ``#tag``, and their share."""
    tagged = F.coalesce(has_hashtag(F.col("text"), tag), F.lit(False))
    return (usable_tweets(_lines(spark, root)).groupBy(utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(tagged).alias("n_tagged"))
            .withColumn("share", F.col("n_tagged") / F.col("n_lines")))


def retweeted_accounts(spark: SparkSession, root: str) -> DataFrame:
    """How often, by how many users and when each account was retweeted.

    Freshly streamed tweets carry no retweet counts, so the retweets themselves
    (text starting with ``RT @name:``) are counted, each id once.
    """
    return (usable_tweets(_lines(spark, root)).withColumn("account", retweeted_account(F.col("text"))).filter(F.col("account").isNotNull())
            .groupBy("account")
            .agg(F.count_distinct("id").alias("n_retweets"), F.count_distinct("user_id").alias("n_users"),
                 F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created")))


def tweet_reach_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: authors, and the sum of their followers (each author's largest count that day)."""
    authors = (usable_tweets(_lines(spark, root)).filter(F.col("user_id").isNotNull())
               .groupBy(utc_day(F.col("created_at")).alias("day"), "user_id")
               .agg(F.coalesce(F.max("followers"), F.lit(0)).alias("followers")))
    return authors.groupBy("day").agg(F.count(F.lit(1)).alias("n_authors"), F.sum("followers").alias("reach"))
