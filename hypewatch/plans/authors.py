"""Who tweets, how many people that are, and whom others spread."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.functions.dates import utc_day
from hypewatch.functions.text import retweeted_account
from hypewatch.operators import sessions, sketches, stats
from hypewatch.operators.influence import influence
from hypewatch.operators.tweets import read_tweet_fields, usable_tweets
from hypewatch.plans import models, study
from hypewatch.plans.panel import build_daily_panel, report_weeks
from hypewatch.plans.study import table
from hypewatch.session import materialize


def retweet_influence(spark: SparkSession, root: str) -> DataFrame:
    """The accounts that others spread; a retweet by an influential account counts for more.

    Accounts are screen names in lower case; retweets of oneself do not count, and
    each tweet counts once.
    """
    rows = usable_tweets(table(spark, root, "tweet_lines")).select(
        F.lower("screen_name").alias("source"), retweeted_account(F.col("text")).alias("target"), "id")
    edges = materialize(rows.where("target is not null and source != target").groupBy("source", "target")
                        .agg(F.count_distinct("id").alias("weight")))
    retweets = edges.groupBy(F.col("target").alias("account")).agg(F.sum("weight").alias("n_retweets"))
    return (influence(edges).join(retweets, "account", "left")
            .select("account", "influence", F.coalesce("n_retweets", F.lit(0)).cast("bigint").alias("n_retweets")))


def author_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each author's activity, to tell accounts that post around the clock from people."""
    return sessions.author_sessions(usable_tweets(table(spark, root, "tweet_lines")).select("user_id", "id", "created_at"))


def daily_authors(spark: SparkSession, root: str) -> DataFrame:
    """A mergeable summary of each day's authors, to be saved once."""
    return sketches.distinct_by_day(usable_tweets(table(spark, root, "tweet_lines")), utc_day(F.col("created_at")), "user_id")


def authors_over_periods(spark: SparkSession, root: str, saved: DataFrame | None = None) -> DataFrame:
    """About how many different people tweeted in the day, week and month up to each day.

    ``saved`` holds daily summaries (see ``daily_authors``); without it they are made and stored first.
    """
    return sketches.distinct_over_periods(saved if saved is not None else materialize(daily_authors(spark, root)))


def heavy_authors(counts: DataFrame, percent: int) -> DataFrame:
    """``user_id, n_lines`` of the authors of more than ``percent`` in 100 lines; so there are fewer than 100 / percent.

    ``counts`` has the columns user_id and n; lines without an author count in the total.
    """
    total = counts.agg(F.sum("n").alias("total"))
    lines = counts.where("user_id is not null").groupBy("user_id").agg(F.sum("n").alias("n_lines"))
    return lines.join(F.broadcast(total), F.col("n_lines") * 100 > F.col("total") * percent).select("user_id", "n_lines")


def tweet_models_without_heavy_authors(spark: SparkSession, root: str, percent: int = 1, save_authors: str | None = None) -> DataFrame:
    """Do a few accounts that post without pause drive the tweet models?

    Price and transactions are regressed on the daily number of tweet lines, once with all lines
    and once without those of heavy authors. A day on which only heavy authors wrote counts as 0.
    ``save_authors`` is a new folder for the list of heavy authors.
    """
    fields = read_tweet_fields(table(spark, root, "tweet_lines"), keys=["created_at", "user"]).where("created_at is not null")
    counts = materialize(fields.groupBy("user_id", utc_day(F.col("created_at")).alias("day")).agg(F.count("*").alias("n")))
    heavy = materialize(heavy_authors(counts, percent))
    if save_authors:
        heavy.write.parquet(save_authors)
    marked = counts.join(F.broadcast(heavy.select("user_id", F.lit(True).alias("heavy"))), "user_id", "left")
    days = materialize(marked.groupBy("day").agg(F.sum("n").alias("all"), F.sum(F.when(F.col("heavy"), 0).otherwise(F.col("n"))).alias("without_heavy")))
    none = study.news_counts(spark, root).limit(0)
    panel = materialize(build_daily_panel(table(spark, root, "tx_daily"), table(spark, root, "price_daily"), none, none, none,
                                          report_weeks(spark, root).limit(0), none).select("day", "price", "n_transactions").join(days, "day", "left"))
    chosen = [m for m in models.MODELS if m[2] == "n_tweets"]
    versions = [models.model_rows(panel.withColumn("n_tweets", F.col(v)), chosen).withColumn("version", F.lit(v)) for v in ("all", "without_heavy")]
    fits = stats.with_inference(stats.ols_moments(versions[0].union(versions[1]), by=("model", "version")))
    lines = days.agg(F.sum("all").alias("all"), F.sum("without_heavy").alias("without_heavy")).select(
        F.explode(F.create_map(F.lit("all"), "all", F.lit("without_heavy"), "without_heavy")).alias("version", "n_lines"))
    each = lines.select(F.explode(F.array(*[F.lit(m) for m, *_ in chosen])).alias("model"), "version", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))
    return each.join(fits, ["model", "version"], "left").select(
        "model", "version", "n_lines", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "slope", "intercept", "r2",
        F.when((F.col("n") >= 3) & F.col("se_slope").isNotNull(), F.col("p_slope")).alias("p_slope"))
