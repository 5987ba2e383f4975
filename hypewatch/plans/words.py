"""What the tweets of a day talk about, and in which mood."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypewatch.functions.dates import utc_day
from hypewatch.functions.text import spoken_words
from hypewatch.operators.tweets import usable_tweets
from hypewatch.plans.study import table
from hypewatch.session import materialize

# What people write when they expect a market to do well, and when they fear for it.
HOPEFUL = ("breakout", "bull", "bullish", "gain", "gains", "great", "growth", "high", "hope", "moon", "optimistic", "profit", "rally",
           "record", "recover", "recovery", "reward", "rise", "soar", "steady", "strong", "success", "surge", "up", "win")
WORRIED = ("bear", "bearish", "bubble", "bug", "crash", "decline", "dip", "drop", "fall", "fear", "fraud", "hack", "hacked", "loss",
           "low", "panic", "plunge", "problem", "risk", "scam", "stolen", "volatile", "weak", "worried", "worry")


def _said(spark: SparkSession, root: str) -> DataFrame:
    """``id, day, words`` of every usable line with text."""
    lines = usable_tweets(table(spark, root, "tweet_lines")).where("text is not null")
    return lines.select("id", utc_day(F.col("created_at")).alias("day"), spoken_words(F.col("text")).alias("words"))


def busy_day_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each day's tweets apart from those of all other days.

    A word scores by the tweets of the day that have it, times the logarithm of how much more
    often they have it than tweets of all days. A tweet counts once however often it was
    delivered. Ties go by the word.
    """
    # A line without any word still counts as a tweet of its day; its word is NULL.
    tweets = _said(spark, root).select("id", "day", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word")).distinct()
    counts = materialize(tweets.groupBy("day", "word").agg(F.count("*").alias("a")))
    days = counts.where("word is null").select("day", F.col("a").alias("d"))
    everywhere = counts.groupBy("word").agg(F.sum("a").alias("b"))
    total = days.agg(F.sum("d").alias("t"))
    score = F.col("a") * F.ln(F.col("a").cast("double") * F.col("t") / (F.col("b").cast("double") * F.col("d")))
    scored = (counts.where("word is not null").join(everywhere, "word").join(days, "day").join(F.broadcast(total))
              .select("day", "word", F.col("a").alias("n_tweets"), score.alias("score")).where("score > 0"))
    best = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("day", "rank", "word", "n_tweets", "score")


def tweet_mood_daily(spark: SparkSession, root: str, hopeful=HOPEFUL, worried=WORRIED) -> DataFrame:
    """Is the mood of each day's tweets hopeful or worried, and does it go with the price?

    A tweet is hopeful if it has more hopeful words than worried ones, and worried the other way
    round. ``mood`` is the difference of their shares among the day's tweets, from -1 to 1, and
    ``change`` the price's relative change since the day before. ``r_same_day`` and ``r_next_day``
    correlate the mood of all days with the change on the same day and on the next; they are equal in all rows
    and NULL while there are fewer than two pairs or one side never changes.
    """
    count = lambda words: F.size(F.array_intersect("words", F.array(*map(F.lit, words))))
    # Of a tweet delivered several times, with other words at times, the most hopeful version counts.
    tweets = _said(spark, root).select("id", "day", F.signum(count(hopeful) - count(worried)).alias("mood")).groupBy("id", "day").agg(F.max("mood").alias("mood"))
    moods = tweets.groupBy("day").agg(F.count("*").alias("n_tweets"), F.count_if(F.col("mood") > 0).alias("n_hopeful"),
                                      F.count_if(F.col("mood") < 0).alias("n_worried"), F.avg("mood").alias("mood"))
    prices = materialize(table(spark, root, "price_daily").groupBy("day").agg(F.avg("avg_24h").alias("price")))
    before = prices.select(F.date_add("day", 1).alias("day"), F.col("price").alias("before"))
    changes = prices.join(before, "day").select("day", F.when(F.col("before") > 0, F.col("price") / F.col("before") - 1).alias("change"))
    following = changes.select(F.date_sub("day", 1).alias("day"), F.col("change").alias("next_change"))
    days = materialize(moods.join(prices, "day", "left").join(changes, "day", "left").join(following, "day", "left"))

    def correlation(change):
        mood = F.when(F.col(change).isNotNull(), F.col("mood"))
        return F.when((F.min(mood) < F.max(mood)) & (F.min(change) < F.max(change)), F.corr(mood, F.col(change)))

    overall = days.agg(correlation("change").alias("r_same_day"), correlation("next_change").alias("r_next_day"))
    return days.drop("next_change").join(F.broadcast(overall))
