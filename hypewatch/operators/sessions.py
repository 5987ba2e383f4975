"""Sessions of activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypewatch.session import materialize

HOUR = 3_600_000_000


def author_sessions(tweets: DataFrame) -> DataFrame:
    """user_id, session_start, session_end and n_tweets (distinct ids) of each session.

    ``tweets`` has columns user_id, id and created_at. A session ends where more than an hour
    passes without a tweet. Tweets of one clock hour are therefore always in one session, so
    they are summed up first: what is sorted for an author is at most a row an hour, however
    much the author writes.
    """
    micros = F.unix_micros("created_at")
    ids = materialize(tweets.where("user_id is not null and created_at is not null")
                      .groupBy("user_id", F.floor(micros / HOUR).alias("hour"), "id").agg(F.min(micros).alias("first"), F.max(micros).alias("last")))
    hours = ids.groupBy("user_id", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("hour")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > HOUR, F.lit(True))
    starts = (hours.withColumn("opens", F.when(opens, F.col("first")))
              .select("user_id", "hour", F.last("opens", ignorenulls=True).over(order).alias("start")))
    return (ids.join(starts, ["user_id", "hour"]).groupBy("user_id", "start")
            .agg(F.max("last").alias("end"), F.count_distinct("id").alias("n_tweets"))
            .select("user_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "n_tweets"))
