"""Bursts of attention: hours in which a hashtag gets far more tweets than in the day before."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hypewatch.functions.text import hashtags
from hypewatch.operators.tweets import classify_lines
from hypewatch.streaming.sources import EVER, landed_batches, latest_epoch, read_snapshot, run_to_end, with_open_days, write_epoch

HOURS = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("hour", T.LongType()), T.StructField("n", T.LongType()),
                      T.StructField("done", T.BooleanType())])
IDS = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("hour", T.LongType()), T.StructField("id", T.LongType())])
BATCHES = T.StructType([T.StructField("landed_at", T.TimestampType()), T.StructField("batch", T.IntegerType()), T.StructField("latest", T.TimestampType())])


def burst_hours(hours: DataFrame, least: int = 5, times: int = 3) -> DataFrame:
    """The rows (hashtag, hour, n) with at least ``least`` tweets and ``times`` the mean of the 24 hours before."""
    day_before = F.coalesce(F.sum("n").over(Window.partitionBy("hashtag").orderBy("hour").rangeBetween(-24, -1)), F.lit(0))
    return (hours.withColumn("before", day_before).where((F.col("n") >= least) & (F.col("n") * 24 >= F.col("before") * times))
            .select("hashtag", "hour", "n"))


def join_hours(found: DataFrame) -> DataFrame:
    """Adjacent burst hours of a hashtag as one burst: hashtag, burst_start, burst_end, n_tweets."""
    run = F.col("hour") - F.row_number().over(Window.partitionBy("hashtag").orderBy("hour"))
    return (found.withColumn("run", run).groupBy("hashtag", "run").agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("n").alias("n"))
            .select("hashtag", F.timestamp_seconds(F.col("first") * 3600).alias("burst_start"),
                    F.timestamp_seconds((F.col("last") + 1) * 3600).alias("burst_end"), F.col("n").alias("n_tweets")))


def _first_open_hour(batches: DataFrame, days: int) -> int:
    """The first hour that later lines can still change, also those of further files of the newest batch."""
    first = with_open_days(batches, f"{days} days").agg(F.max("open_from")).first()[0]
    return first * 24 if first is not None else EVER * 24


def _counted(ids: DataFrame) -> DataFrame:
    return ids.groupBy("hashtag", "hour").agg(F.count("*").alias("n"))


def stream_attention_bursts(spark: SparkSession, landing: str, output: str, checkpoint: str, days: int = 21,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of every hashtag, kept current as batches land.

    A tweet counts once in its hour, however often it is delivered. Lines are dropped as too late once their day ended
    ``days`` before the latest tweet of the batches that landed earlier, batch by batch even if a trigger takes many.
    Each trigger writes what later ones need, one epoch each: the latest tweet of every batch, the tweet ids of hours
    that could change, burst hours that cannot change any more, and the counts of the day before those that can.
    """
    lines = classify_lines(landed_batches(spark, landing, files_per_trigger)).where(F.col("created_at").isNotNull())
    tweets = lines.select("landed_at", "batch", "created_at", "id", F.when(F.col("reason").isNull(), hashtags(F.col("text"))).alias("hashtags"))
    batches, ids, hours = (f"{output.rstrip('/')}/{name}" for name in ("batches", "ids", "hours"))

    def emit(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        known = read_snapshot(spark, batches, BATCHES, epoch_id - 1)
        latest = known.union(batch.select("landed_at", "batch", "created_at")).groupBy("landed_at", "batch").agg(F.max("latest").alias("latest"))
        write_epoch(latest.coalesce(1), batches, epoch_id)
        landed = read_snapshot(spark, batches, BATCHES, epoch_id)
        start, end = _first_open_hour(known, days), _first_open_hour(landed, days)

        limits = F.broadcast(with_open_days(landed, f"{days} days")).alias("b")
        new = (batch.alias("t").join(limits, F.expr("t.landed_at <=> b.landed_at and t.batch <=> b.batch"))
               .withColumn("hour", F.floor(F.unix_micros("created_at") / 3_600_000_000)).where(F.col("hour") >= F.col("open_from") * 24)
               .select(F.explode("hashtags").alias("hashtag"), "hour", "id"))
        write_epoch(read_snapshot(spark, ids, IDS, epoch_id - 1).union(new).where(F.col("hour") >= start).distinct(), ids, epoch_id)
        batch.unpersist()

        kept = read_snapshot(spark, hours, HOURS, epoch_id - 1)
        counts = kept.where("not done").drop("done").union(_counted(read_snapshot(spark, ids, IDS, epoch_id))).persist()
        over = burst_hours(counts).where(F.col("hour").between(start, end - 1)).withColumn("done", F.lit(True))
        needed = counts.where(F.col("hour").between(end - 24, end - 1)).withColumn("done", F.lit(False))
        write_epoch(kept.where("done").union(over).union(needed), hours, epoch_id)
        counts.unpersist()

    run_to_end(tweets.writeStream.outputMode("append").foreachBatch(emit).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).queryName("attention_bursts").start())
    end, kept = _first_open_hour(latest_epoch(spark, batches, BATCHES), days), latest_epoch(spark, hours, HOURS)
    counts = kept.where("not done").drop("done").union(_counted(latest_epoch(spark, ids, IDS).where(F.col("hour") >= end)))
    return join_hours(kept.where("done").drop("done").union(burst_hours(counts).where(F.col("hour") >= end)))
