"""Stateful streams: tweets per day with event-time windows, per-user daily
counts, and the running ranking of the most active names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hypewatch.functions.dates import utc_day
from hypewatch.operators.rankings import rank_top
from hypewatch.operators.tweets import read_tweet_fields, tweet_objects, usable_tweets
from hypewatch.streaming.sources import (
    landed_batches, latest_epoch, latest_per_key, newest_watermark, open_from, read_log, read_snapshot, run_to_end, with_open_days,
    write_epoch,
)

DAY_COUNTS = T.StructType([T.StructField("day", T.DateType()), T.StructField("n", T.LongType())])
BATCH_DAYS = T.StructType([T.StructField("day", T.DateType()), T.StructField("landed_at", T.TimestampType()),
                           T.StructField("batch", T.IntegerType()), T.StructField("n", T.LongType()),
                           T.StructField("latest", T.TimestampType())])
USER_DAY_COUNTS = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("day", T.DateType()),
                                T.StructField("n", T.LongType())])
RANKING = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("user_name", T.StringType()),
                        T.StructField("n", T.LongType())])


def _close_days(spark: SparkSession, counts: DataFrame, closed: str, first_open: int | None) -> None:
    """Append the days before ``first_open`` to ``closed``, unless they are there."""
    if first_open is not None:
        final = counts.filter(F.unix_date("day") < first_open)
        (final.join(read_log(spark, closed, DAY_COUNTS), "day", "left_anti").coalesce(1)
         .write.mode("append").parquet(closed))


def stream_tweets_per_day(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          lateness: str = "21 days", closed: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Tweet lines per UTC creation day in one-day event-time windows.

    A line is dropped when its day ended ``lateness`` or more before the latest creation
    instant of the batches that landed earlier. The windows are counted per batch, so this rule
    is applied batch by batch even if a trigger takes many; the watermark only evicts the state of
    windows that no later trigger can change. Each trigger puts the counts it changed (update
    mode) in their place among those of the trigger before and writes all to its own epoch folder.
    Days that can no longer change are added to the table ``closed`` at the end of each
    call, each once. Window state lives in the checkpoint, so a restart resumes the counts.
    """
    fields = read_tweet_fields(landed_batches(spark, landing, files_per_trigger), keys=["created_at"]).filter(F.col("created_at").isNotNull())
    counts = (fields.select("created_at", "landed_at", "batch").withWatermark("created_at", lateness)
              .groupBy(F.window("created_at", "1 day"), "landed_at", "batch")
              .agg(F.count(F.lit(1)).alias("n"), F.max("created_at").alias("latest")))

    def emit(batch: DataFrame, epoch_id: int) -> None:
        changed = batch.select(utc_day(F.col("window.start")).alias("day"), "landed_at", "batch", "n", "latest")
        rows = read_snapshot(spark, output, BATCH_DAYS, epoch_id - 1).union(changed)
        # Counts only grow, so the larger one is the newer one.
        newest = rows.groupBy("day", "landed_at", "batch").agg(F.max("n").alias("n"), F.max("latest").alias("latest"))
        write_epoch(newest.coalesce(1), output, epoch_id)

    with newest_watermark(spark):
        run_to_end(counts.writeStream.outputMode("update").foreachBatch(emit)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True)
                   .queryName("tweets_per_day").start())
    rows = latest_epoch(spark, output, BATCH_DAYS)
    batches = with_open_days(rows.groupBy("landed_at", "batch").agg(F.max("latest").alias("latest")), lateness)
    on_time = (rows.alias("r").join(batches.alias("b"), F.expr("r.landed_at <=> b.landed_at and r.batch <=> b.batch"))
               .filter(F.unix_date("day") >= F.col("open_from")))
    result = on_time.groupBy("day").agg(F.sum("n").alias("n"))
    if closed:
        _close_days(spark, result, closed, batches.agg(open_from(F.max("latest"), lateness)).first()[0])
    return result


def stream_user_daily_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Usable tweet lines per (display name, UTC creation day), kept current.

    Update mode: every trigger writes the keys whose counts changed; the
    result is the newest row per key.
    """
    usable = usable_tweets(landed_batches(spark, landing, files_per_trigger)).filter(
        F.col("user_name").isNotNull())
    counts = (usable.groupBy("user_name", utc_day(F.col("created_at")).alias("day"))
              .agg(F.count(F.lit(1)).alias("n")))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda batch, epoch_id: write_epoch(batch, output, epoch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName("user_daily_counts").start())
    run_to_end(query)
    return latest_per_key(spark, output, USER_DAY_COUNTS, ["user_name", "day"])


def stream_top_users(spark: SparkSession, landing: str, output: str, checkpoint: str, k: int = 10,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Ranking of the k names with the most tweet lines, redone every trigger.

    The stream keeps one running count per name (complete mode); after
    each trigger the top k of all counts so far is written as that epoch's
    ranking. The result is the ranking of the newest epoch.
    """
    objects = tweet_objects(landed_batches(spark, landing, files_per_trigger)).filter(
        F.col("user_name").isNotNull())
    counts = objects.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))

    def emit(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(rank_top(batch, "user_name", k), output, epoch_id)

    query = (counts.writeStream.outputMode("complete").foreachBatch(emit)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName("top_users").start())
    run_to_end(query)
    return latest_epoch(spark, output, RANKING)
