"""Streams that remember tweets: first deliveries, and tweets that are deleted later."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.operators.tweets import delete_notices, usable_tweets
from hypewatch.plans.tweets import usable_flat
from hypewatch.streaming.sources import landed_batches, run_to_end

DELIVERY = "line_id bigint, landed_at timestamp, id bigint, message string, date string, user_id bigint, user string, followers bigint"
#: As DELIVERY, with numbers that can be NULL as text: pandas would round them.
_PASSED = "line_id bigint, landed bigint, id bigint, message string, date string, user_id string, user string, followers string"
DELETED = "line_id bigint, notice_line_id bigint, id bigint, user_id bigint, landed_at timestamp, notice_landed_at timestamp"


def _append(rows: DataFrame, output: str, checkpoint: str, name: str) -> None:
    run_to_end(rows.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
               .outputMode("append").trigger(availableNow=True).queryName(name).start())


def _first_of(memory: int, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The first line of each id that the state does not know yet; the state then knows it for ``memory`` microseconds."""
    ids, landed = (np.frombuffer(part, np.int64) for part in (state.get if state.exists else (b"", b"")))
    rows = pd.concat(list(frames)).sort_values(["landed", "line_id"]).drop_duplicates("id")
    rows = rows[~rows["id"].isin(ids)]
    ids, landed = np.concatenate([ids, rows["id"].to_numpy()]), np.concatenate([landed, rows["landed"].to_numpy()])
    kept = landed >= landed.max(initial=0) - memory
    state.update((ids[kept].tobytes(), landed[kept].tobytes()))
    yield rows.drop(columns="bucket")


def stream_first_deliveries(spark: SparkSession, landing: str, output: str, checkpoint: str, days: int = 45, buckets: int = 256,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Pass each tweet on once, when it first lands: the earliest line, with its archive fields.

    An id is remembered for ``days`` of landing time after its first line. The ids are dealt over
    ``buckets`` by their hash, and the state of a bucket is a list of ids (16 bytes each), so that a
    trigger handles whole batches instead of one tweet after the other. Choose ``buckets`` so
    that the tweets of a trigger and the ids of all days fit into memory, one bucket at a time; it
    cannot be changed for an existing checkpoint. Rows are only ever appended.
    """
    lines = usable_flat(landed_batches(spark, landing, files_per_trigger))
    rows = lines.select(F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket"), "line_id", F.unix_micros("landed_at").alias("landed"), "id",
                        "message", "date", F.col("user_id").cast("string"), "user", F.col("followers").cast("string"))
    memory = days * 86_400_000_000
    first = rows.groupBy("bucket").applyInPandasWithState(lambda key, frames, state: _first_of(memory, frames, state), _PASSED,
                                                          "ids binary, landed binary", "append", "NoTimeout")
    _append(first.select("line_id", F.timestamp_micros("landed").alias("landed_at"), "id", "message", "date",
                         F.col("user_id").cast("bigint"), "user", F.col("followers").cast("bigint")), output, checkpoint, "first_deliveries")
    return spark.read.schema(DELIVERY).parquet(output)


def stream_deleted_tweets(spark: SparkSession, landing: str, output: str, checkpoint: str, hours: int = 720,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Match each tweet line with the notices that delete it, up to ``hours`` after it landed.

    The stream is read twice, as tweets and as notices, and joined with itself. Batches land in
    order, so tweets are forgotten once no notice can follow in time; a day of tolerance lets batches of the
    same time land in several files.
    """
    tweets = (usable_tweets(landed_batches(spark, landing, files_per_trigger)).select("line_id", "id", "user_id", "landed_at")
              .withWatermark("landed_at", "1 day"))
    notices = (delete_notices(landed_batches(spark, landing, files_per_trigger))
               .select(F.col("line_id").alias("notice_line_id"), F.col("id").alias("deleted"), F.col("landed_at").alias("notice_landed_at"))
               .withWatermark("notice_landed_at", "1 day"))
    in_time = F.expr(f"id = deleted and notice_landed_at >= landed_at and notice_landed_at <= landed_at + interval {hours} hours")
    _append(tweets.join(notices, in_time).select("line_id", "notice_line_id", "id", "user_id", "landed_at", "notice_landed_at"),
            output, checkpoint, "deleted_tweets")
    return spark.read.schema(DELETED).parquet(output)
