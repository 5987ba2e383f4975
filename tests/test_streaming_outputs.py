import datetime as dt
import json
import os

from hypewatch.schemas import TWEET_LINES
from hypewatch.streaming.counts import stream_tweets_per_day


def test_lines_behind_the_newest_watermark_are_dropped(spark, out_dir):
    # Made-up batches: the second moves the watermark past the day of the others.
    landing, run = os.path.join(out_dir, "landing"), [os.path.join(out_dir, x) for x in ("out", "checkpoint")]
    os.makedirs(landing)

    def land(i, day):
        value = json.dumps({"id": i, "created_at": f"Fri Jul {day:02d} 12:00:00 +0000 2016"})
        part = os.path.join(out_dir, f"part-{i}")
        spark.createDataFrame([(i, i, 1, dt.datetime(2016, 7, 31), value)], TWEET_LINES).coalesce(1).write.parquet(part)
        file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.rename(os.path.join(part, file), os.path.join(landing, f"{i}.parquet"))
        os.utime(os.path.join(landing, f"{i}.parquet"), (10**9 + i, 10**9 + i))

    for i, day in enumerate([1, 30, 1]):
        land(i, day)
    closed = os.path.join(out_dir, "closed")
    first = {r.day.day: r.n for r in stream_tweets_per_day(spark, landing, *run, closed=closed).collect()}
    land(3, 1)
    again = {r.day.day: r.n for r in stream_tweets_per_day(spark, landing, *run, closed=closed).collect()}
    assert first == again == {1: 1, 30: 1}
    assert [(r.day.day, r.n) for r in spark.read.parquet(closed).collect()] == [(1, 1)]
