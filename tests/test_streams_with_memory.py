"""Streams that remember tweets, on batches made up here, against what a single pass over all lines gives."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest

from hypewatch.schemas import TWEET_LINES
from hypewatch.streaming.bursts import stream_attention_bursts
from hypewatch.streaming.counts import stream_top_users, stream_tweets_per_day, stream_user_daily_counts
from hypewatch.streaming.matching import stream_deleted_tweets, stream_first_deliveries

START = dt.datetime(2016, 6, 20)
BIG = 750_000_000_000_000_001  # ids above 2^53, next to each other


def tweet(number, created=START, text="", user=None, **more):
    return json.dumps({"created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"), "id": BIG + number, "text": text,
                       "user": {"id": user, "name": "n"}, **more})


def notice(number):
    return json.dumps({"delete": {"status": {"id": BIG + number}}})


@pytest.fixture
def landing(spark, tmp_path):
    """A function that lands batches (landed_at, lines), in several files if asked; lines get ascending ids."""
    folder, state = str(tmp_path / "landing"), {"lines": 0, "files": 0}
    os.makedirs(folder)

    def land(batches, files=1):
        rows = []
        for batch, (landed, lines) in enumerate(batches):
            mine = [(state["lines"] + i, batch, i, landed, line) for i, line in enumerate(lines)]
            state["lines"] += len(mine)
            rows += mine
            for part in range(files):
                state["files"] += 1
                written = str(tmp_path / f"part-{state['files']}")
                spark.createDataFrame(mine[len(mine) * part // files:len(mine) * (part + 1) // files], TWEET_LINES).coalesce(1).write.parquet(written)
                target = os.path.join(folder, f"{state['files']}.parquet")
                os.rename(os.path.join(written, next(f for f in os.listdir(written) if f.endswith(".parquet"))), target)
                os.utime(target, (10**9 + state["files"], 10**9 + state["files"]))
        return rows
    land.folder = folder
    return land


def test_each_tweet_passes_once(spark, tmp_path, landing):
    pick = random.Random(1)
    def batch(i):
        lines = [tweet(pick.randrange(60), user=None if pick.random() < 0.3 else BIG + pick.randrange(9), text=f"t{i}") for _ in range(25)]
        return START + dt.timedelta(days=2 * i), [*lines, "", "no tweet", notice(3)]
    args = [str(tmp_path / x) for x in ("out", "checkpoint")]
    rows = landing([batch(i) for i in range(4)], files=2)
    half = stream_first_deliveries(spark, landing.folder, *args, buckets=4, files_per_trigger=3).count()
    rows += landing([batch(i) for i in range(4, 7)])
    got = stream_first_deliveries(spark, landing.folder, *args, buckets=4, files_per_trigger=2)
    want = {}
    for line_id, _, _, landed, value in rows:
        if value.startswith('{"created_at"'):
            one = json.loads(value)
            want.setdefault(one["id"], (line_id, landed, one["id"], one["text"], one["created_at"], one["user"]["id"], "n", None))
    assert 0 < half < got.count() and sorted(map(tuple, got.collect())) == sorted(want.values())


def test_first_deliveries_are_forgotten_in_time(spark, tmp_path, landing):
    landing([(START + dt.timedelta(days=d), [tweet(1), tweet(d)]) for d in (0, 45, 100, 101)])
    got = stream_first_deliveries(spark, landing.folder, str(tmp_path / "out"), str(tmp_path / "checkpoint"), buckets=1, files_per_trigger=1)
    assert sorted((r.id - BIG, (r.landed_at - START).days) for r in got.collect()) == [(0, 0), (1, 0), (1, 101), (45, 45), (100, 100), (101, 101)]


def test_deleted_tweets_match_later_notices(spark, tmp_path, landing):
    pick = random.Random(5)
    days = [0, 1, 1, 10, 29, 30, 31, 45, 80]
    batches = [(START + dt.timedelta(days=d), [x for _ in range(8) for x in (tweet(pick.randrange(12), user=7), notice(pick.randrange(12)))]) for d in days]
    args = [str(tmp_path / x) for x in ("out", "checkpoint")]
    rows = landing(batches[:5], files=2)
    first = stream_deleted_tweets(spark, landing.folder, *args, files_per_trigger=1).count()
    rows += landing(batches[5:])
    got = stream_deleted_tweets(spark, landing.folder, *args, files_per_trigger=3)
    tweets = [(line, json.loads(v)["id"], at) for line, _, _, at, v in rows if "created_at" in v]
    notices = [(line, json.loads(v)["delete"]["status"]["id"], at) for line, _, _, at, v in rows if "delete" in v]
    want = [(a, b, i, 7, t, u) for a, i, t in tweets for b, j, u in notices if i == j and t <= u <= t + dt.timedelta(days=30)]
    assert 0 < first < got.count() and sorted(map(tuple, got.collect())) == sorted(want)


def bursts(rows):
    """Batch after batch: late days are dropped, then every hour is judged."""
    ids, latest, now = defaultdict(set), None, None
    for _, batch, _, _, value in rows:
        if batch != now:
            now, limit = batch, latest and latest - dt.timedelta(days=21)
        one = json.loads(value)
        created = dt.datetime.strptime(one["created_at"], "%a %b %d %H:%M:%S +0000 %Y")
        if limit is None or dt.datetime.combine(created.date() + dt.timedelta(1), dt.time()) > limit:
            for tag in one["text"].lower().split():
                ids[tag[1:], created.replace(minute=0, second=0)].add(one["id"])
        latest = max(created, latest or created)
    hour, out = dt.timedelta(hours=1), []
    for tag, start in sorted(ids):
        n = len(ids[tag, start])
        if n >= 5 and n * 24 >= 3 * sum(len(ids.get((tag, start - i * hour), ())) for i in range(1, 25)):
            if out and out[-1][0] == tag and out[-1][2] == start:
                out[-1] = (tag, out[-1][1], start + hour, out[-1][3] + n)
            else:
                out.append((tag, start, start + hour, n))
    return out


def test_bursts_of_attention(spark, tmp_path, landing):
    pick, number = random.Random(8), iter(range(10**6))
    def batch(i):
        day, lines = START + dt.timedelta(days=9 * i), []
        for _ in range(120):
            created = day - dt.timedelta(hours=pick.choice([0, 1, 2, 30, 31, 24 * 6, 24 * 19, 24 * 24]), minutes=pick.randrange(59))
            lines += [tweet(next(number), created, pick.choice(["#Ore", "#ore #Gold", "#é_1"]))] * pick.choice([1, 1, 2])
        return day, lines
    args = [str(tmp_path / x) for x in ("out", "checkpoint")]
    rows = landing([batch(i) for i in range(3)])
    assert sorted(map(tuple, stream_attention_bursts(spark, landing.folder, *args).collect())) == bursts(rows)
    more = landing([batch(i) for i in range(3, 6)])
    rows += [(a, b + 3, *rest) for a, b, *rest in more]
    got = sorted(map(tuple, stream_attention_bursts(spark, landing.folder, *args).collect()))
    assert got == bursts(rows) and len(got) > 10


def test_a_backlog_takes_few_triggers(spark, tmp_path, landing):
    # Made-up batches: the last ones bring tweets of the first day, which is closed by then.
    rows = landing([(START + dt.timedelta(days=3 * i), [tweet(100 * i + k, START + dt.timedelta(days=3 * i * (i < 10)), "#ore") for k in range(6)] + [notice(100 * i)])
                    for i in range(12)])
    streams = {stream_attention_bursts: 10, stream_tweets_per_day: 10, stream_deleted_tweets: 12,
               stream_user_daily_counts: 10, stream_top_users: 1, stream_first_deliveries: 72}
    for stream, n in streams.items():
        args = [str(tmp_path / stream.__name__ / x) for x in ("out", "checkpoint")]
        assert stream(spark, landing.folder, *args).count() == n, stream
        # A trigger without lines may follow the first, to evict state.
        assert len([x for x in os.listdir(f"{args[1]}/commits") if x.isdigit()]) <= 2, stream
    days = stream_tweets_per_day(spark, landing.folder, *[str(tmp_path / "stream_tweets_per_day" / x) for x in ("out", "checkpoint")])
    assert len(rows) == 84 and {r.n for r in days.collect()} == {6}
