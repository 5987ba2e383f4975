import json
from hypewatch.operators.tweets import (
    classify_lines, consolidate_lines, quarantined_lines, read_tweet_fields, tweet_details,
)
from hypewatch.schemas import TWEET_LINES


def tweet(i, created="Thu Jul 07 21:40:31 +0000 2016", **extra):
    # Made-up tweet for the test.
    body = {"created_at": created, "id": i, "text": f"text {i}",
            "user": {"id": 7, "name": "Some O'Name ", "screen_name": "some", "followers_count": 3},
            "geo": None, "retweet_count": 2}
    body.update(extra)
    return json.dumps(body)


def lines_df(spark, values):
    import datetime as dt
    t = dt.datetime(2016, 7, 9, 3, 0)
    return spark.createDataFrame([(i + 1, 1, i + 1, t, v) for i, v in enumerate(values)], TWEET_LINES)


def test_quarantine_reasons_in_order(spark):
    values = [
        tweet(1),                                            # usable
        "   ",                                               # empty
        "",                                                  # empty
        '{"id": 5, "text": "cut',                            # not_json (cut off)
        "Exceeded connection limit for user",                # not_json
        '[1, 2]',                                            # not_json
        tweet(2) + " trailing",                              # not_json
        '{"delete": {"status": {"id": 3}}}',                 # notice
        '{"limit": {"track": 12}}',                          # notice
        "{}",                                                # no_id
        '{"id": "12", "created_at": "Thu Jul 07 21:40:31 +0000 2016"}',  # no_id: id is text
        '{"id": 99999999999999999999}',                      # no_id: does not fit 64 bits
        tweet(3, created="2016-07-07T21:40:31Z"),            # bad_time
        json.dumps({"id": 4, "text": "no time"}),            # bad_time
        tweet(757015984304293888, user="not an object"),     # usable: other field of wrong type
    ]
    got = classify_lines(lines_df(spark, values)).orderBy("line_id").select("reason", "id").collect()
    assert [r.reason for r in got] == [None, "empty", "empty", "not_json", "not_json", "not_json", "not_json",
                                       "notice", "notice", "no_id", "no_id", "no_id", "bad_time", "bad_time", None]
    assert got[-1].id == 757015984304293888
    q = quarantined_lines(lines_df(spark, values))
    assert q.count() == 13
    assert q.columns == ["line_id", "batch", "line_no", "landed_at", "reason", "value"]


def test_consolidate_keeps_duplicates_and_empty_records(spark):
    values = [tweet(1), tweet(1), "{}", "", "garbage", '{"delete": {"a": 1}}']
    out = consolidate_lines(lines_df(spark, values)).collect()
    assert len(out) == 5
    assert out[0].id == 1 and out[0].user == "Some O'Name " and out[0].date == "Thu Jul 07 21:40:31 +0000 2016"
    assert sum(1 for r in out if all(v is None for v in r)) == 3


def test_big_ids_are_exact(spark):
    big = 757015984304293889
    out = consolidate_lines(lines_df(spark, [tweet(big)])).collect()
    assert out[0].id == big


def test_tweet_details_coordinates(spark):
    values = [tweet(1, geo={"type": "Point", "coordinates": [26.5, 78.25]}),
              tweet(2, geo={"type": "Point", "coordinates": [26.5]}),
              tweet(3), "{}"]
    got = tweet_details(read_tweet_fields(lines_df(spark, values))).orderBy("id").collect()
    assert [(r.id, r.latitude, r.longitude) for r in got] == [(1, 26.5, 78.25), (2, 26.5, None), (3, None, None)]


def test_sql_over_tweets_binds_values(spark):
    from hypewatch.operators.tweets import query_tweets
    # Made-up display names; one carries an apostrophe.
    tweets = spark.createDataFrame([(1, "O'Hara"), (2, "O'Hara"), (3, "Smith")], "id long, user string")
    out = query_tweets(spark, tweets, "SELECT t.user, COUNT(*) AS n FROM {tweets} t WHERE t.user = :name GROUP BY t.user",
                       name="O'Hara")
    assert [tuple(r) for r in out.collect()] == [("O'Hara", 2)]


def test_flatten_nested_tweets_read_with_schema(spark, out_dir):
    import os
    from hypewatch.operators.tweets import flatten_tweets
    from hypewatch.schemas import RAW_TWEET
    from hypewatch.sources.text import read_tweet_json
    path = os.path.join(out_dir, "raw.json")
    with open(path, "w") as f:
        f.write(tweet(757015984304293888) + "\n{}\n")
    flat = flatten_tweets(read_tweet_json(spark, path, RAW_TWEET)).collect()
    assert flat[0].id == 757015984304293888 and flat[0].user == "Some O'Name " and flat[0].followers == 3
    assert all(v is None for v in flat[1])


def test_text_fields_of_another_type_are_null(spark):
    values = ['{"id": 1, "text": 5, "user": {"name": true, "screen_name": "5"}, "created_at": 7}',
              '{"id": 2, "text": "5", "user": {"name": "true", "screen_name": 12.5}}']
    got = read_tweet_fields(lines_df(spark, values)).orderBy("id").collect()
    assert [(r.text, r.user_name, r.screen_name, r.created_text) for r in got] == [
        (None, None, "5", None), ("5", "true", None, None)]


def test_lines_that_are_almost_json(spark):
    # Lines deliberately broken for the test.
    values = [tweet(1) + tweet(2), tweet(3) + " {x}", tweet(4) + "}", "{'id': 5}", '{"delete": null}', tweet(6, limit=None),
              tweet(7, text={"full": "x"}), tweet(8, text="{not json}"), tweet(9, text="say \"delete\"")]
    got = classify_lines(lines_df(spark, values)).orderBy("line_id").select("reason", "text").collect()
    assert [r.reason for r in got] == ["not_json"] * 4 + ["notice"] * 2 + [None] * 3
    assert [r.text for r in got[6:]] == [None, "{not json}", 'say "delete"']


def test_coordinates_are_read_one_by_one(spark):
    values = [tweet(1, geo={"coordinates": c}) for c in ([1.5, "a"], ["a", -2], [3], [4, 5.5], ["6", 7])]
    got = tweet_details(read_tweet_fields(lines_df(spark, values))).orderBy("line_id").collect()
    assert [(r.latitude, r.longitude) for r in got][:4] == [(1.5, None), (None, -2.0), (3.0, None), (4.0, 5.5)]


def test_pages_follow_each_other(spark):
    from hypewatch.operators.rankings import page_by_id, page_through

    ids = [i * i for i in range(950)]
    lines = spark.createDataFrame([(i, i, None, "u", "t") for i in ids], "id bigint, line_id bigint, created_at timestamp, user_name string, text string")
    pages = page_through(lines, n=100, limit=930).collect()
    assert sorted((r.page, -r.id) for r in pages) == [(i // 100 + 1, -x) for i, x in enumerate(sorted(ids, reverse=True)[:930])]
    second = page_by_id(lines, max_id=min(r.id for r in pages if r.page == 1) - 1, n=100).collect()
    assert {r.id for r in second} == {r.id for r in pages if r.page == 2}
