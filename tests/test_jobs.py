import json
import os

from pyspark.sql import functions as F

from hypewatch.operators.counting import news_per_day
from hypewatch.operators.tweets import deleted_ids
from hypewatch.plans import jobs, panel, refresh, tweets
from hypewatch.sources.text import read_lines, read_pairs, read_per_user, read_tweet_json


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_news_job_round_trip(spark, out_dir):
    # Made-up news dump lines.
    dump = ["Title one", "July 27, 2016 9:00am EDT", "body", "", "Title two", "Jul 4, 2016", "May traders sell"]
    write_text(f"{out_dir}/dumps/a.txt", dump)
    write_text(f"{out_dir}/dumps/b.txt", dump[:2])
    jobs.run_news_daily_counts(spark, f"{out_dir}/dumps", f"{out_dir}/out")
    lines = [r.value for r in read_lines(spark, f"{out_dir}/out").collect()]
    assert sum(int(x.split(",")[1].rstrip(")")) for x in lines) == 9
    want = news_per_day(read_lines(spark, f"{out_dir}/dumps")).filter("day is not null")
    assert sorted(map(tuple, read_pairs(spark, f"{out_dir}/out").collect())) == sorted(map(tuple, want.collect()))


def test_consolidate_job_writes_json_archive(spark, out_dir):
    # Made-up raw tweet lines.
    good = json.dumps({"created_at": "Thu Jul 07 21:40:31 +0000 2016", "id": 757015984304293888, "text": "hi",
                       "user": {"id": 1, "name": "A", "followers_count": 2}})
    write_text(f"{out_dir}/in/b1.json", [good, good, "{}", "", "oops"])
    jobs.run_consolidate_tweet_batches(spark, f"{out_dir}/in", f"{out_dir}/arch")
    back = read_tweet_json(spark, f"{out_dir}/arch").collect()
    assert len(back) == 4
    assert sorted(r.id for r in back if r.id) == [757015984304293888] * 2
    assert "{}" in [r.value for r in read_lines(spark, f"{out_dir}/arch").collect()]


def test_trend_job_reads_first_section_only(spark, out_dir):
    write_text(f"{out_dir}/r/report.csv", ["2015-12-27 - 2016-01-02,18", "2016-01-03 - 2016-01-09,<1", "",
                                           "2016-01-10 - 2016-01-16,50", "Region,x"])
    jobs.run_trend_report_daily_values(spark, f"{out_dir}/r", f"{out_dir}/days")
    lines = [r.value for r in read_lines(spark, f"{out_dir}/days").collect()]
    assert lines[0] == "2015-12-27, 18" and lines[6] == "2016-01-02, 18" and lines[7] == "2016-01-03, "
    assert len(lines) == 14


def archive(folder):
    # Made-up tweets of a flat archive; one author has an empty name.
    day = "Thu Jul {:02d} 21:40:31 +0000 2016".format
    rows = [("a", 7), ("a", 7), ("a", 8), ("b", 7), ("", 7), (None, 7)]
    write_text(f"{folder}/part.json", [json.dumps({"id": i, "user": user, "date": day(d)}) for i, (user, d) in enumerate(rows)])
    return folder


def test_archive_jobs_write_rankings_and_series(spark, out_dir):
    tweets_ = archive(f"{out_dir}/archive")
    jobs.run_top_users_ranking(spark, tweets_, f"{out_dir}/top", k=2)
    assert [r.value for r in read_lines(spark, f"{out_dir}/top").collect()][0] == "User: a Tweets: 3"
    jobs.run_all_user_daily_counts(spark, tweets_, f"{out_dir}/all")
    found = sorted((r.user, r.day.day, r.n) for r in read_per_user(spark, f"{out_dir}/all").collect())
    assert found == [("", 7, 1), ("a", 7, 2), ("a", 8, 1), ("b", 7, 1)]
    jobs.run_top_user_daily_series(spark, tweets_, f"{out_dir}/series", k=1)
    assert {r.user for r in read_per_user(spark, f"{out_dir}/series").collect()} == {"a"}
    jobs.run_user_daily_tweet_counts(spark, tweets_, f"{out_dir}/one", name="a")
    assert [r.value for r in read_lines(spark, f"{out_dir}/one").collect()] == ["2016-07-07, 2", "2016-07-08, 1"]
    jobs.run_query_tweets(spark, [tweets_, tweets_], f"{out_dir}/sql", "SELECT user, count(*) n FROM {tweets} WHERE user = 'a' GROUP BY user")
    assert [tuple(r) for r in spark.read.parquet(f"{out_dir}/sql").collect()] == [("a", 6)]


def test_dump_and_line_jobs(spark, out_dir):
    write_text(f"{out_dir}/press/a.txt", ["31/01/2016", "text", "31/01/2016", "31/02/2016"])
    jobs.run_press_daily_counts(spark, f"{out_dir}/press", f"{out_dir}/days")
    assert sorted(r.value for r in read_lines(spark, f"{out_dir}/days").collect()) == ["(,2)", "(2016-01-31,2)"]
    tweet = json.dumps({"created_at": "Thu Jul 07 21:40:31 +0000 2016", "id": 5, "text": "hi", "user": {"name": "A"}})
    write_text(f"{out_dir}/in/b1.json", [tweet, "oops", tweet])
    write_text(f"{out_dir}/in/b2.json", ["{}", tweet])
    jobs.run_raw_tweet_daily_counts(spark, f"{out_dir}/in", f"{out_dir}/raw")
    assert sorted(r.value for r in read_lines(spark, f"{out_dir}/raw").collect()) == ["(,2)", "(2016-07-07,3)"]
    jobs.run_tweet_line_quarantine(spark, f"{out_dir}/in", f"{out_dir}/bad", f"{out_dir}/good")
    bad = spark.read.parquet(f"{out_dir}/bad").collect()
    assert sorted((r.batch, r.line_no, r.reason, r.value) for r in bad) == [(1, 2, "not_json", "oops"), (2, 1, "no_id", "{}")]
    assert len({r.line_id for r in bad}) == 2 and read_tweet_json(spark, f"{out_dir}/good").count() == 3


def panel_rows(spark, root):
    tx = spark.read.parquet(f"{root}/tx_daily.parquet")
    price = spark.read.parquet(f"{root}/price_daily.parquet").groupBy("day").count()
    return tx.join(price, "day", "left").select(F.sum(F.coalesce("count", F.lit(1)))).first()[0]


def test_panel_and_suite_jobs(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "sf0.001")
    jobs.run_daily_panel(spark, root, f"{out_dir}/panel")
    text = [r.value for r in read_lines(spark, f"{out_dir}/panel").collect()]
    assert text[0].startswith("day,year,month,week,price")
    # One line per spine day, plus one per extra price row of a repeated price day.
    assert len(text) - 1 == panel_rows(spark, root)
    assert text[1] >= text[-1] and any(",NA" in t for t in text)
    jobs.run_regression_suite(spark, root, f"{out_dir}/suite")
    assert spark.read.parquet(f"{out_dir}/suite").count() == 11


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_archive_jobs_replace_what_readers_see_at_once(spark, data_dir, out_dir):
    root, view = os.path.join(data_dir, "sf0.001"), "default.latest_tweets"
    merged, cleaned = tweets.archive_upsert_by_id(spark, root), tweets.archive_without_deleted_tweets(spark, root)
    try:
        jobs.run_archive_upsert(spark, root, f"{out_dir}/merged", view)
        want = sorted_rows(merged)
        assert sorted_rows(spark.table(view)) == want and len({r[0] for r in want}) == len(want)
        for folder in ("first", "again"):
            jobs.run_archive_deletions(spark, root, f"{out_dir}/{folder}", view)
            assert sorted_rows(spark.table(view)) == sorted_rows(cleaned)
        assert sorted_rows(spark.read.parquet(f"{out_dir}/merged")) == want
        assert len(want) > spark.table(view).count()
    finally:
        spark.sql(f"DROP VIEW IF EXISTS {view}")


def test_delete_notices(spark):
    # Made-up notices; ids beyond 2^53 must not be rounded.
    values = ['{"delete":{"status":{"id":757015984304293889}}}', '{"delete":{"status":{"id":757015984304293889}}}',
              '{"delete":{"status":{"id":"5"}}}', '{"delete":null}', '{"limit":{"track":7}}', '{"delete":{"status":{"id":6}}} x',
              '{"text":"delete","status":{"id":7}}']
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r.id for r in deleted_ids(lines).collect()] == [757015984304293889]


def test_refresh_saves_what_the_jobs_return(spark, data_dir, out_dir):
    for part in ("sf0.001", "odd"):
        root, folder = os.path.join(data_dir, part), f"{out_dir}/{part}"
        jobs.run_refresh_study(spark, root, folder)
        report = {r.output: r for r in spark.read.parquet(f"{folder}/report").collect()}
        assert set(report) == set(refresh.OUTPUTS)
        for job in (panel.daily_panel, panel.weekly_panel, panel.trend_report_weeks, tweets.top_user_daily_series):
            want = sorted(map(repr, job(spark, root).collect()))
            assert sorted(map(repr, spark.read.parquet(f"{folder}/{job.__name__}").collect())) == want
            assert report[job.__name__].n_rows == len(want)
