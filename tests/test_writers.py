import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hypewatch.sources.text import read_lines, read_pairs, read_per_user, read_series_csv, read_tweet_json
from hypewatch.sources.writers import (
    write_day_values, write_json_lines, write_pairs, write_panel_csv, write_per_user, write_ranking,
)

D = dt.date


def texts(spark, path):
    return [r.value for r in read_lines(spark, path).collect()]


def test_pairs_round_trip_drops_bucket(spark, out_dir):
    counts = spark.createDataFrame([(D(2016, 7, 27), 3), (None, 10), (D(2014, 3, 28), 1)], "day date, n long")
    path = os.path.join(out_dir, "pairs")
    write_pairs(counts.repartition(3), path)
    assert sorted(texts(spark, path)) == ["(,10)", "(2014-03-28,1)", "(2016-07-27,3)"]
    back = sorted(tuple(r) for r in read_pairs(spark, path).collect())
    assert back == [(D(2014, 3, 28), 1), (D(2016, 7, 27), 3)]
    with pytest.raises(Exception):
        write_pairs(counts, path)


def test_read_pairs_skips_malformed(spark, out_dir):
    path = os.path.join(out_dir, "p.txt")
    with open(path, "w") as f:
        f.write("(2016-02-30,4)\n(2016-02-03,x)\n(2016-02-03,5)\n(2016-02-04,6) \n\n")
    assert [tuple(r) for r in read_pairs(spark, path).collect()] == [(D(2016, 2, 3), 5)]


def test_series_csv_with_spaces_and_blanks(spark, out_dir):
    path = os.path.join(out_dir, "s.csv")
    with open(path, "w") as f:
        f.write("Date, n\n2016-07-03, 5\n2016-07-02, \n2016-07-01, 7\n2016-06-30, x\n")
    got = [tuple(r) for r in read_series_csv(spark, path, [("n", "bigint"), ("day", "date", "Date")]).collect()]
    assert got == [(5, D(2016, 7, 3)), (None, D(2016, 7, 2)), (7, D(2016, 7, 1)), (None, D(2016, 6, 30))]


def test_day_values_in_order(spark, out_dir):
    series = spark.createDataFrame([(D(2016, 1, 2), 5), (D(2016, 1, 1), None), (None, 3)], "day date, value int")
    path = os.path.join(out_dir, "dv")
    write_day_values(series, path)
    assert texts(spark, path) == ["2016-01-01, ", "2016-01-02, 5", ", 3"]


def test_per_user_outputs_keep_odd_names(spark, out_dir):
    # Made-up display names with a slash, quotes, non-ASCII and a trailing space.
    names = ["a/b", "O'Brien \"x\"", "Zoë ", "日本"]
    rows = [(n, D(2016, 7, d), d) for n in names for d in (2, 1)] + [(names[0], None, 9)]
    path = os.path.join(out_dir, "users")
    write_per_user(spark.createDataFrame(rows, "user string, day date, n long"), path)
    back = spark.read.text(path)
    assert sorted(r.user for r in back.select("user").distinct().collect()) == sorted(names)
    lines = [r.value for r in back.filter(F.col("user") == "Zoë ").collect()]
    assert lines == ["2016-07-01, 1", "2016-07-02, 2"]


def test_empty_name_and_no_name_stay_apart(spark, out_dir):
    rows = [("", D(2016, 7, 1), 1), (None, D(2016, 7, 1), 2), ("12", None, 3), ("true", D(2016, 7, 2), 4)]
    path = os.path.join(out_dir, "users")
    write_per_user(spark.createDataFrame(rows, "user string, day date, n long"), path)
    assert sorted(map(tuple, read_per_user(spark, path).collect()), key=repr) == sorted(rows, key=repr)


def test_ranking_file(spark, out_dir):
    ranking = spark.createDataFrame([(2, "b", 5), (1, "a'x", 9)], "rank int, user string, n long")
    path = os.path.join(out_dir, "rank")
    write_ranking(ranking, path)
    assert texts(spark, path) == ["User: a'x Tweets: 9", "User: b Tweets: 5"]


def test_json_archive_writes_empty_record(spark, out_dir):
    rows = spark.createDataFrame([(1, "m", None, None, None, None), (None,) * 6],
                                 "id long, message string, date string, user_id long, user string, followers long")
    path = os.path.join(out_dir, "arch")
    write_json_lines(rows, path)
    assert sorted(texts(spark, path)) == ['{"id":1,"message":"m"}', "{}"]
    assert read_tweet_json(spark, path).count() == 2
    with pytest.raises(Exception):
        write_json_lines(rows, path)


def test_panel_csv_newest_first_with_na(spark, out_dir):
    panel = spark.createDataFrame([(D(2016, 1, 1), 1.5, None), (D(2016, 1, 2), None, 3)],
                                  "day date, price double, n long")
    path = os.path.join(out_dir, "panel")
    write_panel_csv(panel, path)
    assert texts(spark, path) == ["day,price,n", "2016-01-02,NA,3", "2016-01-01,1.5,NA"]
