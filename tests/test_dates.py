import datetime as dt

from pyspark.sql import functions as F

from hypewatch.functions.dates import (
    archive_day, created_instant, dmy_date, long_date, shifted_utc_day, study_week, utc_day, zone_day,
)

D = dt.date


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_long_date_lenient_rules(spark):
    values = ["July 27, 2016 09:15am EDT", "Jul 4, 2016", "july 04, 2016", "February 30, 2016",
              "JUNE 1, 2015", "May 31, 2016", " July 27, 2016", "Posted July 27, 2016", "July 27,2016",
              "Sept 4, 2016", "July 4, 16", "", "May traders drop", "June 2015 was", "July 27, 20161",
              "Dec 5,  2014 x", None]
    got = one_col(spark, values, long_date)
    assert got == [D(2016, 7, 27), D(2016, 7, 4), D(2016, 7, 4), D(2016, 3, 1), D(2015, 6, 1),
                   D(2016, 5, 31), None, None, None, None, None, None, None, None, None,
                   D(2014, 12, 5), None]


def test_dmy_date_whole_line(spark):
    values = ["03/02/2016", "31/02/2016", "3/2/2016", "03/02/2016 x", "03/02/2016 ", "03.02.2016",
              "2016-02-03", "03/02/2016 10:00", None]
    assert one_col(spark, values, dmy_date) == [D(2016, 2, 3)] + [None] * 8


def test_archive_day_cuts_month_day_and_year(spark):
    values = ["Tue Jun 28 22:19:13 +0000 2016", "x", None, "Fri Jun 24 13:55:05 2016",
              "Thu Jun 31 10:00:00 +0000 2016"]
    assert one_col(spark, values, archive_day) == [D(2016, 6, 28), None, None, None, None]


def test_created_instant_uses_true_offset(spark):
    values = ["Tue Jun 28 22:19:13 +0000 2016", "Tue Jun 28 22:19:13 -0400 2016", "Xyz Jun 28 22:19:13 +0000 2016",
              "2016-06-28T22:19:13Z", "Tue Jun 28 25:19:13 +0000 2016", None]
    got = one_col(spark, values, lambda c: F.unix_seconds(created_instant(c)))
    base = int(dt.datetime(2016, 6, 28, 22, 19, 13, tzinfo=dt.timezone.utc).timestamp())
    assert got == [base, base + 4 * 3600, None, None, None, None]


def test_days_of_an_instant(spark):
    df = spark.createDataFrame([("Thu Jul 07 21:40:31 +0000 2016",), ("Fri Jul 08 03:00:00 +0000 2016",),
                                ("Tue Jun 28 22:19:13 +0000 2016",)], "v string")
    ts = created_instant(F.col("v"))
    got = df.select(utc_day(ts), zone_day(ts, "America/New_York"), shifted_utc_day(ts, 4)).collect()
    assert [tuple(r) for r in got] == [
        (D(2016, 7, 7), D(2016, 7, 7), D(2016, 7, 8)),
        (D(2016, 7, 8), D(2016, 7, 7), D(2016, 7, 8)),
        (D(2016, 6, 28), D(2016, 6, 28), D(2016, 6, 29)),
    ]


def test_days_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("Thu Jul 07 21:40:31 +0000 2016",)], "v string")
    ts = created_instant(F.col("v"))
    before = df.select(utc_day(ts), zone_day(ts, "America/New_York")).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(utc_day(ts), zone_day(ts, "America/New_York")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_study_week(spark):
    df = spark.createDataFrame([(D(2016, 1, 1),), (D(2016, 1, 6),), (D(2016, 1, 7),), (D(2016, 12, 31),),
                                (D(2015, 12, 31),)], "d date")
    assert [r[0] for r in df.select(study_week(F.col("d"))).collect()] == [1, 1, 2, 53, 53]
