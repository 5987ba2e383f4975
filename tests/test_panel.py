import datetime as dt

from pyspark.sql import functions as F

from hypewatch.operators import panel as P
from hypewatch.plans.panel import build_daily_panel, parse_trend_lines

D = dt.date


def test_fill_then_mask_keeps_zero_apart_from_missing(spark):
    spine = spark.createDataFrame([(D(2016, 7, d),) for d in range(1, 5)], "day date")
    series = spark.createDataFrame([(D(2016, 7, 3), 2)], "day date, n long")
    out = P.mask_coverage(P.fill_zero(P.join_on_day(spine, series), ["n"]), "n", "2016-07-02")
    assert [r.n for r in out.orderBy("day").collect()] == [None, 0, 2, 0]


def test_weekly_key_against_containing_week(spark):
    weeks = spark.createDataFrame([(D(2016, 1, 3), 10), (D(2016, 1, 10), 20)], "week_start date, value int")
    day = P.with_calendar(spark.createDataFrame([(D(2016, 1, 7),)], "day date"))
    by_key = day.join(P.weekly_by_key(weeks), ["year", "week"], "left").collect()[0].value
    containing = day.join(P.weekly_containing(weeks), "day", "left").collect()[0].value
    assert (by_key, containing) == (20, 10)


def test_expand_weeks_crosses_new_year(spark):
    weeks = spark.createDataFrame([(D(2015, 12, 27), 18)], "week_start date, value int")
    got = P.expand_weeks(weeks).orderBy("day").collect()
    assert [r.day for r in got] == [D(2015, 12, 27) + dt.timedelta(days=i) for i in range(7)]
    assert {r.value for r in got} == {18}


def test_attach_by_date_and_by_position(spark):
    spine = spark.createDataFrame([(D(2016, 7, d),) for d in range(1, 5)], "day date")
    series = spark.createDataFrame([(D(2016, 7, 1), 5), (D(2016, 7, 4), 7)], "day date, n long")
    by_day = [r.n for r in P.join_on_day(spine, series).orderBy("day").collect()]
    by_pos = [r.s for r in P.attach_by_position(spine, series, "n", "s").orderBy("day").collect()]
    assert by_day == [5, None, None, 7]
    assert by_pos == [None, None, 5, 7]


def test_weekly_means_truncate_five_but_not_tweets(spark):
    panel = spark.createDataFrame(
        [(D(2016, 1, 1), 2016, 1, 1.9, 1, 1, 1, 1, 1), (D(2016, 1, 2), 2016, 1, 1.0, 0, 0, 0, 0, 0),
         (D(2016, 1, 3), 2016, 1, None, None, None, None, None, None)],
        "day date, year int, week int, price double, n_transactions long, n_tweets long, n_news long, "
        "n_press long, search_interest int")
    t = P.weekly_means(panel, truncate=True).collect()[0]
    u = P.weekly_means(panel, truncate=False).collect()[0]
    assert (t.day, t.price, t.n_news, t.n_tweets) == (D(2016, 1, 1), 1, 0, 0.5)
    assert (u.price, u.n_news) == (1.45, 0.5)


def test_summary_quartiles_interpolate(spark):
    panel = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 8.0, None]], "price double")
    row = P.summarize(panel, ["price"]).collect()[0]
    assert (row.min, row.q1, row.median, row.q3, row.max, row.n_missing) == (1.0, 1.75, 3.0, 5.0, 8.0, 1)


def test_trend_report_stops_at_first_empty_line(spark):
    lines = spark.createDataFrame(
        [(1, 1, "2016-01-03 - 2016-01-09,18"), (1, 2, "2016-01-10 - 2016-01-16,<1"),
         (1, 3, "2016-01-17 - 2016-01-23,"), (1, 4, ""), (1, 5, "2016-01-24 - 2016-01-30,50"),
         (2, 1, "2016-01-03 - 2016-01-09,7"), (2, 2, "bad line")],
        "report_id int, line_no int, value string")
    got = [tuple(r) for r in parse_trend_lines(lines).orderBy("report_id", "line_no").collect()]
    assert got == [(1, 1, D(2016, 1, 3), D(2016, 1, 9), 18), (1, 2, D(2016, 1, 10), D(2016, 1, 16), None),
                   (1, 3, D(2016, 1, 17), D(2016, 1, 23), None), (2, 1, D(2016, 1, 3), D(2016, 1, 9), 7),
                   (2, 2, None, None, None)]


def test_panel_keeps_spine_rows_and_price_duplicates(spark):
    tx = spark.createDataFrame([(D(2016, 7, 1), 10), (D(2016, 7, 2), None), (D(2016, 7, 3), 30)],
                               "day date, n_transactions long")
    price = spark.createDataFrame([(D(2016, 7, 1), 1.0, None, None, None, 5.0),
                                   (D(2016, 7, 3), 3.0, 1.0, 1.0, 1.0, 0.0),
                                   (D(2016, 7, 3), 4.0, 1.0, 1.0, 1.0, 0.0)],
                                  "day date, avg_24h double, ask double, bid double, last double, "
                                  "total_volume double")
    counts = spark.createDataFrame([(D(2016, 7, 2), 4), (None, 9)], "day date, n long")
    # The week starting Sunday July 3 shares study week 27 with July 1-2 (look-ahead kept on purpose).
    weeks = spark.createDataFrame([(D(2016, 7, 3), 40)], "week_start date, value int")
    panel = build_daily_panel(tx, price, counts, counts, counts, weeks, counts,
                              news_start="2016-07-02", press_start="2016-07-03")
    got = panel.orderBy("day", "price").collect()
    assert len(got) == 4
    assert [r.n_tweets for r in got] == [None, 4, None, None]
    assert [r.n_news for r in got] == [None, 4, 0, 0]
    assert [r.n_press for r in got] == [None, None, 0, 0]
    assert [r.search_interest for r in got] == [40, 40, 40, 40]
    assert panel.columns == ["day", "year", "month", "week", "price", "ask", "bid", "last", "volume",
                             "n_transactions", "n_tweets", "n_news", "n_press", "search_interest",
                             "n_tweets_top_user"]


def test_week_rules(spark):
    from hypewatch.functions.dates import study_week
    df = spark.createDataFrame([(D(2016, 1, 1),), (D(2016, 1, 7),), (D(2016, 1, 8),), (D(2016, 12, 31),)], "d date")
    got = df.select(study_week(F.col("d"), "sequential"), study_week(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(1, 1), (1, 2), (2, 2), (53, 53)]


def test_coerce_columns(spark):
    df = spark.createDataFrame([("2016-07-01", " 2.9", "7"), ("x", "", "-2.9"), (None, "abc", None)],
                               "d string, x string, n string")
    got = P.coerce_columns(df, {"d": "date", "x": "double", "n": "int"}).collect()
    assert [tuple(r) for r in got] == [(D(2016, 7, 1), 2.9, 7), (None, None, -2), (None, None, None)]
