"""Search-interest reports, the daily panel and its weekly roll-up."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.operators import panel as P
from hypewatch.operators.asof import latest_known
from hypewatch.operators.quality import export_differences
from hypewatch.plans import study
from hypewatch.plans.study import table


# --- search-interest reports ----------------------------------------------

def parse_trend_lines(lines: DataFrame) -> DataFrame:
    """Weekly rows of every report: the lines before its first empty line.

    A report is cut at its first line of length 0; region, city and search
    sections after it are never returned. Reports are independent: the cut
    is computed per report (one row each) and joined back.
    """
    lines = lines.dropDuplicates(["report_id", "line_no"])
    cut = (lines.filter(F.length("value") == 0)
           .groupBy("report_id").agg(F.min("line_no").alias("cut")))
    weekly = (lines.join(cut, "report_id", "left")
              .filter(F.col("cut").isNull() | (F.col("line_no") < F.col("cut"))))
    return weekly.select(
        "report_id", "line_no",
        F.try_to_date(F.substring("value", 1, 10), "yyyy-MM-dd").alias("week_start"),
        F.try_to_date(F.substring("value", 14, 10), "yyyy-MM-dd").alias("week_end"),
        F.expr("substring(value, 25)").try_cast("int").alias("value"),
    )


def trend_report_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rows ``report_id, line_no, week_start, week_end, value``."""
    return parse_trend_lines(table(spark, root, "trend_lines"))


def report_weeks(spark: SparkSession, root: str, report_id: int = study.SEARCH_REPORT) -> DataFrame:
    return trend_report_weeks(spark, root).filter(F.col("report_id") == report_id)


def trend_report_daily_values(spark: SparkSession, root: str,
                              report_id: int = study.SEARCH_REPORT) -> DataFrame:
    """Each weekly row of a report as seven daily rows with the week's value."""
    return P.expand_weeks(report_weeks(spark, root, report_id))


def trend_export_differences(spark: SparkSession, root: str, report_a: int = study.SEARCH_REPORT,
                             report_b: int = study.SECOND_EXPORT) -> DataFrame:
    """Weeks where two exports of one search series disagree."""
    return export_differences(trend_report_weeks(spark, root), report_a, report_b)


def panel_search_interest_containing_week(spark: SparkSession, root: str,
                                          report_id: int = study.SEARCH_REPORT) -> DataFrame:
    """Per spine day: interest by the study's week key and by the real week."""
    days = table(spark, root, "tx_daily").select("day").distinct()
    weeks = report_weeks(spark, root, report_id)
    keyed = P.weekly_by_key(weeks).withColumnRenamed("value", "interest_week_key")
    containing = P.weekly_containing(weeks).withColumnRenamed("value", "interest_containing")
    return (P.with_calendar(days)
            .join(keyed, ["year", "week"], "left")
            .join(containing, "day", "left")
            .select("day", "year", "week", "interest_week_key", "interest_containing"))


# --- the daily panel ------------------------------------------------------

def build_daily_panel(transactions: DataFrame, prices: DataFrame, tweets: DataFrame,
                      news: DataFrame, press: DataFrame, weeks: DataFrame, top_user: DataFrame,
                      news_start=study.NEWS_START, press_start=study.PRESS_START) -> DataFrame:
    """The fifteen-column daily panel.

    Spine: the transaction rows as they are. Prices are left-joined on day
    (m price rows give m rows). Tweet and top-user counts stay NULL on days
    without a count; news and press counts are zero-filled and then masked
    to NULL before their collection began. Search interest comes from the
    weekly row with the same ``(year, study week)``. Every series is a
    day-level aggregate with unique days, so only prices can add rows.
    """
    day_series = [
        tweets.filter(F.col("day").isNotNull()).select("day", F.col("n").alias("n_tweets")),
        news.filter(F.col("day").isNotNull()).select("day", F.col("n").alias("n_news")),
        press.filter(F.col("day").isNotNull()).select("day", F.col("n").alias("n_press")),
        top_user.filter(F.col("day").isNotNull()).select("day", F.col("n").alias("n_tweets_top_user")),
    ]
    spine = transactions.select("day", "n_transactions").join(
        prices.select("day", F.col("avg_24h").alias("price"), "ask", "bid", "last",
                      F.col("total_volume").alias("volume")), "day", "left")
    panel = reduce(P.join_on_day, day_series, P.with_calendar(spine))
    panel = P.fill_zero(panel, ["n_news", "n_press"])
    panel = P.mask_coverage(panel, "n_news", news_start)
    panel = P.mask_coverage(panel, "n_press", press_start)
    keyed = P.weekly_by_key(weeks).withColumnRenamed("value", "search_interest")
    panel = panel.join(keyed, ["year", "week"], "left")
    return panel.select(
        "day", "year", "month", "week", "price", "ask", "bid", "last", "volume",
        "n_transactions", F.col("n_tweets").cast("bigint").alias("n_tweets"),
        F.col("n_news").cast("bigint").alias("n_news"), F.col("n_press").cast("bigint").alias("n_press"),
        F.col("search_interest").cast("int").alias("search_interest"),
        F.col("n_tweets_top_user").cast("bigint").alias("n_tweets_top_user"))


def daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, prices, tweets, news, press, search interest and the top
    user's tweets in one row per spine day, zero kept apart from missing."""
    return build_daily_panel(
        table(spark, root, "tx_daily"), table(spark, root, "price_daily"),
        study.tweet_counts(spark, root), study.news_counts(spark, root),
        study.press_counts(spark, root), report_weeks(spark, root),
        study.top_user_series(spark, root, 1))


def daily_panel_position_aligned(spark: SparkSession, root: str) -> DataFrame:
    """The panel with tweet and top-user series pasted into the newest rows
    by position (row n of the newest-first series goes to row n of the
    newest-first panel) instead of joined by date."""
    empty = study.tweet_counts(spark, root).limit(0)
    base = build_daily_panel(
        table(spark, root, "tx_daily"), table(spark, root, "price_daily"),
        empty, study.news_counts(spark, root), study.press_counts(spark, root),
        report_weeks(spark, root), empty).drop("n_tweets", "n_tweets_top_user")
    base = base.withColumn("_price_key", F.coalesce(F.col("price"), F.lit(float("-inf"))))
    order = ("day", "_price_key", "n_transactions")
    with_tweets = P.attach_by_position(base, study.tweet_counts(spark, root), "n", "n_tweets", order)
    both = P.attach_by_position(with_tweets, study.top_user_series(spark, root, 1), "n",
                                "n_tweets_top_user", order)
    return both.select(
        "day", "year", "month", "week", "price", "ask", "bid", "last", "volume", "n_transactions",
        F.col("n_tweets").cast("bigint").alias("n_tweets"), "n_news", "n_press", "search_interest",
        F.col("n_tweets_top_user").cast("bigint").alias("n_tweets_top_user"))


def weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Weekly means of the panel by ``(year, week)``, truncated to integers."""
    return P.weekly_means(daily_panel(spark, root), truncate=True)


def weekly_panel_untruncated(spark: SparkSession, root: str) -> DataFrame:
    """Weekly means of the panel as doubles (sparse weeks not rounded to 0)."""
    return P.weekly_means(daily_panel(spark, root), truncate=False)


def panel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of each panel measure."""
    return P.summarize(daily_panel(spark, root))


def approx_panel_summary(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """The panel summary with approximate quartiles (rank error <= n/accuracy)."""
    return P.summarize(daily_panel(spark, root), accuracy=accuracy)


def latest_panel_rows(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The six newest panel rows, the preview printed before modelling."""
    return P.latest_rows(daily_panel(spark, root), n)


def plot_series(spark: SparkSession, root: str, starts=None) -> DataFrame:
    """Day-value points of each plotted measure over its own period.

    One pass over the panel: each row is unpivoted to one point per series
    and the points outside a series' period are filtered out. NULL values
    stay (plots show gaps), except for the tweet series, which is plotted
    only where it was observed.
    """
    starts = study.PLOT_STARTS if starts is None else starts
    panel = daily_panel(spark, root)
    points = panel.select("day", F.explode(F.array(*[
        F.struct(F.lit(name).alias("series"), F.col(name).cast("double").alias("value"))
        for name in starts])).alias("p")).select("p.series", "day", "p.value")
    keep = F.lit(False)
    for name, start in starts.items():
        cond = F.col("series") == name
        if start is not None:
            cond = cond & (F.col("day") >= F.lit(start).cast("date"))
        if name == "n_tweets":
            cond = cond & F.col("value").isNotNull()
        keep = keep | cond
    return points.filter(keep)


def weekly_panel_containing_week(spark: SparkSession, root: str,
                                 report_id: int = study.SEARCH_REPORT) -> DataFrame:
    """Weekly means over the real Sunday-to-Saturday weeks of the reports.

    The study's week key can give a day the search interest of a week that
    has not begun yet. Here every panel day belongs to the week starting on
    the Sunday on or before it; measures are averaged over the week's panel
    rows (NULLs skipped, as doubles), and the week carries the search
    interest of the report row starting that Sunday (the latest such row if
    a report repeats it).
    """
    daily = daily_panel(spark, root)
    week_start = F.date_sub(F.col("day"), F.dayofweek("day") - 1)
    measures = ["price", "n_transactions", "n_tweets", "n_news", "n_press"]
    weeks = (daily.withColumn("week_start", week_start).groupBy("week_start")
             .agg(F.count(F.lit(1)).alias("n_days"), *[F.avg(m).alias(m) for m in measures]))
    interest = (report_weeks(spark, root, report_id).filter(F.col("week_start").isNotNull())
                .groupBy("week_start").agg(F.max_by("value", "line_no").alias("search_interest")))
    return (weeks.join(interest, "week_start", "left")
            .select("week_start", F.date_add("week_start", 6).alias("week_end"), "n_days",
                    *[F.col(m).cast("double").alias(m) for m in measures], "search_interest"))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of each panel measure: first and last observed day and the
    number of zero, missing, negative and positive rows.

    Checks the coverage dates and outages before modelling: a measure that
    is 0 where it should be missing (or the reverse) shows up here.
    """
    daily = daily_panel(spark, root)
    long = daily.select("day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in P.MEASURES
    ])).alias("p")).select("p.measure", "day", "p.value")
    observed = F.col("value").isNotNull()
    return long.groupBy("measure").agg(
        F.min(F.when(observed, F.col("day"))).alias("first_observed"),
        F.max(F.when(observed, F.col("day"))).alias("last_observed"),
        F.count_if(F.col("value") == 0).alias("n_zero"),
        F.count_if(~observed).alias("n_missing"),
        F.count_if(F.col("value") < 0).alias("n_negative"),
        F.count_if(F.col("value") > 0).alias("n_positive"))


def latest_known_price_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the transactions with the latest price known by then, and how old it is.

    A day without a price of its own is so not lost to the models. No price is taken
    from a later day.
    """
    prices = (table(spark, root, "price_daily").where(F.col("avg_24h").isNotNull())
              .groupBy("day").agg(F.avg("avg_24h").alias("price")))
    known = latest_known(table(spark, root, "tx_daily").where(F.col("day").isNotNull()), prices)
    return known.select("day", "fact.price", F.col("fact.day").alias("price_day"), F.datediff("day", "fact.day").alias("days_old"))
