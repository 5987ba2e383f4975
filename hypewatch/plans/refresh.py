"""The whole study in one job: saved series, panels and model summaries.

Every raw table is counted once. Panels and models are built from what was saved
before them, never from raw lines again.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.operators.panel import weekly_means
from hypewatch.plans import models, study
from hypewatch.plans.panel import build_daily_panel, trend_report_weeks
from hypewatch.plans.study import table
from hypewatch.plans.tweets import tweet_line_quarantine
from hypewatch.session import new_folder

#: Column that dates the rows of each output; None where rows have no day.
OUTPUTS = {
    "tweet_line_quarantine": None,
    "raw_tweet_daily_counts": "day",
    "news_daily_counts": "day",
    "press_daily_counts": "day",
    "trend_report_weeks": "week_start",
    "top_user_daily_series": "day",
    "daily_panel": "day",
    "weekly_panel": "day",
    "regression_suite": None,
}


def refresh_study(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Save all outputs of the study as Parquet tables under ``output``, and report them.

    Returns one row per output: its name, rows saved, and first and last day.
    ``output`` must not hold these tables yet; without it a new folder under the
    session's checkpoint folder is used.
    """
    folder = (output or new_folder(spark)).rstrip("/")

    def save(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    saved = {"tweet_line_quarantine": save("tweet_line_quarantine", tweet_line_quarantine(spark, root))}
    saved["raw_tweet_daily_counts"] = tweets = save("raw_tweet_daily_counts", study.tweet_counts(spark, root))
    saved["news_daily_counts"] = news = save("news_daily_counts", study.news_counts(spark, root))
    saved["press_daily_counts"] = press = save("press_daily_counts", study.press_counts(spark, root))
    saved["trend_report_weeks"] = weeks = save("trend_report_weeks", trend_report_weeks(spark, root))
    saved["top_user_daily_series"] = users = save("top_user_daily_series", study.top_user_series(spark, root, 5))
    first = study.top_names(users, 1).select("user")
    saved["daily_panel"] = panel = save("daily_panel", build_daily_panel(
        table(spark, root, "tx_daily"), table(spark, root, "price_daily"), tweets, news, press,
        weeks.filter(F.col("report_id") == study.SEARCH_REPORT), users.join(first, "user", "left_semi")))
    saved["weekly_panel"] = save("weekly_panel", weekly_means(panel, truncate=True))
    saved["regression_suite"] = save("regression_suite", models.regression_suite(spark, root, panel=panel))

    def report(name: str, day: str | None) -> DataFrame:
        dated = F.col(day) if day else F.lit(None).cast("date")
        return saved[name].agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("n_rows"),
                               F.min(dated).alias("first_day"), F.max(dated).alias("last_day"))

    return reduce(DataFrame.unionByName, [report(name, day) for name, day in OUTPUTS.items()])
