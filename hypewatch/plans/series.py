"""The daily series of a study, saved once, and the panel built from them alone.

Counting days in raw lines is the costly part of the panel. The series have a row
per day, so later panels and models take seconds whatever the size of the raw data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.plans import study
from hypewatch.plans.panel import build_daily_panel, report_weeks
from hypewatch.sources.text import read_series_csv

COUNTS = [("day", "date"), ("n", "bigint")]
#: File of each series and its columns.
SERIES = {
    "transactions": [("day", "date"), ("n_transactions", "bigint")],
    "prices": [("day", "date"), *((c, "double") for c in ("avg_24h", "ask", "bid", "last", "total_volume"))],
    "tweets": COUNTS,
    "news": COUNTS,
    "press": COUNTS,
    "search_interest": [("week", "string"), ("value", "int")],
    "top_user": COUNTS,
}


def save_daily_series(spark: SparkSession, root: str, output: str) -> None:
    """Count the raw tables under ``root`` once; one CSV folder with header per series under ``output``.

    Missing values are blank cells, lines without a day are left out, and weeks are
    labelled ``yyyy-MM-dd - yyyy-MM-dd``. Existing folders are never replaced.
    """
    weeks = report_weeks(spark, root).filter(F.col("week_start").isNotNull())
    series = {
        "transactions": study.table(spark, root, "tx_daily"),
        "prices": study.table(spark, root, "price_daily"),
        "tweets": study.tweet_counts(spark, root),
        "news": study.news_counts(spark, root),
        "press": study.press_counts(spark, root),
        "search_interest": weeks.withColumn("week", F.concat_ws(" - ", F.col("week_start").cast("string"),
                                                                F.date_add("week_start", 6).cast("string"))),
        "top_user": study.top_user_series(spark, root, 1),
    }
    for name, rows in series.items():
        columns = [c for c, _ in SERIES[name]]
        rows.select(*columns).filter(F.col(columns[0]).isNotNull()).coalesce(1).write.option("header", True).csv(
            f"{output.rstrip('/')}/{name}")


def panel_from_series(spark: SparkSession, folder: str) -> DataFrame:
    """The daily panel from saved series; equals the panel built from the raw tables.

    Columns are found by their header, so files written by other tools will do.
    """
    read = {name: read_series_csv(spark, f"{folder.rstrip('/')}/{name}", columns) for name, columns in SERIES.items()}
    weeks = read["search_interest"].select(F.try_to_date(F.substring("week", 1, 10), "yyyy-MM-dd").alias("week_start"), "value")
    return build_daily_panel(read["transactions"], read["prices"], read["tweets"], read["news"], read["press"], weeks, read["top_user"])
