"""Would news have helped to forecast the next day's price?"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.operators.regression import forecasts_from_earlier_rows
from hypewatch.plans import study
from hypewatch.plans.panel import build_daily_panel, report_weeks
from hypewatch.plans.study import table
from hypewatch.session import materialize

PREDICTORS = ["last_change", "n_news", "n_press"]


def _day_after(days: DataFrame, *columns) -> DataFrame:
    return days.select(F.date_add("day", 1).alias("day"), *columns)


def price_forecast_backtest(spark: SparkSession, root: str, start: str = "2015-01-01") -> DataFrame:
    """Forecasts of each day's price change, made with nothing but the days before it.

    One forecast knows the previous day's change only, the other its news and press releases
    too. Both are least-squares fits to all complete earlier days. Changes are logarithms of
    the ratio to the price of the previous calendar day.
    """
    none = study.news_counts(spark, root).limit(0)
    panel = build_daily_panel(table(spark, root, "tx_daily"), table(spark, root, "price_daily"), none, study.news_counts(spark, root),
                              study.press_counts(spark, root), report_weeks(spark, root).limit(0), none)
    days = materialize(panel.groupBy("day").agg(*[F.avg(m).alias(m) for m in ("price", "n_news", "n_press")]))
    ratio = F.when((F.col("price") > 0) & (F.col("before") > 0), F.col("price") / F.col("before"))
    changes = (days.join(_day_after(days, F.col("price").alias("before")), "day")
               .select("day", F.ln(ratio).alias("change"), "n_news", "n_press"))
    complete = (changes.select("day", F.col("change").alias("actual"))
                .join(_day_after(changes, F.col("change").alias("last_change"), "n_news", "n_press"), "day").dropna())
    found = forecasts_from_earlier_rows(materialize(complete), "day", "actual", {
        "forecast_price_only": PREDICTORS[:1], "forecast_attention": PREDICTORS})
    return found.filter(F.col("day") >= F.lit(start).cast("date"))


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Mean squared errors of both forecasts, over the days that have both."""
    both = backtest.dropna()
    return both.agg(F.count("*").alias("n"), *[F.avg(F.pow(F.col("actual") - F.col(f), F.lit(2))).alias(f.replace("forecast", "mse"))
                                               for f in ("forecast_price_only", "forecast_attention")])
