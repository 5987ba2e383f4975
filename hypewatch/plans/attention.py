"""Attention beside the market: which moves first, and what was in the news."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypewatch.functions.dates import long_date
from hypewatch.plans import study
from hypewatch.plans.panel import daily_panel
from hypewatch.plans.study import table
from hypewatch.session import materialize

ATTENTION = ("n_tweets", "n_news", "n_press", "n_tweets_top_user")
MARKET = ("price", "n_transactions")


def _long(days: DataFrame, names, kind: str) -> DataFrame:
    """One row ``(kind, day, value)`` per day and measure."""
    return days.select("day", F.explode(F.array(*[
        F.struct(F.lit(m).alias(kind), F.col(m).alias("value")) for m in names])).alias("m")).select(f"m.{kind}", "day", "m.value")


def _with_previous_day(series: DataFrame, by: list[str]) -> DataFrame:
    """Add ``before``, the value of the previous calendar day (NULL without a row for it)."""
    days = Window.partitionBy(*by).orderBy("day")
    return series.withColumn("before", F.when(F.lag("day").over(days) == F.date_sub("day", 1), F.lag("value").over(days)))


def attention_lead_lag(spark: SparkSession, root: str, max_lag: int = 14, panel: DataFrame | None = None) -> DataFrame:
    """Correlation of day-to-day changes of attention and market, for every lag.

    A positive lag means that attention moves first. Attention changes are
    differences, market changes log ratios; a change is missing when a value is, or
    when a market value is not above 0. Every lag has a row; ``r`` is NULL with
    fewer than two pairs or a constant side.
    """
    panel = panel if panel is not None else daily_panel(spark, root)
    days = materialize(panel.groupBy("day").agg(*[F.avg(m).cast("double").alias(m) for m in ATTENTION + MARKET]))
    value, before = F.col("value"), F.col("before")
    attention = (_with_previous_day(_long(days, ATTENTION, "attention"), ["attention"])
                 .select("attention", "day", (value - before).alias("x")).filter(F.col("x").isNotNull()))
    market = (_with_previous_day(_long(days, MARKET, "market"), ["market"])
              .select("market", "day", F.when((value > 0) & (before > 0), F.ln(value / before)).alias("y"))
              .filter(F.col("y").isNotNull()))
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    pairs = (attention.select("attention", "day", "x", lags)
             .select("attention", "x", "lag", F.date_add("day", F.col("lag")).alias("day")).join(market, "day"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    spread = F.stddev_pop("x") * F.stddev_pop("y")
    r = F.when(varies, F.try_divide(F.covar_pop("x", "y"), spread))
    found = pairs.groupBy("attention", "market", "lag").agg(F.count(F.lit(1)).alias("n"), r.alias("r"))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, ATTENTION))).alias("attention"), F.lit(0).alias("_")).select(
        "attention", F.explode(F.array(*map(F.lit, MARKET))).alias("market")).select("attention", "market", lags)
    return every.join(found, ["attention", "market", "lag"], "left").select(
        "attention", "market", "lag", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r")).alias("r"))


def price_moves(prices: DataFrame, k: int, start: str) -> DataFrame:
    """``rank, day, change`` of the k largest relative price changes from one day to the next."""
    days = prices.groupBy("day").agg(F.avg("avg_24h").alias("value"))
    changes = (_with_previous_day(days.withColumn("_all", F.lit(1)), ["_all"])
               .select("day", F.when(F.col("before") > 0, F.col("value") / F.col("before") - 1).alias("change"))
               .filter(F.col("change").isNotNull() & (F.col("day") >= F.lit(start).cast("date"))))
    order = [F.abs("change").desc(), F.col("day").asc()]
    return changes.orderBy(*order).limit(k).select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "day", "change")


def articles(lines: DataFrame, block: int = 100_000) -> DataFrame:
    """``news_day, headline`` of every date line of the news dumps that has a headline.

    The headline is the line before the date line in its dump. A dump is read in
    blocks of line numbers, so a large one is spread over many tasks; the first line
    of a block finds its headline in a table of the last lines of all blocks.
    """
    place = ["line_no", "line_id"]
    blocks = lines.withColumn("_block", F.floor(F.col("line_no") / block))
    last = blocks.groupBy("dump", "_block").agg(F.max_by("value", F.struct(*place)).alias("_last"))
    last = last.select("dump", "_block", F.lag("_last").over(Window.partitionBy("dump").orderBy("_block")).alias("_earlier"))
    before = F.lag("value").over(Window.partitionBy("dump", "_block").orderBy(*place))
    dated = (blocks.select("dump", "_block", long_date(F.col("value")).alias("news_day"), before.alias("_before"))
             .filter(F.col("news_day").isNotNull()))
    return (dated.join(last, ["dump", "_block"]).select("news_day", F.coalesce("_before", "_earlier").alias("headline"))
            .filter(F.col("headline").rlike(r"\S")))


def price_move_headlines(spark: SparkSession, root: str, k: int = 10, start: str = study.NEWS_START) -> DataFrame:
    """Headlines of the day of each large price move and of the day before it.

    One row per move, news day and headline with its number of articles; a move
    without any has one row with a NULL headline and 0.
    """
    moves = materialize(price_moves(table(spark, root, "price_daily"), k, start))
    around = moves.select("rank", F.explode(F.array(F.date_sub("day", 1), F.col("day"))).alias("news_day"))
    # At most two days per move, so the side that is broadcast has 2 * k rows.
    counts = (articles(table(spark, root, "news_lines")).join(F.broadcast(around), "news_day")
              .groupBy("rank", "news_day", "headline").agg(F.count(F.lit(1)).alias("n_articles")))
    return moves.join(counts, "rank", "left").select(
        "rank", "day", "change", "news_day", "headline", F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"))
