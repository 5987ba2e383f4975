"""Daily and weekly panels: joins on day, zero-fill, coverage masks, roll-ups.

Every series reaching the panel is already aggregated to one row per day (or
week), so the joins here are between day-level tables whose size is bounded
by the calendar, not by the raw data. Catalyst and adaptive execution choose
broadcast or sort-merge joins from their measured sizes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypewatch.functions.dates import study_week

MEASURES = ["price", "ask", "bid", "last", "volume", "n_transactions", "n_tweets",
            "n_news", "n_press", "search_interest", "n_tweets_top_user"]


def join_on_day(spine: DataFrame, series: DataFrame, day: str = "day") -> DataFrame:
    """Left outer equi-join on day: spine rows are kept, repeated days multiply."""
    return spine.join(series, day, "left")


def fill_zero(df: DataFrame, cols) -> DataFrame:
    """Missing counts become 0 (after the join to the spine)."""
    return df.fillna(0, subset=list(cols))


def mask_coverage(df: DataFrame, col: str, start, outages=(), day: str = "day") -> DataFrame:
    """NULL the measure before collection began and on outage days; rows stay."""
    observed = F.col(day) >= F.lit(start).cast("date")
    if outages:
        observed = observed & ~F.col(day).isin([F.lit(o).cast("date") for o in outages])
    return df.withColumn(col, F.when(observed, F.col(col)))


def with_calendar(df: DataFrame, day: str = "day", week_rule: str = "yday") -> DataFrame:
    """Add year, month and the study week (see :func:`study_week`)."""
    return (df.withColumn("year", F.year(day))
            .withColumn("month", F.month(day))
            .withColumn("week", study_week(F.col(day), week_rule)))


def coerce_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert text columns to the given types; what does not fit becomes NULL.

    Dates must be ``yyyy-MM-dd``. An ``int`` is taken by truncating the number toward
    zero (``"2.9"`` gives 2). Other columns are left as they are.
    """
    def convert(text, kind):
        if kind == "date":
            return F.try_to_date(text, "yyyy-MM-dd")
        return text.try_cast("double").try_cast("int") if kind == "int" else text.try_cast(kind)

    return df.withColumns({name: convert(F.trim(F.col(name).cast("string")), kind) for name, kind in types.items()})


def expand_weeks(weeks: DataFrame, start: str = "week_start") -> DataFrame:
    """Seven rows per weekly row: start + 0..6 days, value repeated, not divided."""
    return weeks.filter(F.col(start).isNotNull()).select(
        F.explode(F.sequence(F.col(start), F.date_add(F.col(start), 6))).alias("day"), "value")


def weekly_by_key(weeks: DataFrame, start: str = "week_start") -> DataFrame:
    """Weekly value keyed by the study's ``(year, week)`` of the week's start.

    When several rows share a key, the one with the latest start wins. The
    key can point a day at a week that has not begun yet; that is the
    study's rule, kept on purpose (see :func:`weekly_containing`).
    """
    return (weeks.filter(F.col(start).isNotNull())
            .groupBy(F.year(start).alias("year"), study_week(F.col(start)).alias("week"))
            .agg(F.max_by("value", start).alias("value")))


def weekly_containing(weeks: DataFrame, start: str = "week_start") -> DataFrame:
    """Weekly value per day of the week that really contains it.

    The range condition ``start <= day <= start + 6`` becomes an equi-join
    key by expanding each week to its seven days; the latest start wins.
    """
    days = weeks.filter(F.col(start).isNotNull()).select(
        F.explode(F.sequence(F.col(start), F.date_add(F.col(start), 6))).alias("day"),
        F.col(start).alias("_start"), "value")
    return days.groupBy("day").agg(F.max_by("value", "_start").alias("value"))


def attach_by_position(panel: DataFrame, series: DataFrame, value: str, as_name: str,
                       order=("day",)) -> DataFrame:
    """Paste a series into the newest panel rows by row position, not by date.

    Both sides are numbered newest first and joined on that number. The
    numbering is one global window over day-level rows.
    """
    left = panel.withColumn("_pos", F.row_number().over(
        Window.orderBy(*[F.col(c).desc_nulls_last() for c in order])))
    right = series.filter(F.col("day").isNotNull()).select(
        F.row_number().over(Window.orderBy(F.col("day").desc())).alias("_pos"),
        F.col(value).alias(as_name))
    return left.join(right, "_pos", "left").drop("_pos")


def weekly_means(panel: DataFrame, truncate: bool = True) -> DataFrame:
    """Means per ``(year, week)`` skipping NULLs; earliest day labels the week.

    With ``truncate`` price, transactions, news, press and search interest
    are cut toward zero to integers; the tweet mean stays a double.
    """
    def mean(c):
        m = F.avg(c)
        return (m.cast("int") if truncate else m.cast("double")).alias(c)

    return (panel.groupBy("year", "week")
            .agg(F.min("day").alias("day"), mean("price"), mean("n_transactions"),
                 F.avg("n_tweets").cast("double").alias("n_tweets"),
                 mean("n_news"), mean("n_press"), mean("search_interest"))
            .select("day", "year", "week", "price", "n_transactions", "n_tweets",
                    "n_news", "n_press", "search_interest"))


def long_measures(panel: DataFrame, measures=MEASURES) -> DataFrame:
    """Unpivot the measures to ``(measure, value double)`` rows."""
    wide = panel.select(*[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot([], list(measures), "measure", "value")


#: Steps of the quantile grid behind approximate quartiles.
GRID = 400


def summarize(panel: DataFrame, measures=MEASURES, accuracy: int | None = None) -> DataFrame:
    """Per measure: min, interpolated quartiles, mean, max and missing count.

    Exact quartiles use ``percentile`` (position ``1 + (n - 1)p`` with linear
    interpolation). With ``accuracy`` set, each quartile is the value at the nearest
    rank instead, taken from a grid of ``GRID`` approximate quantiles: exact up to
    GRID / 2 values, else at most n / accuracy + n / GRID + 1 ranks away.
    """
    long = long_measures(panel, measures)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if accuracy is None:
        q = F.percentile(F.col("value"), probs)
    else:
        q = F.percentile_approx(F.col("value"), F.array(*[F.lit(i / GRID) for i in range(GRID + 1)]), accuracy)
    stats = (long.groupBy("measure")
             .agg(F.min("value").alias("min"), q.alias("_q"), F.max("value").alias("max"),
                  F.avg("value").alias("mean"), F.count_if(F.col("value").isNull()).alias("n_missing"),
                  F.nullif(F.count("value"), F.lit(0)).alias("n")))
    if accuracy is not None:
        # The value of rank r is the quantile of every share in ((r - 1) / n, r / n]; take the middle.
        at = lambda p: F.round((F.round(1 + (F.col("n") - 1) * p) - 0.5) / F.col("n") * GRID).cast("int")
        stats = stats.withColumn("_q", F.when(F.col("n") > 0, F.array(*[F.get("_q", at(p)) for p in (0.25, 0.5, 0.75)])))
    return stats.select("measure", F.col("min").cast("double").alias("min"),
                        F.col("_q")[0].cast("double").alias("q1"),
                        F.col("_q")[1].cast("double").alias("median"),
                        F.col("_q")[2].cast("double").alias("q3"),
                        F.col("max").cast("double").alias("max"),
                        F.col("mean").cast("double").alias("mean"), "n_missing")


def newest_first(df: DataFrame) -> DataFrame:
    """Order by day descending (missing days first), then price (NULL last)."""
    return df.orderBy(F.col("day").desc_nulls_first(), F.col("price").desc_nulls_last())


def latest_rows(panel: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` newest panel rows (a preview; the limit is the feature)."""
    return panel.orderBy(F.col("day").desc_nulls_last(), F.col("price").desc_nulls_last()).limit(n)
