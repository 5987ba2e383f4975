"""Job entry points that read inputs and write the study's output files.

Each ``run_*`` function takes input and output locations, builds the lazy
plan from the other modules and writes the result once. Outputs are new
folders: a job never overwrites an existing output. Run from the command line with::

    python -m hypewatch.plans.jobs <job> --input ... --output ...
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypewatch.functions.dates import archive_day
from hypewatch.operators.counting import news_per_day, press_per_day, raw_tweets_per_day
from hypewatch.operators.panel import expand_weeks
from hypewatch.operators.rankings import top_by_count
from hypewatch.operators.tweets import (
    classify_lines, consolidate_lines, filter_user, flatten_to_archive, query_tweets, union_batches,
)
from hypewatch.plans import authors, forecast, models, panel, refresh, series, study, tweets
from hypewatch.plans.panel import parse_trend_lines
from hypewatch.session import materialize
from hypewatch.sources import writers
from hypewatch.sources.text import read_lines, read_trend_reports, read_tweet_json


def _landed_lines(spark: SparkSession, paths) -> DataFrame:
    """Raw batch files as lines with a line id, batch name and position.

    ``line_id`` is unique and increases within a file. ``batch`` numbers the files in the
    order of their names, and ``line_no`` is the place of a line in its batch, from 1.
    ``landed_at`` is the file's modification time.
    """
    lines = materialize(spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("batch_file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.monotonically_increasing_id().alias("line_id")))
    # A large file is read in blocks; a table with a row for each of them tells how many lines come before.
    blocks = lines.groupBy("batch_file", "start").agg(F.min("line_id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("batch_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("batch_file", "start", F.dense_rank().over(Window.orderBy("batch_file")).alias("batch"),
                           (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["batch_file", "start"]).select(
        "line_id", "batch", (F.col("line_id") + F.col("shift")).cast("int").alias("line_no"), "landed_at", "value", "batch_file")


def run_news_daily_counts(spark, inputs, output):
    """News dump text files -> unordered ``(yyyy-MM-dd,n)`` pair files."""
    writers.write_pairs(news_per_day(read_lines(spark, inputs)), output)


def run_press_daily_counts(spark, inputs, output):
    """Press-release dump text files -> pair files."""
    writers.write_pairs(press_per_day(read_lines(spark, inputs)), output)


def run_raw_tweet_daily_counts(spark, inputs, output, tz="UTC", relabel_hours=0):
    """Raw tweet batch files, read as plain text -> pair files by creation day."""
    writers.write_pairs(raw_tweets_per_day(read_lines(spark, inputs), tz=tz, relabel_hours=relabel_hours), output)


def run_consolidate_tweet_batches(spark, inputs, output):
    """Raw tweet batch files -> one flat JSON-line archive (``{}`` for empty records)."""
    writers.write_json_lines(consolidate_lines(read_lines(spark, inputs)), output)


def run_tweet_line_quarantine(spark, inputs, quarantine, archive):
    """Raw batch files -> quarantine table of bad lines, and an archive of usable lines.

    The lines are parsed once; both outputs come from the stored result.
    """
    classified = materialize(classify_lines(_landed_lines(spark, inputs)))
    (classified.filter(F.col("reason").isNotNull())
     .select("line_id", "batch", "line_no", "batch_file", "landed_at", "reason", "value").write.parquet(quarantine))
    writers.write_json_lines(flatten_to_archive(classified.filter(F.col("reason").isNull())), archive)


def run_query_tweets(spark, archives, output, sql):
    """Flat archives (JSON lines) -> the rows of an SQL statement over all their tweets, as a Parquet table.

    The statement calls them ``{tweets}``, as in ``SELECT user, count(*) n FROM {tweets} GROUP BY user``.
    """
    paths = [archives] if isinstance(archives, str) else archives
    query_tweets(spark, union_batches(read_tweet_json(spark, path) for path in paths), sql).write.parquet(output)


def run_top_users_ranking(spark, archive, output, k=5):
    """Flat JSON-line archive -> ``User: <name> Tweets: <n>`` ranking file."""
    writers.write_ranking(top_by_count(read_tweet_json(spark, archive), "user", k), output)


def _archive_days(spark, archive):
    return read_tweet_json(spark, archive).withColumn("day", archive_day(F.col("date")))


def run_top_user_daily_series(spark, archive, output, k=5):
    """Flat archive -> one ``yyyy-MM-dd, n`` output per top-k display name."""
    per = study.user_day_counts(_archive_days(spark, archive))
    names = study.top_names(per, k).select("user")
    writers.write_per_user(per.join(F.broadcast(names), "user", "left_semi"), output)


def run_all_user_daily_counts(spark, archive, output):
    """Flat archive -> one daily-count output per display name."""
    writers.write_per_user(study.user_day_counts(_archive_days(spark, archive)), output)


def run_user_daily_tweet_counts(spark, archive, output, name=study.TRACKED_USER):
    """Flat archive -> ``yyyy-MM-dd, n`` lines of one display name, in day order."""
    rows = filter_user(_archive_days(spark, archive), name)
    counts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    writers.write_day_values(counts, output, value="n")


def run_trend_report_daily_values(spark, reports, output):
    """Search-interest report files -> ``yyyy-MM-dd, value`` lines for every day."""
    lines = read_trend_reports(spark, reports)
    weeks = parse_trend_lines(lines.withColumnRenamed("report", "report_id"))
    writers.write_day_values(expand_weeks(weeks), output)


def run_daily_panel(spark, tables, output):
    """Input tables -> the daily panel as CSV (header, no quotes, NA, newest first)."""
    writers.write_panel_csv(panel.daily_panel(spark, tables), output)


def run_save_series(spark, tables, output):
    """Input tables -> the daily series as CSV files with header, counted once."""
    series.save_daily_series(spark, tables, output)


def run_panel_from_series(spark, folder, output):
    """Saved daily series -> the daily panel as CSV, without reading raw lines."""
    writers.write_panel_csv(series.panel_from_series(spark, folder), output)


def run_regression_suite(spark, tables, output):
    """Input tables -> one summary row per model, written as a Parquet table."""
    models.regression_suite(spark, tables).write.parquet(output)


def _save_archive(rows, output, view):
    """Write ``rows`` to a new folder, then let ``view`` of the catalog show them.

    Readers of the view see the archive before or after, never a part: the catalog
    replaces the view in one commit, and only once all rows are written.
    """
    rows.write.parquet(output)
    if view:
        name = ".".join(f"`{part}`" for part in view.split("."))
        rows.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{output}`")


def run_archive_upsert(spark, tables, output, view=None):
    """Tweet archive and landed batches -> a table with the latest version of every tweet.

    Bad lines take no part. Each run writes a new folder; ``view`` names the catalog view
    through which readers find the newest (give an absolute ``output`` then).
    """
    _save_archive(tweets.archive_upsert_by_id(spark, tables), output, view)


def run_archive_deletions(spark, tables, output, view=None):
    """The same table without the tweets their authors deleted."""
    _save_archive(tweets.archive_without_deleted_tweets(spark, tables), output, view)


def run_price_forecast_backtest(spark, tables, output):
    """Input tables -> forecasts of each day's price change (``days``) and their mean squared errors (``errors``)."""
    days = materialize(forecast.price_forecast_backtest(spark, tables))
    days.write.parquet(f"{output.rstrip('/')}/days")
    forecast.forecast_errors(days).write.parquet(f"{output.rstrip('/')}/errors")


def run_tweet_models_without_heavy_authors(spark, tables, output):
    """Input tables -> the tweet models with and without heavy authors (``models``), and who these are (``authors``)."""
    folder = output.rstrip("/")
    authors.tweet_models_without_heavy_authors(spark, tables, save_authors=f"{folder}/authors").write.parquet(f"{folder}/models")


def run_refresh_study(spark, tables, output):
    """Input tables -> every saved series, panel and model summary of the study, and a report of them."""
    refresh.refresh_study(spark, tables, output).write.parquet(f"{output.rstrip('/')}/report")


JOBS = {
    "news-daily-counts": (run_news_daily_counts, ["input", "output"]),
    "press-daily-counts": (run_press_daily_counts, ["input", "output"]),
    "raw-tweet-daily-counts": (run_raw_tweet_daily_counts, ["input", "output"]),
    "consolidate-tweet-batches": (run_consolidate_tweet_batches, ["input", "output"]),
    "tweet-line-quarantine": (run_tweet_line_quarantine, ["input", "quarantine", "archive"]),
    "query-tweets": (run_query_tweets, ["input", "output", "sql"]),
    "top-users-ranking": (run_top_users_ranking, ["input", "output"]),
    "top-user-daily-series": (run_top_user_daily_series, ["input", "output"]),
    "all-user-daily-counts": (run_all_user_daily_counts, ["input", "output"]),
    "user-daily-tweet-counts": (run_user_daily_tweet_counts, ["input", "output"]),
    "trend-report-daily-values": (run_trend_report_daily_values, ["input", "output"]),
    "daily-panel": (run_daily_panel, ["input", "output"]),
    "save-series": (run_save_series, ["input", "output"]),
    "panel-from-series": (run_panel_from_series, ["input", "output"]),
    "regression-suite": (run_regression_suite, ["input", "output"]),
    "archive-upsert": (run_archive_upsert, ["input", "output", "view"]),
    "archive-deletions": (run_archive_deletions, ["input", "output", "view"]),
    "price-forecast-backtest": (run_price_forecast_backtest, ["input", "output"]),
    "tweet-models-without-heavy-authors": (run_tweet_models_without_heavy_authors, ["input", "output"]),
    "refresh-study": (run_refresh_study, ["input", "output"]),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="hypewatch.plans.jobs", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", nargs="+", required=True, help="input files, folders or table root")
    parser.add_argument("--output", help="new output folder")
    parser.add_argument("--quarantine", help="quarantine table folder (tweet-line-quarantine)")
    parser.add_argument("--archive", help="archive folder (tweet-line-quarantine)")
    parser.add_argument("--sql", help="statement over {tweets} (query-tweets)")
    parser.add_argument("--view", help="catalog view that shall show the new table (archive-upsert, archive-deletions)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"hypewatch {args.job}").getOrCreate()
    fn, params = JOBS[args.job]
    single = args.input[0] if len(args.input) == 1 else args.input
    values = {"input": single, "output": args.output, "quarantine": args.quarantine, "archive": args.archive, "sql": args.sql,
              "view": args.view}
    fn(spark, *[values[p] for p in params])


if __name__ == "__main__":
    main()
