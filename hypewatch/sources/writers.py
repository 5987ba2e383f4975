"""Writers of the study's output formats.

All writers refuse to overwrite an existing folder (Spark's default save
mode), so a finished output is never replaced by accident.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypewatch.operators.panel import newest_first


def _day_text(day) -> F.Column:
    return F.date_format(day, "yyyy-MM-dd")


def write_pairs(counts: DataFrame, path: str, day: str = "day", n: str = "n") -> None:
    """Unordered ``(yyyy-MM-dd,n)`` lines; the NULL-day bucket as ``(,n)``."""
    line = F.format_string("(%s,%d)", F.coalesce(_day_text(F.col(day)), F.lit("")), F.col(n))
    counts.select(line.alias("value")).write.text(path)


def write_day_values(series: DataFrame, path: str, day: str = "day", value: str = "value") -> None:
    """``yyyy-MM-dd, value`` lines in day order, no header; a NULL day or value as an empty cell."""
    line = F.concat_ws(", ", F.coalesce(_day_text(F.col(day)), F.lit("")), F.coalesce(F.col(value).cast("string"), F.lit("")))
    series.orderBy(F.col(day).asc_nulls_last()).select(line.alias("value")).write.text(path)


def write_per_user(series: DataFrame, path: str, user: str = "user", day: str = "day", n: str = "n") -> None:
    """One output folder per user (``named=true/user=<name>``) of ``yyyy-MM-dd, n`` lines.

    Partition values are escaped by Spark, so names with ``/``, quotes or
    non-ASCII letters are kept intact. Spark gives an empty name and NULL the same folder, so
    rows without a user lie under ``named=false``; ``read_per_user`` tells them apart. Lines within a
    user are in day order; the NULL-day bucket is written with an empty day.
    """
    line = F.concat_ws(", ", F.coalesce(_day_text(F.col(day)), F.lit("")), F.col(n).cast("string"))
    (series.select(F.col(user).isNotNull().alias("named"), F.col(user).alias("user"), F.col(day).alias("_day"), line.alias("value"))
     .repartition("user")
     .sortWithinPartitions("named", "user", F.col("_day").asc_nulls_last())
     .drop("_day")
     .write.partitionBy("named", "user").text(path))


def write_ranking(ranking: DataFrame, path: str, user: str = "user", n: str = "n", rank: str = "rank") -> None:
    """``User: <name> Tweets: <n>`` lines, highest first."""
    line = F.format_string("User: %s Tweets: %d", F.col(user), F.col(n))
    ranking.orderBy(rank).select(line.alias("value")).write.text(path)


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Panel as CSV with header, no quotes, missing as ``NA``, newest day first."""
    (newest_first(panel)
     .write.option("header", True).option("nullValue", "NA").option("quote", "")
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def write_json_lines(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Folder of JSON-line files; NULL fields are omitted, an all-NULL row is ``{}``."""
    rows.write.mode(mode).json(path)
