"""Text, CSV and JSON-line readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hypewatch.operators.panel import coerce_columns
from hypewatch.schemas import TWEET_ARCHIVE

# A count pair as the counting jobs write it: "(2016-07-27,12)". The NULL-day
# bucket is written "(,n)" and does not match.
PAIR_PATTERN = r"^\((\d{4}-\d{2}-\d{2}),(-?\d+)\)$"


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """One row per line of the given text files or folders (column ``value``)."""
    return spark.read.text(paths)


def read_tweet_json(spark: SparkSession, paths, schema: T.StructType = TWEET_ARCHIVE) -> DataFrame:
    """JSON-line tweets (flat archive by default) read with a given schema."""
    return spark.read.schema(schema).json(paths)


def read_series_csv(spark: SparkSession, path, columns) -> DataFrame:
    """Daily series from a CSV file with header whose cells may carry spaces.

    ``columns`` lists ``(name, type)``, or ``(name, type, header)`` where the file
    calls the column otherwise. Columns are found by their trimmed header, in any
    order; one that the file lacks is an error. Cells are read as text, trimmed and
    converted one by one: a blank or malformed cell becomes NULL instead of
    failing or nulling its neighbours.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
           .option("mode", "PERMISSIVE").csv(path))
    found = {c.strip(): c for c in raw.columns}
    cells = raw.select(*[F.nullif(F.trim(F.col(f"`{found[(*header, name)[0]]}`")), F.lit("")).alias(name) for name, _, *header in columns])
    return coerce_columns(cells, {name: dtype for name, dtype, *_ in columns})


def read_pairs(spark: SparkSession, paths) -> DataFrame:
    """Daily series from ``(yyyy-MM-dd,n)`` pair files, in any order and split.

    The NULL-day bucket ``(,n)`` and malformed lines give no row.
    """
    lines = read_lines(spark, paths)
    day = F.try_to_date(F.regexp_extract("value", PAIR_PATTERN, 1), "yyyy-MM-dd")
    n = F.regexp_extract("value", PAIR_PATTERN, 2).try_cast("bigint")
    return (lines.filter(F.col("value").rlike(PAIR_PATTERN))
            .select(day.alias("day"), n.alias("n"))
            .filter(F.col("day").isNotNull() & F.col("n").isNotNull()))


def read_per_user(spark: SparkSession, path: str) -> DataFrame:
    """``user, day, n`` from the folders of ``writers.write_per_user``."""
    lines = spark.read.schema("value string, named boolean, user string").text(path)
    cells = F.split("value", ", ")
    return lines.select(F.when(F.col("named"), F.coalesce("user", F.lit(""))).alias("user"),
                        F.try_to_date(cells[0], "yyyy-MM-dd").alias("day"), cells[1].try_cast("bigint").alias("n"))


def read_trend_reports(spark: SparkSession, paths) -> DataFrame:
    """Lines of search-interest report files: ``report, line_no, value``.

    Each file is read whole (reports are small), split into lines and
    numbered from 1; files are processed in parallel and named by path.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("report"),
        F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n").alias("lines"))
    numbered = files.select("report", F.inline(F.arrays_zip(
        F.sequence(F.lit(1), F.size("lines")).alias("line_no"), F.col("lines").alias("value"))))
    return numbered.select("report", F.col("line_no").cast("int").alias("line_no"), "value")
