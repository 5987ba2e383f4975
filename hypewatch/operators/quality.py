"""Checks run before data is merged: batches, archive rows, dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypewatch.functions.dates import hours_between
from hypewatch.session import materialize

LATE_HOURS = 72


def batch_report(classified: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Per batch: lines, usable, quarantined, re-delivered and late lines.

    A usable line is re-delivered when a usable line with the same id comes
    earlier (by landed_at, then line_id). Every id has exactly one first
    delivery, so a batch's re-deliveries are its usable lines minus the
    first deliveries it holds. The lines are parsed once and summed up by
    (batch, id); both counts come from that stored table. The many lines
    without a usable id combine on the map side.
    """
    is_usable = F.col("reason").isNull()
    late = is_usable & (hours_between(F.col("landed_at"), F.col("created_at")) > late_hours)
    by_id = materialize(
        classified.groupBy("batch", F.when(is_usable, F.col("id")).alias("id"))
        .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_lines"),
             F.count_if(is_usable).alias("n_usable"), F.count_if(late).alias("n_late"),
             F.min(F.when(is_usable, F.struct("landed_at", "line_id", "batch"))).alias("first")))
    per_batch = (by_id.groupBy("batch")
                 .agg(F.min("landed_at").alias("landed_at"),
                      *[F.sum(c).alias(c) for c in ("n_lines", "n_usable", "n_late")])
                 .withColumn("n_quarantined", F.col("n_lines") - F.col("n_usable")))
    first = by_id.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("first").alias("first"))
    firsts = first.groupBy(F.col("first.batch").alias("batch")).agg(F.count(F.lit(1)).alias("n_first"))
    return (per_batch.join(firsts, "batch", "left")
            .select("batch", "landed_at", "n_lines", "n_usable", "n_quarantined",
                    (F.col("n_usable") - F.coalesce(F.col("n_first"), F.lit(0))).alias("n_redelivered"),
                    "n_late"))


def late_lines(usable: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Usable lines that landed more than ``late_hours`` after creation."""
    hours = hours_between(F.col("landed_at"), F.col("created_at"))
    return (usable.filter(hours > late_hours)
            .select("line_id", "batch", "id", "created_at", "landed_at", hours.alias("hours_late")))


def duplicate_ids(archive: DataFrame) -> DataFrame:
    """Archive ids on two or more rows, with their number of distinct versions.

    Two aggregates: identical rows collapse first (a heavily copied row
    shrinks to one), then versions are counted per id.
    """
    cols = ["id", "message", "date", "user_id", "user", "followers"]
    versions = archive.filter(F.col("id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    return (versions.groupBy("id")
            .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_rows") >= 2))


def name_collisions(archive: DataFrame) -> DataFrame:
    """Display names used by two or more user ids."""
    per_pair = (archive.filter(F.col("user").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("user", "user_id").agg(F.count(F.lit(1)).alias("c")))
    return (per_pair.groupBy("user")
            .agg(F.count(F.lit(1)).alias("n_ids"), F.sum("c").alias("n_rows"))
            .filter(F.col("n_ids") >= 2))


def dump_report(lines: DataFrame, day, source: str) -> DataFrame:
    """Per dump: lines, empty lines, date lines and the span of their dates."""
    d = lines.select("dump", F.length("value").alias("len"), day.alias("d"))
    return (d.groupBy("dump")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("len") == 0).alias("n_empty"),
                 F.count(F.col("d")).alias("n_date_lines"),
                 F.min("d").alias("first_day"),
                 F.max("d").alias("last_day"))
            .select(F.lit(source).alias("source"), "dump", "n_lines", "n_empty",
                    "n_date_lines", "first_day", "last_day"))


def redeliveries(usable: DataFrame, archive: DataFrame) -> DataFrame:
    """Ids delivered more than once across batches and archive.

    Lines and archive rows are stacked and grouped by id in one aggregate;
    follower counts are compared as a distinct count of non-NULL values.
    """
    lines = usable.select("id", F.lit(True).alias("is_line"), "landed_at", "followers")
    rows = archive.filter(F.col("id").isNotNull()).select(
        "id", F.lit(False).alias("is_line"), F.lit(None).cast("timestamp").alias("landed_at"), "followers")
    both = lines.unionByName(rows)
    return (both.groupBy("id")
            .agg(F.count_if(F.col("is_line")).alias("n_lines"),
                 F.count_if(~F.col("is_line")).alias("n_archive_rows"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"),
                 (F.count_distinct("followers") > 1).alias("followers_changed"))
            .filter(F.col("n_lines") + F.col("n_archive_rows") >= 2))


def version_order(origin="origin") -> F.Column:
    """Sort key of the versions of one tweet; the smallest key wins.

    A batch line beats any archive row; among lines the latest ``landed_at``
    wins, then the largest ``line_id``. Among archive rows the largest
    ``followers`` wins (NULL lowest), then the smallest message, date, user
    and user_id (NULL last). Struct fields compare in order, so the whole
    rule is one value that ``min_by`` can aggregate.
    """
    def nulls_last(c):
        return [F.col(c).isNull(), F.col(c)]

    return F.struct(
        (F.col(origin) != "batch"),
        -F.unix_micros(F.col("landed_at")),
        -F.col("line_id"),
        F.col("followers").isNull(), -F.col("followers"),
        *nulls_last("message"), *nulls_last("date"), *nulls_last("user"), *nulls_last("user_id"),
    )


def pick_latest(candidates: DataFrame, payload) -> DataFrame:
    """One row per id: the version with the smallest :func:`version_order`.

    An aggregate rather than a window: versions of one id are reduced on
    the map side before the shuffle, so an id delivered very many times
    does not load one task with all its copies.
    """
    payload = list(payload)
    best = (candidates.groupBy("id")
            .agg(F.min_by(F.struct(*payload), version_order()).alias("_v")))
    return best.select("id", *[F.col(f"_v.{c}").alias(c) for c in payload])


def latest_versions(usable_flat: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per id: its latest delivered version, tagged with its origin.

    ``usable_flat`` holds the six archive fields plus ``landed_at`` and
    ``line_id``; archive rows without an id are dropped.
    """
    cols = ["id", "message", "date", "user_id", "user", "followers"]
    lines = usable_flat.select(*cols, "landed_at", "line_id", F.lit("batch").alias("origin"))
    rows = archive.filter(F.col("id").isNotNull()).select(
        *cols, F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("bigint").alias("line_id"), F.lit("archive").alias("origin"))
    return pick_latest(lines.unionByName(rows), cols[1:] + ["origin"]).select(*cols, "origin")


def export_differences(weeks: DataFrame, report_a: int, report_b: int) -> DataFrame:
    """Weeks present in both reports whose values differ (NULL equal to NULL)."""
    def side(report, name):
        rows = weeks.filter((F.col("report_id") == report) & F.col("week_start").isNotNull())
        return (rows.groupBy("week_start")
                .agg(F.min_by("value", "line_no").alias(name)))
    a, b = side(report_a, "value_a"), side(report_b, "value_b")
    return (a.join(b, "week_start")
            .filter(~F.col("value_a").eqNullSafe(F.col("value_b")))
            .select("week_start", "value_a", "value_b",
                    (F.col("value_b") - F.col("value_a")).alias("diff")))
