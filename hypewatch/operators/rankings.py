"""Most active authors and most retweeted tweets.

Rankings count with a partial/final aggregate (a hot name is combined on the
map side) and cut with a global top-k (``TakeOrderedAndProject``), so only k
rows per partition ever meet. Ties are broken by the key, ascending by code
point (Spark compares strings by their UTF-8 bytes, which is code point order).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypewatch.session import materialize


def rank_top(counts: DataFrame, key: str, k: int, n: str = "n") -> DataFrame:
    """``rank, key, n`` for the k largest ``n`` (ties by ``key`` ascending)."""
    order = [F.col(n).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, n)


def top_by_count(rows: DataFrame, key: str, k: int = 5, alias: str | None = None) -> DataFrame:
    """Rows per non-NULL ``key``, repeats counted again, top ``k``."""
    name = alias or key
    counts = (rows.filter(F.col(key).isNotNull())
              .groupBy(F.col(key).alias(name)).agg(F.count(F.lit(1)).alias("n")))
    return rank_top(counts, name, k)


def user_timestamp_counts(archive: DataFrame, name: str) -> DataFrame:
    """Rows of one display name per exact creation text, newest text first.

    The text sorts by weekday name first, as the original tool did; a NULL
    text is its own row and sorts last.
    """
    mine = archive.filter(F.col("user") == F.lit(name))
    return (mine.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("user"), "date", "n")
            .orderBy(F.col("date").desc_nulls_last()))


def top_retweeted(objects: DataFrame, k: int = 10) -> DataFrame:
    """Ids with the highest retweet count (their largest over all lines).

    Text and author come from the line with that count and the smallest
    line id; ties in count go to the smaller id.
    """
    per_id = (objects.filter(F.col("retweet_count").isNotNull())
              .groupBy("id")
              .agg(F.max("retweet_count").alias("retweet_count"),
                   F.min_by(F.struct("text", "user_name"),
                            F.struct(-F.col("retweet_count"), F.col("line_id"))).alias("w")))
    order = [F.col("retweet_count").desc(), F.col("id").asc()]
    top = per_id.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id",
                      F.col("w.user_name").alias("user_name"), F.col("w.text").alias("text"),
                      "retweet_count")


def first_line_per_id(lines: DataFrame, *cols: str) -> DataFrame:
    """One row per id with ``cols`` taken from its line with the smallest line id."""
    return (lines.groupBy("id")
            .agg(F.min_by(F.struct(*cols), F.col("line_id")).alias("f"))
            .select("id", *[F.col(f"f.{c}").alias(c) for c in cols]))


def page_by_id(tag_lines: DataFrame, max_id=None, n: int = 1000) -> DataFrame:
    """The n newest ids at or below ``max_id`` and the cursor of the next page."""
    rows = tag_lines if max_id is None else tag_lines.filter(F.col("id") <= F.lit(max_id))
    per_id = first_line_per_id(rows, "created_at", "user_name", "text")
    page = per_id.orderBy(F.col("id").desc()).limit(n)
    whole = Window.partitionBy()
    return page.select("id", "created_at", "user_name", "text",
                       (F.min("id").over(whole) - 1).alias("next_max_id"))


#: Id ranges that are numbered side by side when paging.
RANGES = 200


def page_through(tag_lines: DataFrame, n: int = 1000, limit: int = 1_000_000) -> DataFrame:
    """Every page of the id-cursor search at once: ``page, id`` up to ``limit`` ids.

    Walking the cursor page by page visits the distinct ids in descending
    order, n at a time, so the pages follow from the place of each id. Ids are
    numbered within ranges, cut at quantiles, and the sizes of the ranges above
    are added: no task sees more than one range.
    """
    ids = materialize(tag_lines.select("id").distinct())
    bounds = ids.agg(F.percentile_approx("id", [i / RANGES for i in range(1, RANGES)], 100 * RANGES)).first()[0] or []
    ids = ids.withColumn("_range", F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"),
                                                   lambda bound: bound > F.col("id"))))
    above = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ids.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(F.col("id").desc()))
    return (ids.join(before, "_range").select(rank.alias("_rank"), "id").where(F.col("_rank") <= limit)
            .select(F.ceil(F.col("_rank") / F.lit(n)).cast("int").alias("page"), "id"))
