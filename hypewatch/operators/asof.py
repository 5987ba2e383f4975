"""The latest known value at a point in time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(points: DataFrame, facts: DataFrame, on: str = "day") -> DataFrame:
    """Each distinct ``on`` of ``points`` with the fact (a struct) of the same or the nearest earlier date.

    ``facts`` has one row for each date. Points and facts are sorted together, so no point is
    compared with facts other than its own. The sort runs year by year; what was known at the end
    of earlier years comes from a table with a row for each year. A point before the first fact has NULL.
    """
    fact = F.struct(*facts.columns)
    rows = (points.select(on).distinct().withColumn("fact", F.lit(None).cast(facts.select(fact).schema[0].dataType))
            .union(facts.select(on, fact)).withColumn("year", F.year(on)))
    ended = rows.groupBy("year").agg(F.max_by("fact", F.when(F.col("fact").isNotNull(), F.col(on))).alias("last"))
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    ended = ended.select("year", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    known = F.last("fact", ignorenulls=True).over(Window.partitionBy("year").orderBy(on, F.col("fact").isNull()))
    return (rows.withColumn("known", known).where(F.col("fact").isNull()).join(ended, "year")
            .select(on, F.coalesce("known", "earlier").alias("fact")))
