"""The next row in key order, without sorting a whole table in one task."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, key: str, columns: dict[str, str], rows_per_range: int = 250,
              max_ranges: int = 100_000) -> DataFrame:
    """Add, for every row, columns of the row that follows it in the order of ``key``.

    ``columns`` maps existing columns to the names their next values get. The
    last row is followed by the first, and a single row by itself. NULL keys come
    first; rows with equal keys follow each other by the hash of their columns.

    The rows are dealt into key ranges of about ``rows_per_range`` rows. Their bounds are the
    smallest key and keys chosen by a hash, each with the same chance. The first row of each range is therefore known
    beforehand and is sent to the range before it as well, so every range finds
    its next rows alone. The driver holds the bounds only, about ``max_ranges`` at most.
    """
    least = -(1 << 63)
    position = F.coalesce(F.col(key).cast("bigint"), F.lit(least))
    rows, first = df.agg(F.count("*"), F.min(position)).first()
    every = max(rows_per_range, math.ceil(rows / max_ranges))
    found = df.where(F.pmod(F.xxhash64(position, F.lit(3)), F.lit(every)) == 0).select(position.alias("bound")).distinct().collect()
    bounds = sorted({least if first is None else first, *(r["bound"] for r in found)})
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    home = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step) <= position, at + step).otherwise(at))
    here = df.withColumn("_range", home).withColumn("_opens", F.get(table, F.col("_range")) == position)
    before = F.pmod(F.col("_range") - 1, F.lit(len(bounds)))
    dealt = here.withColumn("_to", F.explode(F.when(F.col("_opens"), F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("lent")),
        F.struct(before.alias("range"), F.lit(True).alias("lent"))))
        .otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("lent"))))))
    order = Window.partitionBy("_to.range").orderBy("_to.lent", F.col(key).asc_nulls_first(), F.xxhash64(*columns))
    return (dealt.select("*", *[F.lead(old).over(order).alias(new) for old, new in columns.items()])
            .where(~F.col("_to.lent")).drop("_range", "_opens", "_to"))
