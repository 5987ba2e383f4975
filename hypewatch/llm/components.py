"""Connected components of a graph that is a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypewatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root, the smallest node of its component, for every node with an edge.

    ``edges`` has columns a and b. Alternating large-star and small-star steps:
    each links the neighbours of a node to the smallest of them, until every
    component is a star. The number of rounds grows with the logarithm of the
    longest chain. Only a count and a checksum reach the driver, and every round
    is written to the shared checkpoint folder.
    """
    stars = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("v").alias("node"), F.col("u").alias("root")).union(
                stars.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct())
        seen = state
        both = stars.union(stars.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(least, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .union(least.select("v", F.col("m").alias("u"))))
        stars = materialize(small.distinct())
