"""Influence in a graph: an account counts for more when influential ones point to it."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypewatch.session import materialize


def _sum(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts).groupBy("account").agg(F.sum("value").alias("value"))


def influence(edges: DataFrame, follow: float = 0.85, rest: float = 1e-12) -> DataFrame:
    """Columns account and influence for every account of ``edges`` (source, target, weight).

    A reader starts anywhere, goes on to an account that the current one points to with the
    chance ``follow``, in proportion to the weights, and otherwise starts anew, as it does where
    there is no way on. Influence is the share of time spent at an account; all shares sum to 1.

    The shares are those of the expected visits between two new starts. These are summed up by
    the number of steps taken: each round moves the visits of the last one a step on, and only
    accounts that still get some take part. It ends when less than ``rest`` of all visits is left to come.
    """
    out = edges.groupBy(F.col("source").alias("from")).agg(F.sum("weight").alias("all"))
    links = materialize(edges.join(out, F.col("source") == F.col("from"))
                        .select("source", "target", (follow * F.col("weight") / F.col("all")).alias("share")))
    accounts = materialize(links.select(F.explode(F.array("source", "target")).alias("account")).distinct().withColumn("value", F.lit(1.0)))
    visits, step = [accounts], accounts
    total = accounts.count()
    while True:
        step = materialize(links.join(step, F.col("source") == F.col("account"))
                           .groupBy(F.col("target").alias("account")).agg(F.sum(F.col("share") * F.col("value")).alias("value")))
        moved = step.agg(F.sum("value")).first()[0] or 0.0
        total += moved
        visits.append(step)
        if moved * follow <= rest * (1 - follow) * total:
            return _sum(visits).select("account", (F.col("value") / total).alias("influence"))
        if len(visits) > 10:
            visits = [materialize(_sum(visits))]
