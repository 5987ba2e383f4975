"""Mix sources to target weights by systematic sampling.

Every source has a target amount of words. The documents of a source lie in one
line, ordered by size; each takes as much room as the copies expected of it
(target / size of the source). One random offset is added, and a document is
emitted once for every whole number that its room crosses. As documents of
about the same size are neighbours, the words taken come near the target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypewatch.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words divided by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Target of each source: columns source, source_size, target.

    ``sizes`` has columns source and size. Sources in code-point order, NULL last,
    weigh ``weights`` in turn and share the sum of all sizes. No target is above
    ``max_copies`` times its source's size; what is above goes to the others by
    weight. The common level at which no more is above follows from running sums
    over the sources by their limit per weight: this table has a row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(1))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(
                   F.array(*[F.lit(float(w)) for w in weights]),
                   ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * F.lit(float(max_copies))))
    earlier = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    total, weight = F.sum("source_size").over(every), F.sum("weight").over(every)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    reached = sources.withColumn("full", F.col("limit") / F.col("weight")
                                 <= (total - before("limit")) / (weight - before("weight")))
    spent = lambda c: F.sum(F.when(F.col("full"), F.col(c)).otherwise(0.0)).over(every)
    level = F.try_divide(total - spent("limit"), weight - spent("weight"))
    return reached.select("source", "source_size", F.when(F.col("full"), F.col("limit"))
                          .otherwise(F.least(F.col("limit"), level * F.col("weight"))).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, seed: int = 7,
        shards: int = 64, offsets: int = 64) -> DataFrame:
    """Add ``copies``, the times each row is taken, and source_size and target.

    ``docs`` has columns doc_id, source and size, and any others; they are kept,
    except those named like the new ones.
    A row is taken floor or ceil of target / source_size times. Rows of size 0
    count like others but add nothing. Reruns give the same copies; rows that are
    equal in source, size and doc_id are interchangeable. An empty table gives
    an empty result.

    The place of a row in its source is the number of rows in smaller cells of
    (source, size, shard), from a small table of counts, plus its rank in its
    own cell; so a source with most of the rows is spread over many tasks.

    In a small source a single large document decides how near the words taken come to
    the target. Of several random ``offsets``, each source uses the one that comes nearest.
    What an offset takes follows from the table of counts alone.
    """
    cell = ["of", "size", "shard"]
    new = ["source_size", "target", "copies"]
    of = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in new]).alias("row"), of.alias("of"), "size", "doc_id",
                         F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).alias("shard"))
    earlier = Window.partitionBy("of").orderBy("size", "shard").rowsBetween(Window.unboundedPreceding, -1)
    cells = materialize(placed.groupBy(*cell).agg(F.count("*").alias("rows")).withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
    targets = source_targets(cells.select(F.when(~F.col("of.none"), F.col("of.name")).alias("source"), (F.col("size") * F.col("rows")).alias("size")),
                             weights, max_copies)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = targets.select(of.alias("of"), "source_size", "target", rate.alias("rate"))

    crossed = lambda place: F.floor(place * F.col("rate") + F.col("offset"))
    tried = cells.join(targets, "of").withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(offsets)))).withColumn(
        "offset", F.pmod(F.xxhash64(F.lit(seed), "of", "i"), F.lit(1 << 20)) / float(1 << 20))
    taken = F.col("size") * (crossed(F.col("before") + F.col("rows")) - crossed(F.col("before")))
    found = [F.first(c).alias(c) for c in ("source_size", "target", "rate")]
    missed = tried.groupBy("of", "offset").agg(F.sum(taken).alias("taken"), *found).withColumn("missed", F.abs(F.col("taken") - F.col("target")))
    best = missed.groupBy("of").agg(F.min_by(F.struct("offset", "source_size", "target", "rate"), F.struct("missed", "offset")).alias("best"))
    cells = cells.join(materialize(best.select("of", "best.*")), "of")

    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("doc_id"))
    place = F.col("before") + F.col("rank")
    return (placed.withColumn("rank", rank).join(cells, cell)
            .withColumn("copies", F.least(crossed(place) - crossed(place - 1), F.ceil("rate"))).select("row.*", *new))
