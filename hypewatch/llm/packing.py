"""Batches of documents of about the same length, with as little padding as possible.

All sequences of a bucket are padded to its upper bound. The bounds that waste least
follow from the histogram of all lengths by dynamic programming. Inside a bucket,
batches of equal shape hold as many sequences as a token budget allows.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending. For k buckets, the best last cut moves
    up with the longest length covered, so each half of the lengths only tries the
    cuts on its side of the middle one's.
    """
    if not len(lengths):
        return []
    rows = np.append(0, np.cumsum(counts)).astype(np.float64)
    used = np.append(0, np.cumsum(counts * lengths)).astype(np.float64)
    size = len(lengths)
    cost = np.append(0.0, lengths * rows[1:] - used[1:])
    cuts = []
    for _ in range(min(buckets, size) - 1):
        better, cut = cost.copy(), np.zeros(size + 1, dtype=np.int64)
        work = [(1, size, 0, size - 1)]
        while work:
            low, high, first, last = work.pop()
            if low > high:
                continue
            middle = (low + high) // 2
            tried = np.arange(first, min(last, middle - 1) + 1)
            waste = cost[tried] + lengths[middle - 1] * (rows[middle] - rows[tried]) - (used[middle] - used[tried])
            best = int(np.argmin(waste))
            better[middle], cut[middle] = waste[best], tried[best]
            work += [(low, middle - 1, first, cut[middle]), (middle + 1, high, cut[middle], last)]
        cost = better
        cuts.append(cut)
    bounds, at = [int(lengths[-1])], size
    for cut in reversed(cuts):
        at = int(cut[at])
        if at == 0:
            break
        bounds.append(int(lengths[at - 1]))
    return sorted(bounds)


def pack(docs: DataFrame, length: str = "n_tokens", buckets: int = 16, budget: int = 65_536, multiple: int = 8,
         rows_per_shard: int = 5_000) -> DataFrame:
    """Add bucket (padded length), shard, batch and padding to each row of ``docs``.

    A batch is known by (bucket, shard, batch); it holds budget / bucket sequences at
    most, or one that alone is longer than ``budget``. Lengths are padded to a multiple
    of ``multiple``; NULL or zero counts as an empty sequence in the smallest bucket.
    Existing columns with these names are replaced. ``docs`` is read twice: pass a
    table that is stored.

    The driver gets the histogram, a row per distinct padded length. A bucket with
    many rows is cut into shards by a hash, each with at most one batch that is not full.
    """
    padded = (F.ceil(F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(1)) / multiple) * multiple).cast("bigint")
    docs = docs.drop("bucket", "shard", "batch", "padding")
    found = docs.groupBy(padded.alias("length")).agg(F.count("*").alias("rows")).toPandas().sort_values("length")
    lengths, rows = found["length"].to_numpy(np.int64), found["rows"].to_numpy(np.int64)
    bounds = best_bounds(lengths, rows, buckets) or [multiple]
    total = np.append(0, np.cumsum(rows))
    at = np.searchsorted(lengths, bounds, side="right")
    shards = [max(1, -(-int(n) // rows_per_shard)) for n in np.diff(np.append(0, total[at]))]
    choose = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("_number"))
    dealt = (docs.withColumn("_number", F.lit(1) + sum((padded > b).cast("int") for b in bounds[:-1]))
             .withColumn("bucket", choose(bounds).cast("bigint"))
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), choose(shards)).cast("int")))
    place = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy(F.xxhash64("doc_id"), "doc_id")) - 1
    return (dealt.withColumn("batch", F.floor(place / F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket")))))
            .withColumn("padding", F.col("bucket") - F.coalesce(F.col(length), F.lit(0))).drop("_number"))
