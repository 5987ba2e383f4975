"""Short codes for vectors: each of a few equal parts is replaced by the number of its nearest codebook entry.

The codebooks are learned by ball k-means. The parts assigned to an entry lie in a ball
around it. Another entry can only be nearer to one of them if it is at most twice the
ball's radius away: such entries are the ball's neighbours. A part at distance d from its
own entry is compared only with neighbours within 2 d. In the ball's core there are none,
and around it they divide the ball into rings with more and more of them.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypewatch.session import materialize

#: Components of this size or more are left out, so that squared distances fit into 64 bits.
LARGEST = 1 << 26
ROWS = 4096


def _exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """The integers as floats, if all squared distances between them are exact then: their products are much faster."""
    most = max(int(np.abs(a).max(initial=0)) for a in arrays)
    return [a.astype(np.float64) if 4 * a.shape[-1] * most * most < 1 << 53 else a for a in arrays]


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each entry."""
    return (x * x).sum(1)[:, None] + (entries * entries).sum(1) - 2 * (x @ entries.T)


def _nearest(x: np.ndarray, entries: np.ndarray, own: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each row and the squared distance to it; ties go to the smaller number.

    ``own`` is the entry that each row had before, if any.
    """
    x, entries = _exact(x, entries)
    if own is None:
        apart = _distances(x, entries)
        best = apart.argmin(1)
        return best, apart[np.arange(len(x)), best]
    best, least = own.copy(), ((x - entries[own]) ** 2).sum(1)
    for entry in np.unique(own):
        ball = np.flatnonzero(own == entry)
        gaps = _distances(entries[entry:entry + 1], entries)[0]
        near = np.flatnonzero(gaps <= 4 * least[ball].max())
        near = near[np.argsort(gaps[near], kind="stable")]
        within = np.searchsorted(gaps[near], 4 * least[ball], side="right")
        inner = int((gaps[near] == 0).sum())  # the entry itself and its copies
        if inner > 1:
            best[ball] = near[:inner].min()
        while inner < len(near):
            outer = min(len(near), 2 * inner)
            ring = ball[(within > inner) & (within <= outer)]
            if len(ring):
                asked = np.sort(near[:outer])
                apart = _distances(x[ring], entries[asked])
                at = apart.argmin(1)
                best[ring], least[ring] = asked[at], apart[np.arange(len(ring)), at]
            inner = outer
    return best, least


def _assign(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (row, v, code, error) with new codes; a NULL code is a first one."""
    parts, _, width = books.shape
    for whole in batches:
        for low in range(0, len(whole), ROWS):
            batch = whole.slice(low, ROWS)
            v = batch.column(1).flatten().to_numpy().reshape(len(batch), parts, width)
            code, error = np.zeros((len(batch), parts), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
            before = None
            if not batch.column(2).null_count:
                before = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(code.shape).astype(np.int64)
            for p in range(parts):
                code[:, p], apart = _nearest(v[:, p], books[p], None if before is None else before[:, p])
                error += apart.astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                                             ["row", "v", "code", "error"])


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """Sum and number of the parts of each entry in a task: rows (part, entry, position, total, n)."""
    total, count = np.zeros(shape, dtype=np.int64), np.zeros(shape, dtype=np.int64)
    for batch in batches:
        v = batch.column(0).flatten().to_numpy().reshape(len(batch), shape[0], shape[2])
        code = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(batch), shape[0])
        for p in range(shape[0]):
            np.add.at(total[p], code[:, p], v[:, p])
            count[p] += np.bincount(code[:, p], minlength=shape[1])[:, None]
    at = np.nonzero(count)
    yield pa.RecordBatch.from_arrays([*[pa.array(x.astype(np.int32)) for x in at], pa.array(total[at]), pa.array(count[at])],
                                     ["part", "entry", "position", "total", "n"])


def encode(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Columns row (a struct of all columns of ``vectors``), code and error, and the codebooks.

    ``vectors`` has columns vec_id and v (array<bigint>). Rows are left out where v is NULL, empty or
    holds a NULL or a component of 2^26 or more; shorter vectors are filled up with zeros. Each
    codebook starts with the parts of the smallest ids (NULL last), in that order; there are at most
    256 ``entries``. In each of the ``rounds`` every entry moves to the mean of its parts, rounded
    down, or stays if it has none. ``code`` has a byte for each part, ``error`` is the squared distance
    between a vector and what its code stands for. Codebooks are an array (part, entry, position).

    Only the codebooks and the sums for their entries reach the driver.
    """
    small = F.forall("v", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    usable = vectors.where((F.size("v") > 0) & small).select(F.struct("*").alias("row"), "v")
    wide = usable.agg(F.max(F.size("v"))).first()[0] or parts
    wide = -(-wide // parts) * parts
    rows = usable.select("row", F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(wide) - F.size("v"))).alias("v"))
    first = rows.orderBy(F.asc_nulls_last("row.vec_id"), "v").limit(entries).select("v").toPandas()["v"]
    books = np.array(first.to_list(), dtype=np.int64).reshape(-1, parts, wide // parts).swapaxes(0, 1)
    coded = rows.withColumn("code", F.lit(None).cast("binary"))
    schema = coded.withColumn("error", F.lit(0).cast("bigint")).schema
    for step in range(rounds + 1):
        coded = materialize(coded.mapInArrow(lambda b, books=books: _assign(b, books), schema))
        if step < rounds and books.size:
            sums = (coded.select("v", "code").mapInArrow(lambda b, shape=books.shape: _sums(b, shape),
                                                         "part int, entry int, position int, total bigint, n bigint")
                    .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())
            books = books.copy()
            books[sums["part"], sums["entry"], sums["position"]] = sums["total"] // sums["n"]
    return coded.select("row", "code", "error"), books


def digest(books: np.ndarray) -> str:
    """Lowercase hex SHA-256 of all components of the codebooks as decimal text, separated by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
