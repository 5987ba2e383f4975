"""Near duplicates found by MinHash signatures, verified step by step.

1. A signature holds for each of many hash functions one byte of the least hash of a
   document's shingles. Two documents agree in a byte about as often as their sets are
   similar. Documents with equal sets are one class and are compared once.
2. Bytes are put together to bands. Documents that agree in a whole band are candidates.
3. A pair of candidates is compared one batch of bytes at a time. It is given up as soon as
   the agreement so far leaves at most a chosen probability that it is similar enough.
4. What survives is verified on the full shingle sets.

Bands that many documents share are never compared pair by pair at first. Each document is
compared with one other only, the smallest one of the bands that it shares most often. This
joins copies to groups. Afterwards, only documents of different groups that still share a
band are compared, those outside a band's largest group with all others.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypewatch.llm.components import connected_components
from hypewatch.llm.hashing import MULTIPLIER, U64, Windows, mix, portions
from hypewatch.llm.near_duplicates import SEGMENT, shingle_sets
from hypewatch.session import materialize

#: Bytes of a band; with the band's number they fill a 64-bit integer.
BAND = 7
#: Bytes of two signatures that are compared at a time.
BATCH = 8 * BAND
#: Shingles that a task holds at a time on each side of a comparison, unless a single document has more.
ROOM = 1 << 22
CELL = ["cell", "block", "part"]


def signatures(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """For each set (of hashes, none empty) one 64-bit integer a band: its number, then seven bytes."""
    out = np.zeros((len(sets), bands), dtype=U64)
    starts = np.cumsum([0, *map(len, sets)])
    values = (np.concatenate(sets) >> U64(32)).astype(np.uint32)
    factor = (mix(np.arange(1, 2 * bands * BAND + 1, dtype=U64) * U64(MULTIPLIER)) >> U64(32)).astype(np.uint32) | np.uint32(1)
    for i in range(bands * BAND):
        hashes = (values ^ factor[2 * i]) * factor[2 * i + 1]
        least = np.minimum.reduceat(hashes, starts[:-1])
        byte = mix(least.astype(U64)) & U64(255)
        out[:, i // BAND] |= byte << U64(8 * (i % BAND))
    return out | (np.arange(bands, dtype=U64) << U64(8 * BAND))


def _digest(shingles: np.ndarray) -> int:
    """One number for a set; sets count as equal where it is."""
    return int(mix(mix(shingles ^ U64(MULTIPLIER)).sum(keepdims=True) + U64(len(shingles))).view(np.int64)[0])


def least_agreement(bytes_: int, percent: int, miss: float) -> int:
    """How many of the bytes must agree for a pair to stay a candidate.

    With a uniform prior, the chance to agree in a byte has a beta distribution after the
    comparison. A pair is given up when it reaches the chance of sets as similar as asked with
    a probability of at most ``miss``.
    """
    chance = percent / 100 + (1 - percent / 100) / 256
    probability, agree = 0.0, -1
    while probability <= miss:
        agree += 1
        probability += math.comb(bytes_ + 1, agree) * chance**agree * (1 - chance)**(bytes_ + 1 - agree)
    return agree


def _survivors(bands: np.ndarray, sizes: np.ndarray, cell: dict[str, np.ndarray], percent: int, miss: float) -> Iterator[np.ndarray]:
    """Arrays of pairs of row numbers in a cell that may be similar enough.

    Rows that ask are paired with those of other groups. Of two rows outside the largest group, the one
    with the smaller digest asks. Pairs that agree in an earlier band have their place there.
    """
    asks, data = np.flatnonzero(cell["asks"]), np.flatnonzero(~cell["asks"])
    text = bands.view(np.uint8).reshape(len(bands), -1, 8)[:, :, :BAND].reshape(len(bands), -1)
    earlier = int(cell["earlier"][0])
    step = max(1, (1 << 18) // max(1, len(data)))
    for low in range(0, len(asks), step):
        i, j = (x.ravel() for x in np.meshgrid(asks[low:low + step], data, indexing="ij"))
        fits = (cell["root"][i] != cell["root"][j]) & (~cell["other"][j] | (cell["digest"][i] < cell["digest"][j]))
        fits &= np.minimum(sizes[i], sizes[j]) * 100 >= np.maximum(sizes[i], sizes[j]) * percent
        i, j = i[fits], j[fits]
        agree = np.zeros(len(i), dtype=np.int64)
        for start in range(0, text.shape[1], BATCH):
            end = min(text.shape[1], start + BATCH)
            agree += (text[i, start:end] == text[j, start:end]).sum(1)
            kept = agree >= least_agreement(end, percent, miss)
            i, j, agree = i[kept], j[kept], agree[kept]
        new = ~(bands[i, :earlier] == bands[j, :earlier]).any(1)
        if new.any():
            yield np.stack([i[new], j[new]])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell; they follow each other, but batches may cut them."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch[c].to_numpy().astype(np.int64) for c in CELL])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and tuple(keys[:, a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held, last = [*held, batch.slice(a, b - a)], tuple(keys[:, a])
    if held:
        yield pa.Table.from_batches(held)


def _columns(rows: pa.Table) -> dict[str, np.ndarray]:
    return {c: rows[c].to_numpy() for c in ("asks", "earlier", "other", "root", "digest")}


def _possible(batches: Iterator[pa.RecordBatch], percent: int, miss: float) -> Iterator[pa.RecordBatch]:
    """The rows of each cell that have a candidate left in it, without signatures."""
    for rows in _runs(batches):
        bands = rows["bands"].combine_chunks().flatten().to_numpy().view(U64).reshape(len(rows), -1)
        near = list(_survivors(bands, rows["n"].to_numpy(), _columns(rows), percent, miss))
        if near:
            yield from rows.drop_columns(["bands", "n"]).take(pa.array(np.unique(np.concatenate(near, axis=1)))).to_batches()


def _verify(batches: Iterator[pa.RecordBatch], size: int, bands: int, percent: int, miss: float) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of each cell that join groups, each verified on the full sets."""
    windows, unpack = Windows(SEGMENT), zstandard.ZstdDecompressor().decompress
    for rows in _runs(batches):
        sets = [shingles for text in rows["packed"] for shingles in
                shingle_sets(windows, pa.array([unpack(text.as_py())], pa.binary()).cast(pa.string()), size)]
        cell, found, above = _columns(rows), [], {}

        def top(node, above=above):
            while node in above:
                node = above[node]
            return node

        for pairs in _survivors(signatures(sets, bands), np.array([len(s) for s in sets]), cell, percent, miss):
            for i, j in pairs.T.tolist():
                a, b = top(int(cell["root"][i])), top(int(cell["root"][j]))
                if a != b:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        above[max(a, b)] = min(a, b)
                        found.append((cell["digest"][i], cell["digest"][j]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])


def _sign(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    """A row (doc_id, version, digest, n, bands) for each text."""
    windows = Windows(SEGMENT)
    for batch in portions(batches, 2, 1 << 20):
        sets = list(shingle_sets(windows, batch.column(2), size))
        full = [s for s in sets if len(s)]
        signed = iter(signatures(full, bands).view(np.int64) if full else ())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array([_digest(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([next(signed) if len(s) else None for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "version", "digest", "n", "bands"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in portions(batches, 2):
        texts = [pack(text.as_buffer() if text.is_valid else b"") for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.binary())], ["doc_id", "version", "packed"])


def _rooms(shingles: str):
    return F.ceil(F.expr(shingles) / ROOM).cast("int")


def _room(rooms: str):
    return F.pmod(F.xxhash64("digest"), F.col(rooms)).cast("int")


def _every(rooms: str):
    return F.explode(F.sequence(F.lit(0), F.col(rooms) - 1))


def _with_smallest(members: DataFrame) -> DataFrame:
    """Cells in which the smallest document of several bands is compared with those that share it most often."""
    often = members.where("digest != least").groupBy("digest", "n", "least").count()
    chosen = often.groupBy("digest", "n").agg(F.max_by("least", F.struct("count", "least")).alias("cell"))
    cells = chosen.groupBy("cell").agg(_rooms("sum(n)").alias("parts"))
    data = chosen.join(cells, "cell").select("cell", _room("parts").alias("part"), F.lit(False).alias("asks"), "digest")
    asks = cells.select("cell", _every("parts").alias("part"), F.lit(True).alias("asks"), F.col("cell").alias("digest"))
    return data.union(asks).select("cell", F.lit(0).alias("block"), "part", "asks", F.lit(0).alias("earlier"), F.lit(False).alias("other"),
                                   F.col("digest").alias("root"), "digest")


def _between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Cells for the bands that several groups share: documents outside the largest group ask all others."""
    rows = materialize(members.join(groups, F.col("digest") == F.col("node"), "left")
                       .select("band", "digest", "n", F.coalesce("root", "digest").alias("root")))
    sizes = rows.groupBy("band", "root").agg(F.sum("n").alias("n"))
    several = (sizes.groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("main"), _rooms("sum(n)").alias("parts"),
                                         _rooms("sum(n) - max(n)").alias("blocks"), F.count("*").alias("groups")).where("groups > 1"))
    rows = rows.join(several, "band").withColumn("other", F.col("root") != F.col("main"))
    data = rows.select("band", _every("blocks").alias("block"), "parts", F.lit(False).alias("asks"), "other", "root", "digest")
    asks = rows.where("other").select("band", _room("blocks").alias("block"), _every("parts").alias("part"), F.lit(True).alias("asks"),
                                      "other", "root", "digest")
    data = data.select("band", "block", _room("parts").alias("part"), "asks", "other", "root", "digest")
    return data.union(asks).select(F.col("band").alias("cell"), "block", "part", "asks",
                                   F.shiftrightunsigned("band", 8 * BAND).cast("int").alias("earlier"), "other", "root", "digest")


def near_duplicates(docs: DataFrame, size: int = 3, percent: int = 85, bands: int = 32, miss: float = 1e-6) -> DataFrame:
    """Columns doc_id, version, n_shingles and component_id for every row of ``docs``.

    ``docs`` has columns doc_id and text; others are ignored. A-Z count as lower case, and
    words end at ASCII white space. The set of a document holds its distinct shingles of ``size``
    words; a shorter text is one shingle. Documents link when 100 * common >= ``percent`` * all
    shingles of both. component_id is the smallest doc_id that links reach, the document's own
    included. A text that is NULL or has no words links with nothing. Rows with equal ids keep
    apart by ``version``, a hash of the text. An empty table gives an empty one.

    Every link found is exact. A link is missed if no band agrees, which at 85 percent happens to
    one pair in 200,000 with 32 ``bands``, or if a comparison gives it up (``miss``).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.hash("text").alias("version"), "text")
    known = materialize(texts.mapInArrow(lambda b: _sign(b, size, bands), f"doc_id {kind}, version int, digest bigint, n bigint, bands array<bigint>"))
    classes = materialize(known.where("n > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "version", "n", "bands")).alias("one"),
                                                                       F.min("doc_id").alias("smallest")).select("digest", "smallest", "one.*"))
    banded = classes.select("digest", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("digest").alias("least"), F.count("*").alias("documents")).where("documents > 1")
    members = materialize(banded.join(shared.drop("documents"), "band"))
    wanted = classes.join(members.select("digest").distinct(), "digest").select(
        F.col("doc_id").alias("id"), F.col("version").alias("hash"), "digest")
    packed = texts.mapInArrow(_pack, f"doc_id {kind}, version int, packed binary")
    packed = materialize(packed.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("hash")))
                         .dropDuplicates(["digest"]).select("digest", "packed"))

    def links(cells: DataFrame) -> DataFrame:
        kinds = "cell bigint, block int, part int, asks boolean, earlier int, other boolean, root bigint, digest bigint"
        order = [c.split()[0] for c in kinds.split(", ")]
        possible = materialize(cells.join(classes.select("digest", "n", "bands"), "digest").select(*order, "n", "bands")
                               .repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(lambda b: _possible(b, percent, miss), kinds))
        return materialize(possible.join(packed, "digest").select(*order, "packed").repartition(*CELL).sortWithinPartitions(*CELL)
                           .mapInArrow(lambda b: _verify(b, size, bands, percent, miss), "a bigint, b bigint"))

    found = links(_with_smallest(members))
    found = found.union(links(_between_groups(members, connected_components(found))))
    named = (classes.select("digest", "smallest").join(connected_components(found), F.col("digest") == F.col("node"), "left")
             .withColumn("root", F.coalesce("root", "digest")))
    least = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = named.join(least, "root").select("digest", "component_id")
    return (known.join(named, "digest", "left")
            .select("doc_id", "version", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
