"""Groups of documents whose sets of word shingles are nearly the same.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. All links count, so the groups are exact:

1. Documents with equal sets are one class and are compared once.
2. In any fixed order of all shingles, two similar sets share one among the first
   few of each (the prefix). The first order puts shingles of many documents last,
   so that common passages bring few documents together.
3. Sets that share a prefix shingle, and whose sizes allow the threshold, meet in
   the cell of the smallest of them. A large cell is cut into blocks, and every
   pair of blocks is a cell of its own.
4. A histogram of its hashes stands for each set at first. Two histograms bound the
   overlap from above; texts are sent only to cells where they can have a link.
5. In a cell, a pair must also share a prefix shingle in a second and in a third
   order (the reverse of the hashes, and another hash) before its overlap counts.
   Only the links of a spanning forest leave a cell.
6. Connected components of these links are the groups.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypewatch.llm.components import connected_components
from hypewatch.llm.hashing import U64, Windows, flat, mix, portions
from hypewatch.session import materialize

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
SEGMENT = 1 << 20


def _words(windows: Windows, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a batch, and the number of the first word of each text."""
    gap = SPACE[data]
    first = ~gap
    first[1:] &= gap[:-1]
    opens = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[opens] = ~gap[opens]
    start = np.flatnonzero(first)
    last = ~gap
    last[:-1] &= gap[1:]
    last[opens[opens > 0] - 1] = ~gap[opens[opens > 0] - 1]
    end = np.flatnonzero(last) + 1
    out = np.zeros(len(start), dtype=U64)
    done = 0
    while done < len(start):
        low = start[done]
        stop = max(done + 1, int(np.searchsorted(end, low + SEGMENT, side="right")))
        part = LOWER[data[low:end[stop - 1]]]
        if len(part) > windows.size:
            windows = Windows(len(part))
        out[done:stop] = windows.hashes(windows.sums(part), start[done:stop] - low, end[done:stop] - low)
        done = stop
    return out, np.searchsorted(start, bounds)


def shingle_sets(windows: Windows, texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; see ``near_duplicate_groups``."""
    words, bounds = _words(windows, *flat(texts))
    rolled = np.zeros(max(0, len(words) - size + 1), dtype=U64)
    for i in range(size):
        rolled = mix(rolled + words[i:i + len(rolled)])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= size:
            yield np.unique(rolled[a:b - size + 1])
        elif b > a:
            whole = np.array([b - a], dtype=U64)
            for i in range(a, b):
                whole = mix(whole + words[i:i + 1])
            yield whole
        else:
            yield np.zeros(0, dtype=U64)


def _digest(shingles: np.ndarray) -> int:
    """One number for a set; sets count as equal where it is."""
    pair = np.array([shingles.sum(), len(shingles)], dtype=U64)
    return int(mix(pair[:1] + mix(mix(shingles).sum(keepdims=True) + pair[1:])).view(np.int64)[0])


def _prefix(n: int, percent: int) -> int:
    return n - -(-n * percent // 100) + 1


def _histogram(shingles: np.ndarray) -> bytes:
    """How many shingles have each value of their last bits, 255 at most; two to four a bin for most sets."""
    size = 1 << min(12, max(4, len(shingles).bit_length() - 2))
    return np.minimum(np.bincount((shingles & U64(size - 1)).astype(np.int64), minlength=size), 255).astype(np.uint8).tobytes()


def _summaries(batches: Iterator[pa.RecordBatch], size: int, share: float) -> Iterator[pa.RecordBatch]:
    """A row (doc_id, version, digest, n, histogram) for each text, and (token, docs) for shingles common in the batch."""
    windows = Windows(SEGMENT)
    for batch in portions(batches, 2):
        digests, counts, histograms, sets = [], [], [], {}
        for shingles in shingle_sets(windows, batch.column(2), size):
            digests.append(_digest(shingles))
            counts.append(len(shingles))
            histograms.append(_histogram(shingles))
            sets[digests[-1]] = shingles
        token, docs = np.unique(np.concatenate([*sets.values(), np.zeros(0, U64)]), return_counts=True)
        often = docs >= max(4, share * len(batch))
        token, docs = token[often].view(np.int64), docs[often]
        more, rows = len(token), len(batch)
        pad = lambda values, kind: pa.concat_arrays([pa.array(values, kind), pa.nulls(more, kind)])
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([batch.column(0), pa.nulls(more, batch.column(0).type)]), pad(batch.column(1), pa.int32()),
             pad(digests, pa.int64()), pad(counts, pa.int32()), pad(histograms, pa.binary()),
             pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(token)]),
             pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(docs, pa.int64())])],
            ["doc_id", "version", "digest", "n", "histogram", "token", "docs"])


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The prefix of each set in the first order: token, digest, n, common."""
    windows = Windows(SEGMENT)
    known, docs = common
    for batch in portions(batches, 0):
        out, digests, counts, flags, seen = [], [], [], [], set()
        for shingles in shingle_sets(windows, batch.column(0), size):
            digest = _digest(shingles)
            if not len(shingles) or digest in seen:
                continue
            seen.add(digest)
            take = _prefix(len(shingles), percent)
            at = np.searchsorted(known, shingles)
            weight = np.where(known[np.minimum(at, len(known) - 1)] == shingles, docs[np.minimum(at, len(known) - 1)], 0)
            first = np.argsort(weight, kind="stable")[:take]
            out.append(shingles[first])
            flags.append(weight[first] > 0)
            digests.append(digest)
            counts.append(len(shingles))
        if out:
            sizes = [len(x) for x in out]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(out).view(np.int64)), pa.array(np.repeat(np.array(digests), sizes)),
                 pa.array(np.repeat(np.array(counts, dtype=np.int32), sizes)), pa.array(np.concatenate(flags))],
                ["token", "digest", "n", "common"])


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The members of each cell that can have a link there; rows (hub, i, j, own, digest, n, histogram) in order of cells.

    What two histograms differ by is at most the number of shingles that only one set has.
    Pairs inside a block are left to the cell of that block alone.
    """
    def rows():
        for batch in batches:
            yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)

    def table(kept):
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
            zip(*kept, strict=True), (pa.int64(), pa.int32(), pa.int32(), pa.int64()), strict=True)], ["hub", "i", "j", "digest"])

    kept = []
    for cell, found in groupby(rows(), key=lambda row: row[:3]):
        _, _, _, own, digest, n, histogram = zip(*found, strict=True)
        own, n, size = np.array(own), np.array(n, dtype=np.int64), min(map(len, histogram))
        bins = np.stack([np.frombuffer(h, np.uint8).reshape(-1, size).sum(0, dtype=np.int32) for h in histogram])
        near = np.zeros(len(n), dtype=bool)
        for k in range(1, len(n)):
            total = n[:k] + n[k]
            common = (total - np.abs(bins[:k] - bins[k]).sum(1)) // 2
            fits = (common * 100 >= percent * (total - common)) & ((cell[1] == cell[2]) | (own[:k] != own[k]))
            near[:k] |= fits
            near[k] = fits.any()
        kept += [(*cell, digest[k]) for k in np.flatnonzero(near).tolist()]
        if len(kept) > 10_000:
            yield table(kept)
            kept = []
    if kept:
        yield table(kept)


def _share_prefix(sets: list[np.ndarray], order, percent: int) -> np.ndarray:
    """Which pairs share a shingle in the prefixes of one more order."""
    return _overlaps([order(s)[:_prefix(len(s), percent)] for s in sets]) > 0


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements for all pairs of sets, as a product of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    kept = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[kept]], owner[kept]
    out = np.zeros((len(sets), len(sets)))
    for low in range(0, int(shared.sum()), 1 << 14):
        part = (column >= low) & (column < low + (1 << 14))
        matrix = np.zeros((len(sets), min(1 << 14, int(shared.sum()) - low)), dtype=np.float32)
        matrix[owner[part], column[part] - low] = 1
        out += matrix @ matrix.T
    return out


def _links(names: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links between the sets of one cell."""
    n = np.array([len(s) for s in sets], dtype=np.float64)
    near = np.minimum.outer(n, n) * 100 >= np.maximum.outer(n, n) * percent
    near &= _share_prefix(sets, lambda s: s[::-1], percent) & _share_prefix(sets, lambda s: s[np.argsort(mix(s))], percent)
    both = _overlaps(sets)
    near &= both * 100 >= percent * (np.add.outer(n, n) - both)
    left = set(range(len(sets)))
    while left:
        front = [left.pop()]
        while front:
            here = front.pop()
            for there in np.flatnonzero(near[here]).tolist():
                if there in left:
                    left.discard(there)
                    front.append(there)
                    yield names[here], names[there]


def _compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each cell; the rows (cell, digest, text) of a cell follow each other."""
    windows = Windows(SEGMENT)

    unpack = zstandard.ZstdDecompressor().decompress

    def rows():
        for batch in portions(batches, 4, 1 << 20):
            texts = pa.array([unpack(text) for text in batch.column(4).to_pylist()], pa.binary()).cast(pa.string())
            yield from zip(zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True), batch.column(3).to_pylist(),
                           shingle_sets(windows, texts, size), strict=True)

    for _, cell in groupby(rows(), key=lambda row: row[0]):
        sets = {digest: shingles for _, digest, shingles in cell}
        if len(sets) > 1:
            found = list(_links(list(sets), list(sets.values()), percent))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed more tightly than a shuffle does it: they are sent to a task once for each of their cells."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in portions(batches, 2):
        texts = [pack(text.as_buffer() if text.is_valid else b"") for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.binary())], ["doc_id", "version", "packed"])


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, share: float = 0.001,
                          max_common: int = 200_000, block: int = 128) -> DataFrame:
    """Columns doc_id, version, n_shingles and component_id for every row of ``docs``.

    ``docs`` has columns doc_id and text; others are ignored. A-Z count as lower
    case, and words end at ASCII white space. The set of a document holds its
    distinct shingles of ``size`` words; a shorter text is one shingle. Two documents
    link when 100 * common >= ``percent`` * all shingles of both. component_id is the
    smallest doc_id that links reach, the document's own included. A text that is
    NULL or has no words links with nothing. Rows with equal ids keep apart by
    ``version``, a hash of the text.

    Shingles in about ``share`` of all documents come last in the first order; at most
    ``max_common`` of them are sent to the tasks, which changes the work but not the result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.hash("text").alias("version"), "text")
    read = materialize(texts.mapInArrow(
        lambda b: _summaries(b, size, share),
        f"doc_id {kind}, version int, digest bigint, n int, histogram binary, token bigint, docs bigint"))
    known = read.where("digest is not null").select("doc_id", "version", "digest", "n")
    often = (read.where("token is not null").groupBy("token").agg(F.sum("docs").alias("docs"))
             .orderBy(F.desc("docs"), "token").limit(max_common).toPandas().sort_values("token"))
    token = often["token"].to_numpy(np.int64).view(U64)
    order = np.argsort(token)
    common = (token[order], often["docs"].to_numpy(np.int64)[order]) if len(token) else (np.zeros(1, U64), np.zeros(1, np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(common)

    prefixes = texts.select("text").mapInArrow(lambda b: _prefixes(b, size, percent, shared.value),
                                               "token bigint, digest bigint, n int, common boolean")
    cells = materialize(_cells(prefixes, percent).distinct())
    sizes = cells.groupBy("hub").agg((F.count("*") + 1).alias("members"))
    members = (cells.union(cells.select("hub", F.col("hub").alias("digest")).distinct())
               .join(sizes, "hub").withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
               .withColumn("own", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "digest"))
    one = (read.where("n > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "version", "n", "histogram")).alias("one"))
           .select("digest", "one.*"))
    possible = (members.join(one, "digest").select("hub", "i", "j", "own", "digest", "n", "histogram")
                .repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")
                .mapInArrow(lambda b: _possible(b, percent), "hub bigint, i int, j int, digest bigint"))
    wanted = materialize(possible).join(one.select("digest", "doc_id", "version"), "digest")
    packed = texts.mapInArrow(_packed, f"doc_id {kind}, version int, packed binary")
    together = (packed.join(wanted, packed["doc_id"].eqNullSafe(wanted["doc_id"]) & (packed["version"] == wanted["version"]))
                .select("hub", "i", "j", "digest", "packed").repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j"))
    links = together.mapInArrow(lambda b: _compare(b, size, percent), "a bigint, b bigint")
    groups = connected_components(links)

    classes = (known.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("least"))
               .join(groups, F.col("digest") == F.col("node"), "left").withColumn("root", F.coalesce("root", "digest")))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classes.join(least, "root").select("digest", "component_id")
    return (known.join(classes, "digest", "left")
            .select("doc_id", "version", F.col("n").cast("bigint").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _cells(prefixes: DataFrame, percent: int) -> DataFrame:
    """Columns hub and digest: sets that share a prefix shingle, under the smallest of them.

    The sets of a shingle are taken by size and parted where the next is too large to
    be similar. Common shingles do not pass through one task each: they are parted
    by steps of size instead, and the hub is an aggregate.
    """
    by_size = Window.partitionBy("token").orderBy("n", "digest")
    opens = F.coalesce(F.col("n") * percent > F.lag("n").over(by_size) * 100, F.lit(True))
    rare = (prefixes.where("not common").withColumn("opens", F.when(opens, F.col("digest")))
            .withColumn("hub", F.last("opens", ignorenulls=True).over(by_size)).select("hub", "digest"))
    step = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent) * 1.001)).cast("int")
    often = (materialize(prefixes.where("common")).select("token", "digest", F.explode(F.array(step, step + 1)).alias("step")))
    hubs = often.groupBy("token", "step").agg(F.min("digest").alias("hub"))
    return rare.union(often.join(hubs, ["token", "step"]).select("hub", "digest")).where("hub != digest")
