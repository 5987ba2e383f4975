"""Remove long passages that occur more than once in a collection of texts.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else, in another text or in the same one. Only a sparse sample of suffixes is
compared between texts: of each string of ``length`` bytes the place where the
hash of the next ``GRAM`` bytes is smallest (its anchor). Equal strings have
their anchor at the same place inside, so two copies always meet there.

1. Starts that follow each other and share an anchor form a piece, about 80 of
   them. A piece is known by the hash of ``length - STEP`` bytes around its anchor
   that all its strings contain. Pieces whose hash occurs once are done.
2. Of the others, most lie inside copies: the whole stretch of the piece occurs
   again, and all its starts are repeated.
3. What is left are the edges of repeated passages. There the hash of each single
   string is counted.

Lengths can also count in words. The same steps then run on one hash for each word in
place of bytes, with a smaller gram and step.

All counting is by Spark aggregates that combine before the shuffle, and joins
that can split a hot key; the tables passed on are written to the shared
checkpoint folder.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypewatch.llm.hashing import U64, Windows, flat, mix, portions
from hypewatch.session import materialize

GRAM, STEP = 32, 100
#: The same in words.
WORD_GRAM, WORD_STEP = 5, 16
#: Starts looked at together; bounds the memory of a task whatever the length of a text.
BLOCK = 1 << 20
#: Tasks that share the pieces of one very common key.
SHARES = 64
PLACE = (1 << 22) - 1
SPACE, PUNCTUATION, LETTER, WIDE = range(4)
#: What each byte of a UTF-8 text is; WIDE begins a character of a script without spaces (Chinese, Japanese).
KIND = np.array([SPACE if b in b" \t\n\v\f\r" else WIDE if 0xE3 <= b <= 0xE9 else LETTER if b > 127 or chr(b).isalnum() else PUNCTUATION
                 for b in range(256)], dtype=np.uint8)


def _words(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word, where each text starts and ends among them, and the first byte and the end of each word.

    Words are divided by ASCII white space and taken without the ASCII punctuation around
    them. Each Chinese or Japanese character begins a word. A space follows each text.
    """
    data, bounds = flat(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " "))
    found, low = [(np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while low < len(data):
        high = low + BLOCK  # parts end with white space, so no word is split
        while not (spaces := np.flatnonzero(KIND[data[high - BLOCK:high]] == SPACE)).size:
            high += BLOCK
        part = data[low:high - BLOCK + spaces[-1] + 1]
        kind = KIND[part]
        at = np.flatnonzero(kind >= LETTER)
        token = np.cumsum(kind == SPACE, dtype=np.int32)[at]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (kind[at[1:]] == WIDE)
        first, end = at[new], at[np.roll(new, -1)] + 1
        fitting = windows if len(part) <= windows.size else Windows(len(part))
        found.append((fitting.hashes(fitting.sums(part), first, end), first + low, end + low))
        low += len(part)
    codes, first, end = (np.concatenate(x) for x in zip(*found, strict=True))
    return codes, np.searchsorted(first, bounds), first, end


def _units(texts: pa.Array, windows: Windows, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, or the hashes of their words, and where each text starts and ends."""
    return _words(texts, windows)[:2] if words else flat(texts)


def _byte_runs(text: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of words with the punctuation at their edges and the white space before them."""
    first, end = first.copy(), end.copy()
    for i in range(len(first)):
        low, high = int(first[i]), int(end[i])
        for kind in (PUNCTUATION, SPACE):
            while low and KIND[text[low - 1]] == kind:
                low -= 1
        for kind in (PUNCTUATION,) if low else (PUNCTUATION, SPACE):
            while high < len(text) and KIND[text[high]] == kind:
                high += 1
        first[i], end[i] = low, high
    return first, end


def _anchors(windows: Windows, sums: np.ndarray, starts: int, length: int, gram: int) -> np.ndarray:
    """For each start, where the smallest gram hash of its string lies (the first of equal ones)."""
    width = length - gram + 1
    at = np.arange(starts + width - 1)
    value = (windows.hashes(sums, at, at + gram) & ~U64(PLACE)) | at.astype(U64)
    rows = -(-len(value) // width)
    value = np.concatenate([value, np.full(rows * width - len(value), ~U64(0))]).reshape(rows, width)
    ahead = np.minimum.accumulate(value[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(value, axis=1).ravel()
    return (np.minimum(ahead[:starts], behind[width - 1:width - 1 + starts]) & U64(PLACE)).astype(np.int64)


def _pieces(batches: Iterator[pa.RecordBatch], length: int, words: bool) -> Iterator[pa.RecordBatch]:
    windows = Windows(BLOCK + length)
    gram, step = (WORD_GRAM, WORD_STEP) if words else (GRAM, STEP)
    for batch in portions(batches, 2):
        data, bounds = _units(batch.column(2), windows, words)
        for low in range(0, len(data) - length + 1, BLOCK):
            block = data[low:low + BLOCK + length - 1]
            starts = len(block) - length + 1
            inside = np.ones(starts, dtype=bool)  # strings that do not cross the end of a text
            for end in bounds[(bounds > low) & (bounds < low + len(block))] - low:
                inside[max(0, end - length + 1):end] = False
            sums = windows.sums(block)
            anchor = _anchors(windows, sums, starts, length, gram)
            side = (anchor - np.arange(starts)) // step
            new = np.ones(starts, dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (side[1:] != side[:-1]) | (inside[1:] != inside[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], starts)
            kept = inside[first]
            first, last = first[kept], last[kept]
            core = anchor[first] - step * side[first]
            key = mix(windows.hashes(sums, core, core + length - step) + side[first].astype(U64))
            span = mix(windows.hashes(sums, first, last + length - 1) + (last - first).astype(U64))
            text = np.searchsorted(bounds, first + low, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(span.view(np.int64)), batch.column(0).take(pa.array(text)),
                 batch.column(1).take(pa.array(text)), pa.array((first + low - bounds[text]).astype(np.int64)),
                 pa.array((last - first).astype(np.int32))], ["key", "span", "doc_id", "version", "start", "n"])


def _strings(batches: Iterator[pa.RecordBatch], length: int, words: bool) -> Iterator[pa.RecordBatch]:
    """The hash of every string of the open pieces: doc_id, version, text, pieces (start, n, sure)."""
    windows = Windows(BLOCK + length)
    for batch in portions(batches, 2):
        data, bounds = _units(batch.column(2), windows, words)
        pieces = batch.column(3)
        ends, parts = pieces.offsets.to_numpy(), pieces.values
        start, n = (parts.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        text = np.repeat(np.arange(len(batch)), np.diff(ends))
        start = start[ends[0]:ends[-1]] + bounds[text]
        n = n[ends[0]:ends[-1]]
        order = np.argsort(start, kind="stable")
        start, n, text = start[order], n[order], text[order]
        done = 0
        while done < len(start):
            low = start[done]
            stop = max(done + 1, int(np.searchsorted(start + n, low + BLOCK, side="right")))
            size = n[done:stop]
            sums = windows.sums(data[low:start[stop - 1] + size[-1] + length - 1])
            at = np.repeat(start[done:stop] - low - (np.cumsum(size) - size), size) + np.arange(size.sum())
            owner = np.repeat(text[done:stop], size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows.hashes(sums, at, at + length).view(np.int64)), batch.column(0).take(pa.array(owner)),
                 batch.column(1).take(pa.array(owner)), pa.array((at + low - bounds[owner]).astype(np.int64))],
                ["string", "doc_id", "version", "start"])
            done = stop


def _cut(batches: Iterator[pa.RecordBatch], length: int, words: bool) -> Iterator[pa.RecordBatch]:
    """From row, text and found (lists of start, n) to row, kept, n_removed and spans."""
    windows = Windows(BLOCK) if words else None
    for batch in portions(batches, 1):
        data, bounds = flat(batch.column(1))
        found = batch.column(2)
        ends, parts = found.offsets.to_numpy(), found.values
        start, n = (parts.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        kept, removed, spans = [], [], []
        for i in range(len(batch)):
            text = data[bounds[i]:bounds[i + 1]]
            low = start[ends[i]:ends[i + 1]]
            order = np.argsort(low, kind="stable")
            low, high = low[order], np.maximum.accumulate((low + n[ends[i]:ends[i + 1]] + length - 1)[order])
            opens = np.ones(len(low), dtype=bool)
            opens[1:] = low[1:] > high[:-1]
            low, high = low[opens], high[np.append(opens[1:], True)] if len(low) else high
            if words and len(low):
                _, _, first, end = _words(batch.column(1).slice(i, 1), windows)
                low, high = _byte_runs(text, first[low], end[high - 1])
            edges = [0, *np.stack([low, high], axis=1).ravel(), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(len(text) - len(kept[-1]))
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(low, high, strict=True)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["row", "kept", "n_removed", "spans"])


def _held_by(pieces: DataFrame, counts: DataFrame, *on: str) -> DataFrame:
    """The pieces whose columns ``on`` are in ``counts``, which has their number of pieces as ``copies``.

    A passage of very many documents makes one key with a large part of all pieces. Keys
    with more than a thousandth of them, of which there are fewer than a thousand, are
    dealt over ``SHARES`` tasks each.
    """
    counts = materialize(counts.select(*on, "copies"))
    least = (counts.agg(F.sum("copies")).first()[0] or 0) // 1_000
    name = F.xxhash64(*on)
    hot = name.isin([r[0] for r in counts.where(F.col("copies") > least).select(name).collect()])
    shares = F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))).alias("share")
    share = F.when(hot, F.pmod(F.xxhash64("doc_id", "version", "start"), F.lit(SHARES)).cast("int")).otherwise(0)
    return pieces.withColumn("share", share).join(counts.select(*on, shares), [*on, "share"], "left_semi").drop("share")


def _repeated_starts(docs: DataFrame, length: int, words: bool) -> DataFrame:
    """Where repeated strings start: doc_id, version, start and n (that many starts in a row)."""
    place = ["doc_id", "version"]
    where = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version int, start bigint"
    pieces = docs.select(*place, "text").mapInArrow(lambda b: _pieces(b, length, words), f"key bigint, span bigint, {where}, n int")
    pieces = materialize(_held_by(pieces, pieces.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1"), "key"))

    spans = pieces.groupBy("key", "span").agg(F.count("*").alias("copies"), F.min(F.struct(*place, "start", "n")).alias("one"))
    edges = spans.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1").select("key")
    inside = _held_by(pieces, spans.where("copies > 1"), "key", "span").select(*place, "start", "n")

    # One copy of each stretch stands for all: the others only ask whether it occurs again.
    open_ = (spans.join(edges, "key", "left_semi").select("one.*").groupBy(*place)
             .agg(F.collect_list(F.struct("start", "n")).alias("pieces")))
    same = (docs["doc_id"].eqNullSafe(open_["doc_id"])) & (docs["version"] == open_["version"])
    strings = docs.join(open_, same).select(docs["doc_id"], docs["version"], "text", "pieces").mapInArrow(
        lambda b: _strings(b, length, words), f"string bigint, {where}")
    strings = materialize(strings)
    twice = strings.groupBy("string").agg(F.count("*").alias("_n")).where("_n > 1").select("string")
    single = strings.join(twice, "string", "left_semi").select(*place, "start", F.lit(1).alias("n"))
    return inside.union(single)


def remove_repeats(docs: DataFrame, length: int = 400, words: bool = False) -> DataFrame:
    """Cut every repeated string of ``length`` bytes, or ``length`` words, out of the texts, wherever it stands.

    ``docs`` has columns doc_id and text. Returns its columns without text, and
    kept (binary: the bytes left, in order), n_removed (bytes) and spans (the
    longest removed runs, as byte offsets in the UTF-8 text). Columns of ``docs``
    with one of these names are replaced.

    A NULL text is empty. Texts shorter than ``length`` are kept whole. A row that
    occurs twice loses all that it has in strings of ``length`` bytes. A cut may fall
    inside a character of several bytes, so ``kept`` need not be valid UTF-8.

    With ``words``, white space and the punctuation around words may differ between the
    copies. Cuts take whole words with their punctuation, and the white space before them.
    ``length`` must be over ``STEP + GRAM`` bytes or ``WORD_STEP + WORD_GRAM`` words.
    """
    version = F.hash("text")  # tells rows with equal or missing ids apart
    found = _repeated_starts(docs.select("doc_id", version.alias("version"), "text"), length, words)
    found = (found.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
             .agg(F.collect_list(F.struct("start", "n")).alias("found")))
    new = ("kept", "n_removed", "spans")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", *new)]).alias("row")
    rows = docs.select(others, "text", version.alias("version"))
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
    shape = f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"
    none = F.array().cast("array<struct<start: bigint, n: int>>")
    return (joined.select("row", "text", F.coalesce("found", none).alias("found"))
            .mapInArrow(lambda b: _cut(b, length, words), shape).select("row.*", *new))
