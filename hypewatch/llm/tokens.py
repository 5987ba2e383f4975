"""Token counts of documents and of their sections.

A document is encoded once and whole. Each token covers a span of the text, and
the spans are joined to the sections by interval. A token that crosses a border
counts for the section that holds its first byte.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.llm.hashing import flat, portions

#: How byte-level BPE vocabularies of this kind cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern sees it. It makes one piece, but for a last blank before other text.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
VOCABULARY = "byte_bpe_50k.tiktoken"


def share_vocabulary(spark: SparkSession, path: str | None = None):
    """Send a file of token ranks (base64 token, rank) to all tasks; 1 to 2 MB.

    Only the driver reads ``path``; it defaults to the file ``VOCABULARY`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@cache
def encoder(ranks: bytes):
    """The encoder for a vocabulary, and the number of bytes of each token; made once per process."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    sizes = np.zeros(max(table.values()) + 1, dtype=np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def encode(encoding, text: str) -> list[int]:
    """The tokens of a text, however long its runs of white space are.

    The pattern would need a deeper stack with each blank of a run, so long runs are
    cut out and encoded as the pieces that they are.
    """
    tokens, done = [], 0
    for run in BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[done:run.start()])
        tokens += encoding._encode_single_piece(text[run.start():end])
        done = end
    return tokens + encoding.encode_ordinary(text[done:])


def _sections(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    encoding, sizes = encoder(vocabulary.value)
    for batch in portions(batches, 1):
        data, bounds = flat(batch.column(1))
        texts = pc.fill_null(batch.column(1), "")
        owner, number, start, end, tokens = [], [], [], [], []
        for i in range(len(batch)):
            raw = data[bounds[i]:bounds[i + 1]]
            opens = np.append(0, np.flatnonzero(raw == 10) + 1)
            spans = sizes[encode(encoding, texts[i].as_py())]
            section = np.searchsorted(opens, np.cumsum(spans) - spans, side="right") - 1
            owner.append(np.full(len(opens), i))
            number.append(np.arange(len(opens)))
            start.append(opens)
            end.append(np.append(opens[1:], len(raw)))
            tokens.append(np.bincount(section, minlength=len(opens)))
        if owner:
            values = [pa.array(np.concatenate(x).astype(np.int64)) for x in (number, start, end, tokens)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(owner))), *values],
                                             ["doc_id", "section", "start", "end", "n_tokens"])


def section_tokens(docs: DataFrame, vocabulary) -> DataFrame:
    """Tokens of each line of each text: doc_id, section (from 0), start, end, n_tokens.

    ``docs`` has columns doc_id and text; others are ignored. start and end are byte
    offsets, the line end included, so the sections cover the text and their tokens
    add up to those of the document. A NULL or empty text is one section without tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _sections(b, vocabulary), f"doc_id {kind}, section bigint, start bigint, end bigint, n_tokens bigint")


def _counts(batches: Iterator[pa.Array], vocabulary) -> Iterator[pa.Array]:
    encoding, _ = encoder(vocabulary.value)
    known: dict[str, int] = {}
    for texts in batches:
        texts = pc.fill_null(texts, "")
        # A blank always opens a new piece of the pattern, so the words of a text can be
        # encoded one by one, each distinct word once; only runs of blanks form pieces of their own.
        whole = pc.match_substring(texts, "  ").to_numpy(zero_copy_only=False)
        out = np.zeros(len(texts), dtype=np.int64)
        simple = texts.filter(pa.array(~whole))
        words = pc.split_pattern(simple, " ")
        coded = words.flatten().dictionary_encode()
        if len(known) > 1_000_000:
            known.clear()
        fresh = coded.dictionary.to_pylist()
        for word in fresh:
            if word not in known:
                known[word] = len(encode(encoding, " " + word))
        sizes = np.array([known[word] for word in fresh], dtype=np.int64)[coded.indices.to_numpy()]
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        total = np.append(0, np.cumsum(sizes))
        counts = total[ends[1:]] - total[ends[:-1]]
        # The first word of a text has no blank before it.
        first = [words[i].values[0].as_py() for i in range(len(simple))]
        counts += np.array([len(encode(encoding, w)) - known[w] for w in first], dtype=np.int64)
        out[~whole] = counts
        out[whole] = [len(encode(encoding, t)) for t in texts.filter(pa.array(whole)).to_pylist()]
        yield pa.array(out)


def with_token_count(docs: DataFrame, vocabulary, name: str = "n_tokens") -> DataFrame:
    """``docs`` without text, and with the number of tokens of text as column ``name``; 0 for NULL."""
    kept = [f for f in docs.schema.fields if f.name not in ("text", name)]
    shape = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{name}` bigint"])

    def count(batches):
        for batch in portions(batches, len(kept), 8 << 20):
            found = next(_counts(iter([batch.column(len(kept))]), vocabulary))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], found], [*batch.schema.names[:len(kept)], name])

    return docs.select(*[F.col(f"`{f.name}`") for f in kept], "text").mapInArrow(count, shape)
