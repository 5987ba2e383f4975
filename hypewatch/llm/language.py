"""Language identification from character n-grams.

A text is the bag of its 1- to 3-grams of characters, hashed to ``FEATURES``
columns and weighted by TF-IDF. A multinomial logistic regression with elastic-net
penalties is trained by follow-the-regularised-leader, which sets most weights to
zero; a temperature fitted on rows kept from the training makes its probabilities
honest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 13
PIECE = 1 << 20


def grams(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the lower-cased text, which is read in pieces."""
    out = np.zeros(FEATURES)
    text = text.lower()
    for low in range(0, len(text), PIECE):
        codes = np.frombuffer(text[low:low + PIECE + 2].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        own, key = min(PIECE, len(codes)), np.zeros(len(codes), dtype=np.uint32)
        for n in range(3):
            key = (key[:len(codes) - n] * np.uint32(0x01000193)) ^ (codes[n:] + np.uint32(n))
            mixed = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
            out += np.bincount(mixed[:own], minlength=FEATURES)
            key = key[:-1]
    return out


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1."""
    rows = np.log1p(counts) * idf
    return rows / np.maximum(np.sqrt((rows * rows).sum(-1, keepdims=True)), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(rows: np.ndarray, label: np.ndarray, classes: int, l1: float, l2: float, rate: float = 2.0,
                      epochs: int = 5, seed: int = 1) -> np.ndarray:
    """Weights (feature, class) of a multinomial logistic regression by FTRL-proximal steps, one row at a time."""
    z, n = np.zeros((rows.shape[1], classes)), np.zeros((rows.shape[1], classes))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at = np.flatnonzero(rows[i])
            w = weights(at)
            slope = _softmax(rows[i, at] @ w)
            slope[label[i]] -= 1
            g = np.outer(rows[i, at], slope)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(slice(None))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(_weighted(counts, self.idf) @ self.weights / self.temperature)


def train(labelled: DataFrame, max_rows: int = 2_000, l1: float = 0.001, l2: float = 0.01, seed: int = 1) -> LanguageModel | None:
    """Fit a model to columns text and lang; NULLs in either are left out, no rows give None.

    Document frequencies cover all rows. The weights are fitted to ``max_rows`` rows at
    most, an equal share for each language, chosen by a hash of the text; one in five
    of them only sets the temperature. The driver gets their n-gram counts, not texts.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, rows = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            for text in batch.column(0):
                docs += grams(text.as_py()) > 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(FEATURES), -1)), pa.array(np.append(docs, rows))],
                                             ["feature", "docs"])

    found = labelled.select("text").mapInArrow(frequencies, "feature bigint, docs bigint").groupBy("feature").sum("docs").toPandas()
    if found.empty:
        return None
    docs = found.set_index("feature").iloc[:, 0].sort_index().to_numpy(np.float64)
    idf = np.log((1 + docs[0]) / (1 + docs[1:])) + 1

    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_rows / len(languages) / counts[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) < share[F.col("lang")] * float(1 << 30))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [grams(text.as_py()) for text in batch.column(0)]
            at = [np.flatnonzero(r).astype(np.int32) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(at, pa.list_(pa.int32())),
                 pa.array([r[a].astype(np.int32) for r, a in zip(rows, at, strict=True)], pa.list_(pa.int32()))], ["lang", "at", "n"])

    sample = (chosen.mapInArrow(features, "lang string, at array<int>, n array<int>")
              .orderBy(F.xxhash64("at", "n"), "lang").limit(max_rows + max_rows // 4).toPandas())
    if sample.empty:
        return None
    rows = np.zeros((len(sample), FEATURES), dtype=np.float32)
    for i, (at, n) in enumerate(zip(sample["at"], sample["n"], strict=True)):
        rows[i, at] = n
    rows = _weighted(rows, idf.astype(np.float32))
    label = np.searchsorted(languages, sample["lang"].to_numpy(str))
    kept = np.arange(len(rows)) % 5 == 4
    weights = follow_the_leader(rows[~kept], label[~kept], len(languages), l1, l2, seed=seed)
    temperature = 1.0
    if kept.any():
        scores, right = rows[kept] @ weights, label[kept]
        tried = np.geomspace(0.05, 20, 60)
        loss = [-np.log(_softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean() for t in tried]
        temperature = float(tried[int(np.argmin(loss))])
    return LanguageModel(languages, idf, weights, temperature)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` without text, and with lang_pred and score, the probability of that language.

    A text that is NULL or has no letter gets ``und`` and 0, as do all without a model.
    Other columns are kept, except those named like the new ones.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("text", "lang_pred", "score", "_letters")]
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            known = pc.and_(batch.column(len(kept) + 1), model is not None).to_numpy(zero_copy_only=False)
            names, scores = np.full(len(batch), "und", dtype=object), np.zeros(len(batch))
            rows = np.flatnonzero(known)
            for low in range(0, len(rows), 128):
                at = rows[low:low + 128]
                chance = model.probabilities(np.stack([grams(batch.column(len(kept))[int(i)].as_py()) for i in at]))
                names[at] = np.array(model.languages, dtype=object)[chance.argmax(1)]
                scores[at] = chance.max(1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(names, pa.string()), pa.array(scores)],
                                             [*batch.schema.names[:len(kept)], "lang_pred", "score"])

    shape = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "lang_pred string", "score double"])
    return docs.select(*[F.col(f"`{f.name}`") for f in kept], "text", letters).mapInArrow(predict, shape)
