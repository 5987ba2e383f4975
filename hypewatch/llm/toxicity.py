"""Toxic spans and scores by a linear-chain conditional random field.

Labels exist for whole documents only. Words are therefore labelled first: a word,
or a word beginning, is a cue if toxic documents hold it far more often than others
do (likelihood ratio), and the words with a cue in toxic documents are the toxic
tokens to learn from. The field has a weight for each cue and for each change
between clean and toxic words. Its forward and backward sums give every word's
probability of being toxic. Their squares, to which only doubtful or toxic words add,
sum up to the score of the document, through a logistic curve fitted to its label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypewatch.llm.hashing import mix, portions

WORD = regex.compile(r"\p{L}+")
BEGINNINGS = (5, 6, 7)
#: Words of a chain in training.
CHAIN = 250
#: Letters of a word that count.
LETTERS = 40


def cues_of(word: str) -> list[str]:
    """The features of a lower-cased word: itself, and its beginnings marked by a hyphen."""
    word = word[:LETTERS]
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def marginals(emission: np.ndarray, length: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Probability of state 1 for each word of chains that lie one after another.

    ``emission`` is each word's score of state 1 over state 0, ``length`` the words of
    each chain, ``change`` the 2 x 2 scores of one state after another. All chains move
    on together, word by word; the longest come first so that ended ones drop off.
    """
    order = np.argsort(-length, kind="stable")
    first, length = (np.cumsum(length) - length)[order], length[order]
    odds, t = np.exp(np.clip(emission, -30, 30)), np.exp(change)
    forward, backward = np.ones(len(emission)), np.ones(len(emission))
    longest = int(length[0]) if len(length) else 0
    running = np.searchsorted(-length, -np.arange(longest), side="left")
    for i in range(longest):
        at = first[:running[i]] + i
        before = forward[at - 1] if i else None
        forward[at] = odds[at] * ((t[0, 1] + t[1, 1] * before) / (t[0, 0] + t[1, 0] * before) if i else 1.0)
    for i in range(longest - 2, -1, -1):
        at = first[:running[i + 1]] + i
        after = odds[at + 1] * backward[at + 1]
        backward[at] = (t[1, 0] + t[1, 1] * after) / (t[0, 0] + t[0, 1] * after)
    both = forward * backward
    return both / (1 + both)


@dataclass(frozen=True)
class ToxicityModel:
    cues: dict[str, float]
    bias: float
    change: np.ndarray
    curve: tuple[float, float]

    def emission(self, word: str) -> float:
        return self.bias + sum(self.cues.get(c, 0.0) for c in cues_of(word))

    def score(self, mass: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * np.log1p(mass))))


def _cues(texts: list[np.ndarray], toxic: np.ndarray, cues: np.ndarray, least: float) -> np.ndarray:
    """Features in toxic documents much above their share, by the log-likelihood ratio of the two counts.

    ``cues`` has the feature numbers of each distinct word, -1 where it has fewer.
    """
    seen = np.zeros((2, cues.max() + 2))
    for words, label in zip(texts, toxic, strict=True):
        seen[label, np.unique(cues[np.unique(words)])] += 1
    good, bad = seen[:, :-1]
    n = np.bincount(toxic, minlength=2).astype(float)
    part = lambda k, m: k * np.log(np.maximum(k, 1e-9) / m)
    entropy = lambda k, m: part(k, m) + part(m - k, m)
    ratio = 2 * (entropy(bad, n[1]) + entropy(good, n[0]) - entropy(good + bad, n.sum()))
    return np.flatnonzero((bad >= 5) & (bad * n[0] > 10 * good * n[1]) & (ratio > least))


def fit(texts: list[np.ndarray], vocabulary: list[str], toxic: np.ndarray, least: float = 25.0, steps: int = 60,
        l2: float = 0.01, stands_for: tuple[float, float] = (1.0, 1.0), times: np.ndarray | float = 1.0) -> ToxicityModel | None:
    """Find cues, label the words by them, and fit the field and the curve.

    A text is an array of positions in ``vocabulary``. ``stands_for`` is the number of
    labelled documents for each one given, by class, so that the model has their true
    shares. ``times`` is how often longer than the given part each whole text is.
    """
    if len(set(toxic.tolist())) < 2 or not vocabulary:
        return None
    names: dict[str, int] = {}
    held = np.full((len(vocabulary), len(BEGINNINGS) + 1), -1, dtype=np.int32)
    for i, word in enumerate(vocabulary):
        for j, cue in enumerate(cues_of(word)):
            held[i, j] = names.setdefault(cue, len(names))
    chosen = _cues(texts, toxic, held, least)
    names = list(names)
    cues = [names[i] for i in chosen]
    number = np.full(len(names) + 1, -1, dtype=np.int32)
    number[chosen] = np.arange(len(chosen))
    held = number[held]
    words, length = np.concatenate(texts), np.array([len(t) for t in texts])
    # Long texts are learned from as several chains; all their words count.
    chain = np.array([min(CHAIN, n - low) for n in length.tolist() for low in range(0, n, CHAIN)])
    at = np.flatnonzero((held >= 0).any(1)[words])
    row, column = np.nonzero(held[words[at]] >= 0)
    column = held[words[at]][row, column]
    label = np.zeros(len(words))
    label[at] = np.repeat(toxic, length)[at]
    counts = np.array(stands_for)[toxic]
    each = np.repeat(counts, length)
    chained = np.ones(len(words), dtype=bool)
    chained[np.cumsum(chain) - chain] = False
    pairs = np.flatnonzero(chained)

    # Gradient of the log-likelihood: observed less expected features. The scores of state
    # changes are the observed log-odds, smoothed; only the emissions need steps.
    change = 1.0 + np.bincount((2 * label[pairs - 1] + label[pairs]).astype(int), each[pairs], minlength=4).reshape(2, 2)
    change = np.log(change / change.sum(1, keepdims=True))
    weight, bias, size = np.zeros(len(cues)), -4.0, np.maximum(1, np.bincount(column, each[at][row], minlength=len(cues)))
    for _ in range(steps):
        emission = np.full(len(words), bias)
        emission[at] += np.bincount(row, weight[column], minlength=len(at))
        gap = each * (label - marginals(emission, chain, change))
        weight += 2 * (np.bincount(column, gap[at][row], minlength=len(cues)) / size - l2 * weight)
        bias += 2 * gap.sum() / each.sum()
    emission = np.full(len(words), bias)
    emission[at] += np.bincount(row, weight[column], minlength=len(at))
    chance = marginals(emission, chain, change)
    mass = np.log1p(times * np.bincount(np.repeat(np.arange(len(texts)), length), chance ** 2, minlength=len(texts)))
    a, b = 0.0, 0.0
    for _ in range(50):  # Newton steps of a logistic regression with one input and a light ridge
        p = 1 / (1 + np.exp(-(a + b * mass)))
        off = counts * (toxic - p)
        g = np.array([off.sum() - 1e-3 * a, (off * mass).sum() - 0.1 * b])
        v = counts * p * (1 - p)
        h = np.array([[v.sum() + 1e-3, (v * mass).sum()], [(v * mass).sum(), (v * mass * mass).sum() + 0.1]])
        a, b = np.array([a, b]) + np.clip(np.linalg.solve(h, g), -2, 2)
    return ToxicityModel({c: float(w) for c, w in zip(cues, weight, strict=True)}, float(bias), change, (float(a), float(b)))


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From text and toxic to a row for each chain of words; ``turn`` numbers the chains of a text in a random order."""
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            text = text.as_py()
            words = [w[:LETTERS] for w in WORD.findall(text.lower())]
            codes = np.array([crc32(w.encode()) for w in words], dtype=np.uint64)
            run = np.zeros(max(0, len(words) - 2), dtype=np.uint64)
            for i in range(3):
                run = mix(run + codes[i:i + len(run)])
            mark = run.min(initial=~np.uint64(0))
            n = max(1, -(-len(words) // CHAIN))
            turn = np.argsort(np.argsort(mix(np.arange(n, dtype=np.uint64) + mark)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, mark).view(np.int64)), pa.array([crc32(text.encode())] * n, pa.int64()), pa.array([toxic] * n, pa.int32()),
                 pa.array(range(n), pa.int32()), pa.array(turn, pa.int32()), pa.array([len(words)] * n, pa.int64()),
                 pa.array([" ".join(words[i * CHAIN:(i + 1) * CHAIN]) for i in range(n)])],
                ["mark", "text", "toxic", "place", "turn", "n_words", "words"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, seed: int = 1, max_chains: int = 16_000) -> ToxicityModel | None:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1); None without both classes.

    ``max_rows`` labelled ids at most are chosen by a hash, half of them of each class, or more
    where the other class has fewer; of these, texts with the same smallest hash of three words
    in a row count once, so that copies of one document make no cues.

    The driver gets ``max_chains`` chains of ``CHAIN`` words of up to ``LETTERS`` letters at most.
    If the texts have more, each gives one chain chosen by a hash, then each a second one, and so on.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    there = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(there) < 2:
        return None
    drawn = [min(there[k], max(max_rows // 2, max_rows - there[1 - k])) for k in (0, 1)]
    clean, bad = (labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(drawn[k]) for k in (0, 1))
    sample = (docs.select("doc_id", "text").join(F.broadcast(clean.union(bad)), "doc_id").where("text is not null").select("text", "toxic")
              .mapInArrow(_chains, "mark bigint, text bigint, toxic int, place int, turn int, n_words bigint, words string")
              .orderBy("turn", "mark", "text", "toxic", "place").limit(max_chains).toPandas())
    texts, toxic, whole, number = [], [], [], {}
    order = ["mark", "text", "toxic", "place"]
    for _, same in sample.drop_duplicates(order).sort_values(order).groupby("mark"):
        first = same.iloc[0]
        one = same[(same["text"] == first["text"]) & (same["toxic"] == first["toxic"])]
        texts.append(np.array([number.setdefault(w, len(number)) for part in one["words"] for w in part.split()], dtype=np.int32))
        toxic.append(first["toxic"])
        whole.append(first["n_words"])
    times = np.array(whole) / np.maximum(1, [len(t) for t in texts])
    stands_for = (there[0] / drawn[0], there[1] / drawn[1])
    return fit(texts, list(number), np.array(toxic, dtype=np.int64), stands_for=stands_for, times=times) if texts else None


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` without text, and with score, predicted (1 from 0.5) and spans, the offending character offsets.

    Words with a probability of 0.5 or more are offending. A NULL or empty text gets
    the score of a text without toxic words; without a model all scores are 0. Other
    columns are kept, except those named like the new ones.
    """
    new = ("score", "predicted", "spans")
    kept = [f for f in docs.schema.fields if f.name not in ("text", *new)]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in portions(batches, len(kept), 8 << 20):
            texts = pc.fill_null(batch.column(len(kept)), "")
            total, spans = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            if model:
                words = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL]+")
                coded = words.flatten().dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                if len(known) > 1_000_000:
                    known.clear()
                for word in distinct:
                    if word not in known:
                        known[word] = model.emission(word)
                real = np.array([w != "" for w in distinct], dtype=bool)
                at = coded.indices.to_numpy()
                owner = np.repeat(np.arange(len(batch)), np.diff(words.offsets.to_numpy()))[real[at]]
                at = at[real[at]]
                length = np.bincount(owner, minlength=len(batch))
                chance = marginals(np.array([known[w] for w in distinct], dtype=float)[at], length, model.change)
                total = np.bincount(owner, chance ** 2, minlength=len(batch))
                first = np.cumsum(length) - length
                for i in np.unique(owner[chance >= 0.5]).tolist():
                    bad = set(np.flatnonzero(chance[first[i]:first[i] + length[i]] >= 0.5).tolist())
                    spans[i] = [{"start": m.start(), "end": m.end()} for k, m in enumerate(WORD.finditer(texts[i].as_py())) if k in bad]
            result = model.score(total) if model else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(result), pa.array((result >= 0.5).astype(np.int32)), pa.array(spans, span)],
                [*batch.schema.names[:len(kept)], *new])

    shape = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                       "score double", "predicted int", "spans array<struct<start: int, end: int>>"])
    return docs.select(*[F.col(f"`{f.name}`") for f in kept], "text").mapInArrow(tag, shape)
