"""Groups found by signatures against all pairs of full sets, on small texts made up here."""

import random

import numpy as np

from hypewatch.llm import minhash


def groups(texts, size=3, percent=85):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_groups_equal_all_pairs(spark):
    pick = random.Random(3)
    word = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(3000)]
    base, passage = pick.choices(word, k=400), pick.choices(word, k=300)
    texts = [None, "", " \t\n", "Hi", "hi", "one two", "ONE  two", "one two three", "é ü é ü é"]
    for changes in [0, 0, *[pick.randint(1, 30) for _ in range(60)]]:  # from very near to just too different
        copy = list(base)
        for at in pick.sample(range(400), changes):
            copy[at] = pick.choice(word)
        texts.append(" ".join(copy))
    texts += [" ".join(passage + pick.choices(word, k=pick.randint(10, 200))) for _ in range(40)]
    texts += [" ".join(pick.choices(word, k=8)) for _ in range(30)]
    texts.append(" ".join(pick.choices(word, k=50_000)))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, digest string, n int").repartition(6)
    got = [(r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(df).orderBy("doc_id").collect()]
    assert got == groups(texts)


def test_repeated_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (1, "x y z"), (None, "a b c d")], "doc_id bigint, text string")
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(df).collect()) == [
        (0, 2, 1), (1, 1, 1), (1, 2, 1), (1, 2, 1)]
    assert minhash.near_duplicates(df.where("false")).count() == 0


def test_pairs_at_the_threshold_are_rarely_given_up():
    pick = np.random.default_rng(1)
    chance = 0.85 + 0.15 / 256
    agree = np.cumsum(pick.binomial(minhash.BATCH, chance, size=(100_000, 4)), axis=1)
    least = [minhash.least_agreement(minhash.BATCH * (i + 1), 85, 1e-6) for i in range(4)]
    assert (agree < least).any(1).mean() < 1e-4 and least[-1] > 0.6 * 4 * minhash.BATCH
