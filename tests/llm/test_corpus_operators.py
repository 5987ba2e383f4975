"""The corpus operators against brute-force versions, on small rows made up here.

The rows hold NULLs, empty and long texts, ties, repeated rows and extra columns.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hypewatch.llm import (fingerprints, language, mixing, near_duplicates, nearest, neighbours, packing, repeats, tokens, toxicity,
                           url_filter)

DOC = "doc_id bigint, text string, source string, n int, version string, row int"


def words(seed, n, letters="abcdefgh"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = words(1, 300), words(2, 120)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), None, "", " \t\n", "Hi", "hi", passage, "x " + passage + " y", words(3, 40) + passage, words(4, 60),
             "é" * 900, "ü" + "é" * 700, "a" * 3000, words(5, 6000), words(6, 5), words(6, 5).upper()]
    rows = [(i, t, ["b", "a", None][i % 3], i, "v", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[11], (None, words(7, 80), "a", 1, "v", 7)], DOC)


def prints(df, column="text"):
    ready = df.withColumn("t", F.coalesce(column, F.lit(""))).withColumn("runs", fingerprints.run_hashes(F.col("t")))
    return ready.withColumn("print", fingerprints.fingerprint(F.col("t"), F.col("runs")))


def test_fingerprints_add_and_subtract(spark):
    a, b = "one two three\nfour, five", "six seven\n"
    df = spark.createDataFrame([(a, b, f"{a}\n{b}", f"{b}\n{a}")], "a string, b string, ab string, ba string")
    vector = {c: prints(df, c).first()["print"] for c in df.columns}
    assert vector["ab"] == vector["ba"]
    both = spark.createDataFrame([(vector["a"], vector["b"], vector["ab"])], "a array<bigint>, b array<bigint>, ab array<bigint>")
    row = both.select(fingerprints.combine(F.col("a"), F.col("b")).alias("sum"),
                      fingerprints.combine(F.col("ab"), F.col("b"), remove=True).alias("rest")).first()
    assert row["sum"] == vector["ab"] and row["rest"] == vector["a"]


def test_likeness_follows_shared_text(spark):
    a, b = words(1, 2000), words(2, 2000)
    df = spark.createDataFrame([(a, " ".join(a.split()[:1500] + b.split()[:500]), b, "")], "a string, near string, far string, none string")
    vector = {c: prints(df, c).first()["print"] for c in df.columns}
    row = spark.createDataFrame([tuple(vector.values())], ", ".join(f"{c} array<bigint>" for c in vector)).select(
        *[fingerprints.likeness(F.col("a"), F.col(c)).alias(f"{c}_like") for c in vector]).first()
    assert row["a_like"] == 1.0 and 0.55 < row["near_like"] < 0.95 and row["far_like"] < 0.4 and 0 <= row["none_like"] < 0.1


def test_next_row_in_key_order(spark):
    keys = random.Random(1).sample(range(-10**12, 10**12), 500)
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k bigint, t string").repartition(7)
    got = {r["k"]: r["after"] for r in neighbours.with_next(df, "k", {"t": "after"}, rows_per_range=20).collect()}
    ordered = sorted(keys)
    assert got == {k: str(ordered[(i + 1) % len(ordered)]) for i, k in enumerate(ordered)}
    one = neighbours.with_next(df.where(F.col("k") == keys[0]), "k", {"t": "after"}).first()
    assert one["after"] == one["t"]
    assert neighbours.with_next(df.where("false"), "k", {"t": "after"}).count() == 0


def test_repeated_passages_as_by_brute_force(docs):
    length = 400
    rows = docs.collect()
    seen = Counter(t[i:i + length] for r in rows for t in [(r["text"] or "").encode()] for i in range(len(t) - length + 1))
    want = Counter()
    for r in rows:
        text = (r["text"] or "").encode()
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want[r["doc_id"], np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs] += 1
    cut = repeats.remove_repeats(docs)
    assert cut.columns == ["doc_id", "source", "n", "version", "row", "kept", "n_removed", "spans"]
    assert Counter((r["doc_id"], bytes(r["kept"]), r["n_removed"], len(r["spans"])) for r in cut.collect()) == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_words_as_by_brute_force(docs):
    length = 51
    more = docs.union(docs.sparkSession.createDataFrame([(60 + i, t, "a", 1, "v", 7) for i, t in enumerate(
        ["é " + words(5, 6000)[900:1220] + " ü", "so " * 60, "(" + " -- ".join(words(3, 40).split()) + ") " + words(4, 30), "漢字" * 40])], DOC))
    rows = [(r["doc_id"], r["text"] or "") for r in more.collect()]
    split = [[w for t in text.split() for w in re.findall("[一-龥]|[^一-龥]+", t.strip("()-"))] for _, text in rows]
    seen = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    want = Counter()
    for (doc_id, _), w in zip(rows, split, strict=True):
        gone = {i + k for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for k in range(length)}
        want[doc_id, "".join(x for i, x in enumerate(w) if i not in gone)] += 1
    cut = repeats.remove_repeats(more, length, words=True).collect()
    assert Counter((r["doc_id"], re.sub(r"[\s()-]", "", bytes(r["kept"]).decode())) for r in cut) == want
    assert sum(r["n_removed"] > 0 for r in cut) > 8


def test_near_duplicates_as_by_brute_force(docs):
    rows = docs.where("doc_id is not null").collect()
    upper = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").translate(upper))
        sets[r["doc_id"]] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert len(got) == len(rows)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark):
    base = words(9, 100).split()
    texts = [" ".join([*base[:i % 50], f"w{i}", *base[i % 50 + 1:]]) for i in range(60)] + [words(i, 50) for i in range(100, 120)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = near_duplicates.near_duplicate_groups(df, block=8, share=0.1).collect()
    assert {r["component_id"] for r in got if r["doc_id"] < 60} == {0}
    assert all(r["component_id"] == r["doc_id"] for r in got if r["doc_id"] >= 60)


def test_mix_meets_targets(spark):
    pick = random.Random(3)
    rows = [(i, pick.choice("aaaaaabcd") if i % 9 else None, pick.randint(0, 400)) for i in range(4000)] + [(4000, "z", 10)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = mixing.mix(df).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((i, n) for i, _, n in rows)
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else level * weight[s] for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for r in got:
        assert 0 <= r["copies"] <= 3 and math.isclose(r["target"], target[r["source"]]) and r["source_size"] == sizes[r["source"]]
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - target[s]) <= 800 for s in names)
    assert sorted(map(tuple, mixing.mix(df.repartition(5)).collect()), key=str) == sorted(map(tuple, got), key=str)
    assert mixing.mix(df.limit(0)).count() == 0


def test_best_bounds_waste_least():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])

    def waste(bounds):
        return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts, strict=True))

    for buckets in range(1, 7):
        best = min(waste([*c, 30]) for k in range(buckets) for c in combinations(lengths[:-1].tolist(), k))
        found = packing.best_bounds(lengths, counts, buckets)
        assert len(found) <= buckets and waste(found) == best


def test_batches_keep_to_the_budget(spark):
    sizes = [None, 0, 5000, *[random.Random(i).randint(1, 900) for i in range(600)]]
    df = spark.createDataFrame(list(enumerate(sizes)), "doc_id bigint, n_tokens bigint")
    got = packing.pack(df, buckets=5, budget=2000, rows_per_shard=50).collect()
    assert len(got) == len(sizes) and len({r["bucket"] for r in got}) <= 5
    assert all(r["padding"] == r["bucket"] - (r["n_tokens"] or 0) >= 0 for r in got)
    for (bucket, _, _), n in Counter((r["bucket"], r["shard"], r["batch"]) for r in got).items():
        assert n == 1 or n * bucket <= 2000
    assert packing.pack(df.limit(0)).count() == 0


def test_nearest_vectors_as_by_brute_force(spark):
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(5, 8))
    v = np.round((centres[random_.integers(0, 5, 700)] + random_.normal(size=(700, 8)) * 0.1) * 1000).astype(int)
    v[5] = v[6] = v[7]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, v array<bigint>")
    got = nearest.top_products(df, df.where("vec_id % 50 = 0"), k=4, pivots=6, rows=100, queries_per_block=5).collect()
    for q in range(0, 700, 50):
        score = v @ v[q]
        best = [i for i in np.lexsort((np.arange(700), -score)).tolist() if i != q][:4]
        assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == [(i, score[i]) for i in best]
    assert len(got) == 14 * 4
    assert nearest.top_products(df.limit(0), df.limit(0)).count() == 0


def test_values_that_are_missing_or_not_finite_take_no_part(spark):
    df = spark.createDataFrame([([0.5, -0.0001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,)], "e array<float>")
    assert [r["v"] for r in df.select(nearest.scaled(F.col("e")).alias("v")).collect()] == [[512, -1], None, None, None, None]


def test_language_is_learned(spark):
    rows = [(i, words(i, 40, "abcdst" if i % 2 else "uvwxyz"), "xx" if i % 2 else "yy") for i in range(300)]
    df = spark.createDataFrame([*rows, (500, None, "xx"), (501, "", None), (502, "12 -", "yy")], "doc_id bigint, text string, lang string")
    model = language.train(df.where("doc_id < 200 or doc_id >= 500"))
    got = {r["doc_id"]: r for r in language.identify(df, model).collect()}
    assert np.mean([got[i]["lang_pred"] == rows[i][2] for i in range(200, 300)]) > 0.97
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (500, 501, 502))
    assert language.train(df.limit(0)) is None
    assert language.identify(df, None).where("lang_pred = 'und'").count() == 303


def test_marginals_as_by_all_paths():
    from itertools import product

    random_ = np.random.default_rng(2)
    length, change = np.array([3, 0, 5, 1]), random_.normal(size=(2, 2))
    emission = random_.normal(size=9)
    got, first = toxicity.marginals(emission, length, change), 0
    for n in length.tolist():
        e = emission[first:first + n]
        paths = {p: math.exp(sum(e[i] for i in range(n) if p[i]) + sum(change[p[i - 1], p[i]] for i in range(1, n))) for p in product((0, 1), repeat=n)}
        want = [sum(x for p, x in paths.items() if p[i]) / sum(paths.values()) for i in range(n)]
        assert np.allclose(got[first:first + n], want)
        first += n


def test_toxic_words_are_found(spark):
    # "zounds" and "drat" are made up as the offending words of this test.
    rows = [(i, words(i, 60) + (" Zounds, drat! " + words(i + 999, 5) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id bigint, text string, toxic int")
    model = toxicity.train(df, df.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    got = {r["doc_id"]: r for r in toxicity.score(df, model).collect()}
    assert np.mean([got[i]["predicted"] == rows[i][2] for i in range(600)]) > 0.99
    assert [rows[5][1][s["start"]:s["end"]] for s in got[5]["spans"]] == ["Zounds", "drat"]
    assert got[900]["predicted"] == got[901]["predicted"] == 0
    assert toxicity.train(df, df.limit(0).select("doc_id", "toxic")) is None


def test_rare_toxic_labels_are_all_learned_from(spark):
    # "zounds" is made up as the offending word of this test.
    rows = [(i, words(i, 40) + (" zounds zounds" if i % 100 == 0 else ""), int(i % 100 == 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(df, df.select("doc_id", "toxic"), max_rows=300)
    assert {r["doc_id"] for r in toxicity.score(df, model).where("predicted = 1").collect()} == set(range(0, 3000, 100))


def test_driver_gets_a_bounded_part_of_long_texts(spark, monkeypatch):
    # "zounds" is made up as the offending word of this test.
    rows = [(i, words(i, 3000).replace(" a", " zounds a" if i % 2 else " a") + " " + "x" * 5000, i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    given, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda texts, vocabulary, *a, **b: given.append((texts, vocabulary)) or fit(texts, vocabulary, *a, **b))
    model = toxicity.train(df, df.select("doc_id", "toxic"), max_chains=80)
    (texts, vocabulary), = given
    assert len(texts) == 40 and sum(map(len, texts)) <= 80 * toxicity.CHAIN and max(map(len, vocabulary)) <= toxicity.LETTERS
    assert all(r["predicted"] == r["doc_id"] % 2 for r in toxicity.score(df, model).collect())


def test_rules_and_reputation(spark):
    rules = (("block", "net", "/"), ("allow", "a.net", "/ok/"), ("block", "b.org", "/x"))
    rows = [("http://A.Net/ok/1?q", None), ("http://www.a.net/no#", None), ("https://xa.net", None), ("ftp://b.org/xy", None), (None, None), ("b.org/x", None)]
    rows += [("http://bad.org/1", True)] * 50 + [("http://good.org/1", False)] * 400 + [("http://new.org/", None)]
    got = url_filter.judge(spark.createDataFrame(rows, "url string, bad boolean").withColumn("page_id", F.monotonically_increasing_id()), rules)
    found = {(r["host"], r["path"]): (r["rule"], r["verdict"]) for r in got.collect()}
    assert found[("a.net", "/ok/1")] == ("a.net/ok/", "allow") and found[("www.a.net", "/no")] == ("net/", "block")
    assert found[("xa.net", "")] == (None, "allow") and found[("b.org", "/xy")] == ("b.org/x", "block")
    assert found[("", "")] == (None, "allow") and found[("bad.org", "/1")] == (None, "block")
    assert found[("good.org", "/1")] == found[("new.org", "/")] == (None, "allow")
    assert got.count() == len(rows)


def test_section_tokens_add_up(spark, docs):
    vocabulary = tokens.share_vocabulary(spark)
    encoding, _ = tokens.encoder(vocabulary.value)
    more = docs.union(spark.createDataFrame([(50 + i, t, "a", 1, "v", 1) for i, t in enumerate(
        ["a\nbc\n\nd", "two  blanks   here ", " led\tby \n blank", "naïve façade\n日本語 テキスト"])], DOC))
    whole = {r["doc_id"]: len(encoding.encode_ordinary(r["text"] or "")) for r in more.collect()}
    parts = tokens.section_tokens(more.where("doc_id is not null").distinct(), vocabulary).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n"), F.max("end").alias("end")).collect()
    assert {r["doc_id"]: r["n"] for r in parts} == {k: n for k, n in whole.items() if k is not None}
    counted = tokens.with_token_count(more, vocabulary)
    assert counted.columns == ["doc_id", "source", "n", "version", "row", "n_tokens"]
    assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()} == whole


def test_long_runs_of_white_space_are_counted(spark):
    """Runs short enough for the encoder give its tokens; millions of blanks are counted as well."""
    vocabulary = tokens.share_vocabulary(spark)
    encoding, _ = tokens.encoder(vocabulary.value)
    runs = [" " * 1500, "\t" * 1200, "\n" * 1001, " \n\u2003" * 500, "\x1c" * 1100, "\r\n" * 900 + " "]
    for run in runs:
        for text in (run, "a" + run, run + "b's", f"x {run}1{run}\n", f"it{run}'s {run}é"):
            assert tokens.encode(encoding, text) == encoding.encode_ordinary(text)
    texts = ["a" + blank * 3_000_000 + "b" for blank in (" ", "\t", "\n")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    counted = {r["doc_id"]: r["n_tokens"] for r in tokens.with_token_count(df, vocabulary).collect()}
    assert counted[0] == 3_000_001 and counted[1] == 3_000_002 and 1_500_000 <= counted[2] <= 1_500_003
    assert tokens.section_tokens(df.where("doc_id < 2"), vocabulary).agg(F.sum("n_tokens")).first()[0] == counted[0] + counted[1]


def test_small_sources_come_as_near_as_an_offset_allows(spark):
    """Ten documents, one of them much larger than the rest together: no other offset tried takes a better number of words."""
    pick = random.Random(6)
    rows = [(10 * s + i, f"s{s}", 5000 + 700 * s if i == 0 else pick.randint(1, 300), "kept") for s in range(8) for i in range(10)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, _source string")
    found = {}
    for tries in (1, 64):
        got = mixing.mix(df, offsets=tries).collect()
        assert len(got) == 80 and {r["_source"] for r in got} == {"kept"}
        found[tries] = {r["source"]: abs(sum(x["size"] * x["copies"] for x in got if x["source"] == r["source"]) - r["target"]) for r in got}
    for s in range(8):
        mine = sorted((size, doc_id) for doc_id, source, size, _ in rows if source == f"s{s}")
        target = next(r["target"] for r in got if r["source"] == f"s{s}")
        rate = target / sum(size for size, _ in mine)
        totals = [sum(size * (math.floor((i + 1) * rate + o / 4096) - math.floor(i * rate + o / 4096)) for i, (size, _) in enumerate(mine))
                  for o in range(4096)]
        best = min(abs(t - target) for t in totals)
        assert best - 1e-6 <= found[64][f"s{s}"] <= found[1][f"s{s}"] and found[64][f"s{s}"] <= best + 300
