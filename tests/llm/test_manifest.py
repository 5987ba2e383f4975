"""Proofs of a manifest against trees built one by one, on small rows made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from hypewatch.llm import manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def grow(level, fan_out):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + fan_out]) for i in range(0, len(levels[-1]), fan_out)])
    return levels


def siblings(levels, at, fan_out):
    out = []
    for level in levels[:-1]:
        low = at - at % fan_out
        out += [(("".join(level[low:at])), "".join(level[at + 1:low + fan_out]))]
        at //= fan_out
    return out


@pytest.mark.parametrize("fan_out", [2, 3])
@pytest.mark.parametrize("sizes", [{"en": 37, None: 5, "é": 1, "": 8, "z": 2}, {"en": 20}, {None: 1}])
def test_proofs_lead_to_the_root(spark, sizes, fan_out):
    rows = [(part, None if i == 0 else i, sha(str(part), str(i)), i) for part, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "part string, key bigint, leaf string, tree int").repartition(5)
    got = {r["row"]["leaf"]: r for r in manifest.prove(df, "part", "key", "leaf", fan_out)
           .withColumn("folded", manifest.fold(F.col("row.leaf"), F.col("proof")))
           .withColumn("wrong", manifest.fold(F.lit(sha("other")), F.col("proof")))
           .withColumn("digest", manifest.proof_digest(F.col("proof"))).collect()}
    assert len(got) == len(rows)
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    trees = [grow([sha(str(p), str(i)) for i in range(sizes[p])], fan_out) for p in parts]
    upper = grow([t[-1][0] for t in trees], fan_out)
    for at, (part, tree) in enumerate(zip(parts, trees, strict=True)):
        for i, leaf in enumerate(tree[0]):
            proof = siblings(tree, i, fan_out) + siblings(upper, at, fan_out)
            row = got[leaf]
            assert [(run["before"].hex(), run["after"].hex()) for run in row["proof"]] == proof
            assert (row["subroot"], row["root"], row["folded"]) == (tree[-1][0], upper[-1][0], upper[-1][0])
            assert row["digest"] == sha(*[text for run in proof for text in run]) and row["wrong"] != row["root"]
            assert row["row"]["tree"] == i


def test_equal_rows_and_no_rows(spark):
    df = spark.createDataFrame([("a", 1, sha("x"))] * 3 + [("a", 1, sha("y"))], "part string, key bigint, leaf string")
    rows = manifest.prove(df, "part", "key", "leaf").withColumn("folded", manifest.fold(F.col("row.leaf"), F.col("proof"))).collect()
    assert len(rows) == 4 and {r["folded"] for r in rows} == {rows[0]["root"]}
    assert manifest.prove(df.where("false"), "part", "key", "leaf").count() == 0


def test_fields_cannot_be_confused(spark):
    row = spark.createDataFrame([("é", None, 7)], "a string, b string, n int").select(
        *[manifest.field(F.col(c)).alias(c) for c in ("a", "b", "n")]).first()
    assert tuple(row) == ("2:é", "-", "1:7")
