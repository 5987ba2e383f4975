"""The stages of the corpus pipeline on small tables made up here, with odd rows and columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hypewatch.llm import mixing, url_filter

#: Columns that the operators behind the stages use themselves.
CLASHING = ("score", "predicted", "spans", "version", "component_id", "kept", "n_removed", "size", "target", "copies",
            "source_size", "row", "document", "n_tokens", "bucket", "batch", "token", "digest")
SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, " + ", ".join(f"{c} string" for c in CLASHING)


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Tables with two copies, a passage of two documents, and an offending word ("zounds") made up for the test."""
    passage = words(1, 120)
    texts = [words(i, 80) + (" zounds zounds" if i % 5 == 0 else "") for i in range(200)]
    texts += [texts[1], words(300, 90) + "1 " + passage, words(301, 90) + "2 " + passage, None, "", words(302, 20_000)]
    docs = [(i, t, ["a", "b", None][i % 3], None, len(t or ""), *CLASHING) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_effect_and_keep_all_columns(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, root)
    assert {r["doc_id"] for r in clean.collect()} == {i for i in range(206) if i >= 200 or i % 5}
    single = stages["near_duplicates"](spark, docs, root)
    assert {r["doc_id"] for r in single.collect()} == set(range(206)) - {200}
    cut = stages["repeated_passages"](spark, docs.where("doc_id >= 201"), root)
    left = {r["doc_id"]: r for r in cut.collect()}
    assert set(left) == set(range(201, 206)) and left[201]["text"] == words(300, 90) + "1"
    assert all(r["n_chars"] == len(r["text"] or "") for r in left.values())
    mixed = stages["source_mix"](spark, docs, root)
    assert {r["source"] for r in mixed.select("source").distinct().collect()} == {"a", "b", None}
    for table in (clean, single, cut, mixed):
        assert table.columns == docs.columns
        assert table.where(" or ".join(f"{c} != '{c}'" for c in CLASHING)).count() == 0


def test_repeated_passages_count_in_words(spark):
    short, long = words(1, 50), words(2, 51)
    assert len(long) < 400
    own = [words(10 + i, 70) for i in range(6)]
    texts = [f"{own[0]} {short} {own[1]}", f"{own[2]}\n{short}", f'{own[3]} "{long}." {own[4]}', f"{long}\n{own[5]}"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars int")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: texts[0], 1: texts[1], 2: f"{own[3]} {own[4]}", 3: own[5]}


def test_all_stages_run_on_full_and_empty_tables(spark, root, tmp_path):
    packed = corpus_pipeline.run(spark, root)
    assert packed.where("padding < 0").count() == 0
    rows = {r["doc_id"]: r for r in packed.collect()}
    assert 200 not in rows and rows[201]["text"] == words(300, 90) + "1" and rows[205]["text"] == words(302, 20_000)
    assert rows[201]["lang"] is None and rows[201]["score"] == "score" and rows[201]["n_tokens"] > 90
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_operators_replace_columns_with_their_names(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x", "x", "x")], "doc_id int, source string, size int, copies string, target string, source_size string")
    assert mixing.mix(docs).first()["target"] == 5.0
    names = ("host", "path", "rule", "verdict", "bad_share", "mean", "sd")
    pages = spark.createDataFrame([("http://a.b/c", None, *names)], "url string, bad boolean, " + ", ".join(f"{n} string" for n in names))
    row = url_filter.judge(pages, ()).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"], row["mean"], row["sd"]) == ("a.b", "/c", None, "allow", "mean", "sd")
