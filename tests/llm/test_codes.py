"""Vector codes against plain k-means over all entries, on small rows made up here."""

import random

import numpy as np
import pytest

from hypewatch.llm import codes

SCHEMA = "vec_id bigint, v array<bigint>, code string, label int"


def plain(vectors, parts, entries, rounds):
    v = np.array(vectors, dtype=np.int64).reshape(len(vectors), parts, -1)
    books = v[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        apart = np.stack([((v[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)])
        code = apart.argmin(2)
        for p in range(parts):
            for entry in np.unique(code[p]) if step < rounds else ():
                books[p, entry] = v[code[p] == entry, p].sum(0) // (code[p] == entry).sum()
    return [bytes(c) for c in code.T.astype(np.uint8)], apart.min(2).sum(0).tolist(), books


@pytest.mark.parametrize("spread,entries", [(3, 8), (400, 16), (1 << 25, 16), (400, 256)])
def test_codes_equal_plain_k_means(spark, spread, entries):
    pick = random.Random(spread)
    vectors = [[pick.randint(-spread, spread) for _ in range(8)] for _ in range(150)]
    vectors += vectors[:40]  # repeated vectors, so that codebooks hold equal entries
    pick.shuffle(vectors)
    rows = [(i, v, "kept", i % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, "x", 1), (901, [], "x", 1), (902, [1, None, 3, 4, 5, 6, 7, 8], "x", 1), (903, [1 << 40] * 8, "x", 1)]
    coded, books = codes.encode(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), parts=4, entries=entries)
    got = sorted((r["row"]["vec_id"], bytes(r["code"]), r["error"], r["row"]["code"]) for r in coded.collect())
    code, error, want = plain(vectors, 4, entries, 4)
    assert got == [(i, c, e, "kept") for i, (c, e) in enumerate(zip(code, error, strict=True))]
    assert (books == want).all()


def test_short_vectors_and_no_vectors(spark):
    coded, _ = codes.encode(spark.createDataFrame([(None, [1, 2], "a", None), (1, [1, 2, 0, 0, 5], "b", 1)], SCHEMA))
    assert sorted((r["row"]["code"], r["error"]) for r in coded.collect()) == [("a", 0), ("b", 0)]
    coded, books = codes.encode(spark.createDataFrame([(1, None, "a", 1)], SCHEMA))
    assert coded.count() == 0 and books.size == 0
