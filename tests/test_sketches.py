import random

from hypewatch.operators.sketches import approx_distinct_per_key, heavy_hitters


def test_heavy_hitters_bounds_against_exact(spark):
    rnd = random.Random(5)
    names = ["hot"] * 3000 + ["warm"] * 200 + ["edge"] * 60 + ["cool"] * 30
    names += [f"tail{rnd.randint(0, 4000)}" for _ in range(6000)] + [None] * 50
    rnd.shuffle(names)
    df = spark.createDataFrame([(n,) for n in names], "user_name string").repartition(7)
    got = {r.user_name: r.n_est for r in heavy_hitters(df, "user_name", 0.01, 0.005).collect()}
    exact = {}
    for n in names:
        if n is not None:
            exact[n] = exact.get(n, 0) + 1
    total = sum(exact.values())
    for name, n in exact.items():
        if n >= 0.01 * total:
            assert name in got
        if n < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.005 * total


def test_approx_distinct_within_five_percent(spark):
    rows = [(d, i % (1000 * (d + 1))) for d in range(3) for i in range(20000)]
    df = spark.createDataFrame(rows, "day int, id long")
    got = {r.day: r.n_est for r in approx_distinct_per_key(df, "day", "id").collect()}
    for d in range(3):
        exact = 1000 * (d + 1)
        assert abs(got[d] - exact) <= 0.05 * exact
