"""Jobs without a SQL statement, checked against brute-force NumPy versions."""

import math
import os
import statistics

import duckdb
import numpy as np
import pytest

from hypewatch.plans import panel, tweets
from hypewatch.plans.reference_sql import (
    APPROX_DISTINCT_TWEETS_PER_DAY_EXACT, DAILY_PANEL_CTE, PANEL_SUMMARY, TWEET_LINES_CTE,
    
)
from hypewatch.schemas import TABLES


@pytest.fixture(scope="module")
def tables(data_dir):
    root = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return root, con


def t_p(t, v, steps=20000):
    c = math.exp(math.lgamma((v + 1) / 2) - math.lgamma(v / 2)) / math.sqrt(v * math.pi)
    h = abs(t) / steps
    f = [c * (1 + (i * h) ** 2 / v) ** (-(v + 1) / 2) for i in range(steps + 1)]
    return max(0.0, 1 - 2 * h / 3 * (f[0] + f[-1] + 4 * sum(f[1:-1:2]) + 2 * sum(f[2:-1:2])))


def model_data(con):
    rows = con.sql(f"WITH {DAILY_PANEL_CTE} SELECT model, day, x, y FROM mrows").fetchall()
    out = {}
    for model, day, x, y in rows:
        out.setdefault(model, []).append((day, x, y))
    return out


def royston_w_p(values):
    """Shapiro-Wilk by Royston (1995), straight from the formulas, in NumPy."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    nd = statistics.NormalDist()
    m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = np.sum(m ** 2)
    u = 1 / math.sqrt(n)
    poly = lambda c, z: sum(ci * z ** k for k, ci in enumerate(c))
    a = m / math.sqrt(mm)
    an = m[-1] / math.sqrt(mm) + poly([0, .221157, -.147981, -2.071190, 4.434685, -2.706056], u)
    if n > 5:
        an1 = m[-2] / math.sqrt(mm) + poly([0, .042981, -.293762, -1.752461, 5.682633, -3.582633], u)
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
        a = m / math.sqrt(phi)
        a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
        a = m / math.sqrt(phi)
        a[-1], a[0] = an, -an
    w = np.sum(a * x) ** 2 / np.sum((x - x.mean()) ** 2)
    y = math.log(1 - w)
    ln = math.log(n)
    if n <= 11:
        g = -2.273 + 0.459 * n
        z = (-math.log(g - y) - poly([.5440, -.39978, .025054, -.0006714], n)) / math.exp(
            poly([1.3822, -.77857, .062767, -.0020322], n))
    else:
        z = (y - poly([-1.5861, -.31082, -.083751, .0038915], ln)) / math.exp(poly([-.4803, -.082676, .0030302], ln))
    return w, 1 - nd.cdf(z)


def test_position_aligned_panel(spark, tables):
    root, con = tables
    base = con.sql(f"WITH {DAILY_PANEL_CTE} SELECT * FROM panel").df()
    got = panel.daily_panel_position_aligned(spark, root).toPandas()
    assert len(got) == len(base)
    tweets_series = base.dropna(subset=["n_tweets"]).drop_duplicates("day").sort_values("day", ascending=False)
    newest = got.sort_values(["day", "price"], ascending=False, na_position="first")
    filled = newest["n_tweets"].notna().sum()
    assert filled == min(len(tweets_series), len(got))
    assert list(newest["n_tweets"].head(filled).astype(int)) == list(tweets_series["n_tweets"].astype(int))
    assert got.columns.tolist() == base.columns.tolist()


def test_approx_distinct_tweets_per_day(spark, tables):
    root, con = tables
    exact = dict(con.sql(APPROX_DISTINCT_TWEETS_PER_DAY_EXACT).fetchall())
    got = {r.day: r.n_est for r in tweets.approx_distinct_tweets_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_top_users_bounds(spark, tables):
    root, con = tables
    exact = dict(con.sql(f"WITH {TWEET_LINES_CTE} SELECT user_name, COUNT(*) FROM objs "
                         "WHERE user_name IS NOT NULL GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r.user_name: r.n_est for r in tweets.approx_top_users(spark, root).collect()}
    for name, n in exact.items():
        if n >= 0.01 * total:
            assert name in got
        if n < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.005 * total


def test_approx_panel_summary_rank_error(spark, tables):
    root, con = tables
    exact = {r[0]: r for r in con.sql(PANEL_SUMMARY).fetchall()}
    values = con.sql(f"WITH {DAILY_PANEL_CTE} SELECT * FROM panel").df()
    for r in panel.approx_panel_summary(spark, root).collect():
        e = exact[r.measure]
        assert (r.min, r.max, r.n_missing) == (e[1], e[5], e[7])
        assert r.mean == pytest.approx(e[6])
        col = np.sort(values[r.measure].dropna().to_numpy(dtype=float))
        n = len(col)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            h = 1 + (n - 1) * p
            ranks = [i + 1 for i, v in enumerate(col) if v == q]
            assert ranks and min(abs(k - h) for k in ranks) <= max(0.01 * n, 0.5)
