"""Influence, sessions, distinct authors and latest known prices against brute-force versions."""

import bisect
import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from hypewatch.operators.asof import latest_known
from hypewatch.operators.influence import influence
from hypewatch.operators.sessions import author_sessions
from hypewatch.operators.tweets import usable_tweets
from hypewatch.plans import authors, panel
from hypewatch.plans.study import table

EDGES = "source string, target string, weight bigint"


def solve(edges):
    names = sorted({n for a, b, _ in edges for n in (a, b)})
    at = {name: i for i, name in enumerate(names)}
    follow = np.zeros((len(names), len(names)))
    for a, b, weight in edges:
        follow[at[a], at[b]] += weight
    out = follow.sum(1, keepdims=True)
    follow = np.where(out > 0, follow / np.where(out > 0, out, 1), 1 / len(names))
    shares = np.linalg.solve(np.eye(len(names)) - 0.85 * follow.T, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, shares, strict=True))


def test_influence_of_a_chain_and_of_circles(spark):
    pick = random.Random(4)
    chain = [("a", "b", 1), ("b", "c", 1)]
    circles = [(f"u{pick.randrange(15)}", f"u{pick.randrange(15)}", pick.randint(1, 5)) for _ in range(30)] + [("u1", "u2", 9), ("u2", "u1", 9)]
    circles = [(a, b, w) for (a, b), w in {(a, b): w for a, b, w in circles if a != b}.items()]
    for edges in (chain, circles):
        got = {r.account: r.influence for r in influence(spark.createDataFrame(edges, EDGES)).collect()}
        want = solve(edges)
        assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
        assert all(got[a] == pytest.approx(want[a], rel=1e-9) for a in want)
    assert influence(spark.createDataFrame([], EDGES)).count() == 0


def sessions(tweets):
    out, by = [], defaultdict(list)
    for user, tweet, when in tweets:
        if user is not None and when is not None:
            by[user].append((when, tweet))
    for user, mine in by.items():
        now = []
        for when, tweet in sorted(mine):
            if now and when - now[-1][0] > dt.timedelta(hours=1):
                out.append((user, now[0][0], now[-1][0], len({t for _, t in now})))
                now = []
            now.append((when, tweet))
        out.append((user, now[0][0], now[-1][0], len({t for _, t in now})))
    return sorted(out)


def test_sessions_end_after_more_than_an_hour(spark):
    start = dt.datetime(2016, 7, 1, 22, 30)
    minutes = [0, 60, 120.0000001, 200, 290, 350, 350, 800]
    tweets = [(1, i, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    tweets += [(1, 0, start), (2, 0, start), (None, 9, start), (3, 9, None), (1, 3, start + dt.timedelta(minutes=261))]
    pick = random.Random(2)
    tweets += [(4, pick.randrange(300), start + dt.timedelta(seconds=pick.randrange(10**6))) for _ in range(400)]
    got = author_sessions(spark.createDataFrame(tweets, "user_id bigint, id bigint, created_at timestamp").repartition(5))
    assert sorted(map(tuple, got.collect())) == sessions(tweets)


def test_author_jobs_on_the_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tweets = [tuple(r) for r in usable_tweets(table(spark, root, "tweet_lines")).select("user_id", "id", "created_at").collect()]
    assert sorted(map(tuple, authors.author_sessions(spark, root).collect())) == sessions(tweets)

    days = defaultdict(set)
    for user, _, when in tweets:
        if user is not None:
            days[when.date()].add(user)
    got = {(r.day, r.period_days): r.n_est for r in authors.authors_over_periods(spark, root).collect()}
    span = [min(days) + dt.timedelta(i) for i in range((max(days) - min(days)).days + 1)]
    assert got.keys() == {(day, n) for day in span for n in (1, 7, 30)}
    for (day, n), estimate in got.items():
        exact = len(set().union(*[days.get(day - dt.timedelta(i), set()) for i in range(n)]))
        assert abs(estimate - exact) <= 0.05 * exact

    found = authors.retweet_influence(spark, root).collect()
    assert sum(r.influence for r in found) == pytest.approx(1) and max(found, key=lambda r: r.influence).n_retweets > 0


def test_latest_known_price(spark, data_dir):
    for sf in ("sf0.001", "odd"):
        root = os.path.join(data_dir, sf)
        prices = defaultdict(list)
        for r in table(spark, root, "price_daily").collect():
            if r.avg_24h is not None:
                prices[r.day].append(r.avg_24h)
        known = sorted(prices)
        got = panel.latest_known_price_daily(spark, root).collect()
        assert sorted(r.day for r in got) == sorted({r.day for r in table(spark, root, "tx_daily").collect()})
        for r in got:
            at = bisect.bisect_right(known, r.day)
            if at:
                mine = prices[known[at - 1]]
                assert (r.price_day, r.days_old) == (known[at - 1], (r.day - known[at - 1]).days)
                assert r.price == pytest.approx(sum(mine) / len(mine))
            else:
                assert (r.price, r.price_day, r.days_old) == (None, None, None)


def test_facts_carry_over_several_years(spark):
    points = spark.createDataFrame([(dt.date(y, 5, 1),) for y in range(2000, 2010)], "day date")
    facts = spark.createDataFrame([(dt.date(2001, 5, 2), "a"), (dt.date(2006, 5, 1), "b")], "day date, name string")
    got = {r.day.year: r.fact and r.fact.name for r in latest_known(points, facts).collect()}
    assert [got[y] for y in range(2000, 2010)] == [None, None, "a", "a", "a", "a", "b", "b", "b", "b"]
