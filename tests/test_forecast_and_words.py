"""Forecasts, tweet models without heavy authors, and the words of a day, against plain Python."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from hypewatch.operators.regression import forecasts_from_earlier_rows
from hypewatch.operators.tweets import usable_tweets
from hypewatch.plans import authors, forecast, panel, words
from hypewatch.plans.study import table
from hypewatch.schemas import PRICE_DAILY, TWEET_LINES


def test_forecasts_use_earlier_rows_only(spark):
    pick = np.random.default_rng(3)
    data = [(i, *map(float, pick.normal(size=2)), float(i > 9), float(pick.normal())) for i in range(40)]
    got = forecasts_from_earlier_rows(spark.createDataFrame(data, "t int, a double, b double, c double, y double"), "t", "y",
                                      {"one": ["a"], "all": ["a", "b", "c"]}).orderBy("t").collect()
    for row in got:
        before = np.array(data[: row.t]).reshape(-1, 5)
        for name, columns in (("one", [1]), ("all", [1, 2, 3])):
            x = np.column_stack([np.ones(len(before)), before[:, columns]])
            if len(x) == 0 or np.linalg.matrix_rank(x) <= len(columns):
                assert row[name] is None
            else:
                want = np.linalg.lstsq(x, before[:, 4], rcond=None)[0] @ [1, *np.array(data[row.t])[columns]]
                assert row[name] == pytest.approx(want, abs=1e-8)
    assert [r.n_train for r in got] == list(range(40)) and got[2].one is not None and got[10].all is None and got[12].all is not None


def test_backtest_equals_a_replay_day_by_day(spark, data_dir):
    for part in ("sf0.001", "odd"):
        root, values = os.path.join(data_dir, part), defaultdict(lambda: defaultdict(list))
        for row in panel.daily_panel(spark, root).collect():
            for m in ("price", "n_news", "n_press"):
                if row[m] is not None:
                    values[m][row.day].append(row[m])
        mean = {m: {day: sum(v) / len(v) for day, v in days.items()} for m, days in values.items()}
        price, one = mean["price"], dt.timedelta(1)
        change = {d: math.log(p / price[d - one]) for d, p in price.items() if price.get(d - one, 0) > 0 and p > 0}
        full = sorted((d, c, change[d - one], mean["n_news"][d - one], mean["n_press"][d - one]) for d, c in change.items()
                      if d - one in change and d - one in mean["n_news"] and d - one in mean["n_press"])
        got = forecast.price_forecast_backtest(spark, root).orderBy("day").collect()
        assert [r.day for r in got] == [r[0] for r in full if r[0].year >= 2015]
        for row in got[::29]:
            before = np.array([r[1:] for r in full if r[0] < row.day])
            now = next(r for r in full if r[0] == row.day)
            assert row.n_train == len(before) and row.actual == pytest.approx(now[1])
            for name, k in (("forecast_price_only", 1), ("forecast_attention", 3)):
                x = np.column_stack([np.ones(len(before)), before[:, 1:k + 1]])
                assert row[name] == pytest.approx(np.linalg.lstsq(x, before[:, 0], rcond=None)[0] @ [1, *now[2:k + 2]], rel=1e-6)


def said(text):
    text = regex.sub(r"@[A-Za-z0-9_]*", " ", regex.sub(r"(?i:https?)://\S*", " ", text))
    return {w.lower() for w in regex.findall(r"\p{L}{2,}", text)}


def write_tweets(spark, folder, tweets):
    values = [json.dumps({"id": i, "text": text, "created_at": f"Fri Jul {day:02d} 12:00:00 +0000 2016"}) for i, day, text in tweets]
    rows = [(n, 1, n, dt.datetime(2016, 7, 31), v) for n, v in enumerate([*values, "oops"])]
    spark.createDataFrame(rows, TWEET_LINES).write.parquet(f"{folder}/tweet_lines.parquet")
    return folder


def test_words_of_a_day(spark, data_dir, out_dir):
    # Made-up tweets: other scripts, addresses, accounts, a re-delivery, and one without any word.
    odd = write_tweets(spark, out_dir, [(1, 1, "Rally RALLY @bob_1x https://a.b/rally курс"), (1, 1, "rally Курс"), (2, 1, "x 1"), (3, 2, "zz rally"),
                                        (4, 2, "HTTPS://q@w.e zz yy"), (5, 2, ""), (6, 2, None)])
    for root in (os.path.join(data_dir, "sf0.001"), odd):
        tweets = defaultdict(set)
        for r in usable_tweets(table(spark, root, "tweet_lines")).where("text is not null").collect():
            tweets[r.created_at.date(), r.id] |= said(r.text)
        day_words, everywhere, days = Counter(), Counter(), Counter(day for day, _ in tweets)
        for (day, _), found in tweets.items():
            day_words.update((day, w) for w in found)
            everywhere.update(found)
        ranked = defaultdict(list)
        for (day, w), a in day_words.items():
            score = a * math.log(a * len(tweets) / (everywhere[w] * days[day]))
            if score > 0:
                ranked[day].append((-round(score, 9), w, a))
        want = sorted((day, i, w, a) for day, found in ranked.items() for i, (_, w, a) in enumerate(sorted(found)[:10], 1))
        got = words.busy_day_words(spark, root).collect()
        assert sorted((r.day, r.rank, r.word, r.n_tweets) for r in got) == want and want


def test_mood_of_a_day(spark, out_dir):
    # Made-up tweets and prices.
    root = write_tweets(spark, out_dir, [(1, 1, "rally after the crash, still a rally: surge"), (2, 1, "crash"), (2, 1, "crash"), (3, 1, "hello"),
                                         (4, 2, "Moon!"), (5, 3, "panic @moon"), (6, 9, "bull")])
    prices = [(dt.date(2016, 7, d), p, None, None, None, None) for d, p in ((1, 100.0), (2, 110.0), (3, 99.0), (3, 99.0), (4, 99.0))]
    spark.createDataFrame(prices, PRICE_DAILY).write.parquet(f"{root}/price_daily.parquet")
    got = {r.day.day: r for r in words.tweet_mood_daily(spark, root).collect()}
    assert {d: (r.n_tweets, r.n_hopeful, r.n_worried, r.mood) for d, r in got.items()} == {
        1: (3, 1, 1, 0), 2: (1, 1, 0, 1), 3: (1, 0, 1, -1), 9: (1, 1, 0, 1)}
    assert [got[d].change for d in (1, 2, 3, 9)] == [None, pytest.approx(0.1), pytest.approx(-0.1), None]
    assert got[1].r_same_day == pytest.approx(1)
    assert got[9].r_next_day == pytest.approx(np.corrcoef([0, 1, -1], [0.1, -0.1, 0])[0, 1])
