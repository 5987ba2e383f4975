"""Host reputation against its definition, registered domains, and outcomes of pages."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hypewatch.llm import url_filter


def test_registered_domains(spark):
    want = {"www.a.co.uk": ("co.uk", "a.co.uk"), "b.a.co.uk": ("co.uk", "a.co.uk"), "co.uk": ("co.uk", "co.uk"), "xco.uk": ("uk", "xco.uk"),
            "m.b.example.com": ("com", "example.com"), "com": ("com", "com"), "": ("", ""), "10.0.0.1:80": ("10.0.0.1", "10.0.0.1"),
            "me@x.example.org:8080": ("org", "example.org")}
    df = spark.createDataFrame([(h,) for h in want], "host string").withColumn("suffix", url_filter.suffix_of(F.col("host")))
    got = df.withColumn("domain", url_filter.domain_of(F.col("host"), F.col("suffix"))).collect()
    assert {r.host: (r.suffix, r.domain) for r in got} == want


def shrink(children, means):
    """Posterior of each child from (parent, n, bad) and the means of the parents."""
    out, families = {}, defaultdict(list)
    for name, (parent, n, bad) in children.items():
        families[parent].append((name, n, bad))
    for parent, family in families.items():
        total, k, j = sum(n for _, n, _ in family), sum(b for *_, b in family), len(family)
        p = k / total if total else 0
        between = sum(n * (b / n - p) ** 2 for _, n, b in family if n) - p * (1 - p) * (j - 1)
        room = p * (1 - p) * (total - (sum(n * n for _, n, _ in family) / total if total else 0) - (j - 1))
        strength = 10 if j < 2 else 1000 if room == 0 or between / room <= 0 else min(1000, max(1, room / between - 1))
        for name, n, bad in family:
            a, b = bad + means[parent] * strength, n - bad + (1 - means[parent]) * strength
            out[name] = a / (a + b), (a * b / (a + b) ** 2 / (a + b + 1)) ** 0.5
    return out


def test_reputation_as_defined(spark):
    pick, rows = random.Random(5), []
    for host in ("a.x.co.uk", "b.x.co.uk", "y.co.uk", "z.com", "w.z.com", "v.com", "new.org"):
        rate = pick.random()
        rows += [(host, None if host == "new.org" else pick.choice([None, pick.random() < rate])) for _ in range(pick.randint(3, 60))]
    got = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}

    def count(level, above):
        found = defaultdict(lambda: [None, 0, 0])
        for host, bad in rows:
            entry = found[level(host)]
            entry[0], entry[1], entry[2] = above(host), entry[1] + (bad is not None), entry[2] + bool(bad)
        return found

    suffix = lambda h: "co.uk" if h.endswith("co.uk") else h.split(".")[-1]
    domain = lambda h: h[:-len(suffix(h)) - 1].split(".")[-1] + "." + suffix(h)
    labelled = [bad for _, bad in rows if bad is not None]
    means = {"all": (sum(labelled) + 0.1) / (len(labelled) + 1)}
    for level, above in ((suffix, lambda _: "all"), (domain, suffix), (lambda h: h, domain)):
        found = shrink(count(level, above), means)
        means = {name: mean for name, (mean, _) in found.items()}
    assert {h: (r["mean"], r.sd) for h, r in got.items()} == {h: pytest.approx(x) for h, x in found.items()}


def test_outcomes_need_more_than_one_sign(spark):
    good = [f"<p>sentence number {i} of a page that people like to read</p>" for i in range(6)]
    pages = {"good": "".join(good), "short": "<p>only one line of text here</p>", "junk": "<p>" + "a | b | c | ### | " * 20 + "</p>",
             "repeated": "".join(good + good[:1] * 6), "short and repeated": "<p>buy this very cheap thing</p>" * 3, "empty": "", "null": None,
             "open": "<" * 200_000}
    df = spark.createDataFrame(list(pages.items()), "name string, html string")
    got = {r.name: r.bad for r in df.select("name", url_filter.page_outcome(F.col("html")).alias("bad")).collect()}
    assert got == {"good": False, "short": None, "junk": True, "repeated": None, "short and repeated": True, "empty": True, "null": None, "open": True}


def test_columns_of_any_name_are_kept(spark):
    df = spark.createDataFrame([("http://a.org/x", None, 1, 2, 3, 4, 5)], "url string, bad boolean, _mean int, _rule int, mean int, fits int, `a.b` int")
    got = url_filter.judge(df, [])
    assert got.columns == ["_mean", "_rule", "mean", "fits", "a.b", "host", "path", "rule", "verdict", "bad_share"]
    assert tuple(got.first())[:9] == (1, 2, 3, 4, 5, "a.org", "/x", None, "allow")
    assert url_filter.judge(df.limit(0), []).count() == 0
