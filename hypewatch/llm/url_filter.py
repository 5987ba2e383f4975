"""Filter pages by rules and by the reputation of their hosts.

The reputation of a host is the share of its labelled pages that were bad. Few
labelled pages say little, so the share is shrunk towards that of the registered
domain, which is shrunk towards its suffix, and that towards all pages. Each
step is the posterior mean of a beta-binomial model whose prior strength is
estimated from how much the children of one parent differ (method of moments).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Second labels under which countries register names, as in example.co.uk.
COUNTRY_SUFFIXES = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct (verdict, rule), or NULL.

    A rule is (verdict, host, path); it fits the host and its subdomains where
    the page's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(found)
    return found


def _name(host: Column) -> Column:
    """The host without user, port and closing dot."""
    return F.rtrim(F.regexp_replace(F.substring_index(host, "@", -1), r":[0-9]*+$", ""), F.lit("."))


def suffix_of(host: Column, second: Sequence[str] = COUNTRY_SUFFIXES) -> Column:
    """The part of a host under which anyone can register a name: ``com``, ``co.uk``; an address of numbers is one as a whole."""
    name = _name(host)
    last, two = F.substring_index(name, ".", -1), F.substring_index(name, ".", -2)
    by_country = F.substring_index(two, ".", 1).isin(*second) & (F.length(last) == 2) & (two != last)
    return F.when(name.rlike(r"^([0-9.]++|\[.*\])$"), name).when(by_country, two).otherwise(last)


def domain_of(host: Column, suffix: Column) -> Column:
    """The registered domain: the suffix and the label before it, if there is one."""
    name = _name(host)
    before = F.substring_index(F.substr(name, F.lit(1), F.length(name) - F.length(suffix) - 1), ".", -1)
    return F.when(F.length(name) > F.length(suffix), F.concat_ws(".", before, suffix)).otherwise(suffix)


def page_outcome(html: Column) -> Column:
    """Whether a page is bad (true), good (false) or not clear (NULL), by four signs of its prose.

    Prose is what stands between two tags and has at least five words. The signs are: fewer than 20
    words; one word in ten without a letter or digit; a third of the passages repeated; words that are on
    average shorter than 3 or longer than 12 characters. Two signs make a page bad, none makes it good.
    """
    prose = F.filter(F.split(html, "<[^<>]*+>"), lambda x: x.rlike(r"^\s*+(\S++\s++){4}\S"))
    text = F.array_join(prose, "\n")
    n = F.regexp_count(text, F.lit(r"\S++"))
    length = F.try_divide(F.length(F.regexp_replace(text, r"\s++", "")), n)
    signs = [n < 20, F.regexp_count(text, F.lit(r"(?<!\S)[^\s\p{L}\p{N}]++(?!\S)")) * 10 >= n,
             (F.size(prose) - F.size(F.array_distinct(prose))) * 3 >= F.size(prose), ~F.coalesce(length.between(3, 12), F.lit(False))]
    found = sum((sign.cast("int") for sign in signs), F.lit(0))
    return F.when(found >= 2, True).when(found == 0, False)


def _posterior(children: DataFrame, child: str, parent: str, parents: DataFrame) -> DataFrame:
    """Posterior (good and bad counts, prior included) of each child, given each parent's mean.

    ``children``: child, parent, n, bad; ``parents``: parent, mean. A parent whose
    children differ no more than chance gets the strongest prior, 1000 pages; one
    with a single child 10 pages.
    """
    n, bad = F.col("n"), F.col("bad")
    spread = children.groupBy(parent).agg(
        F.count("*").alias("j"), F.sum("n").alias("total"), F.sum(n * n).alias("squares"), F.sum("bad").alias("k"),
        F.sum(F.coalesce(F.try_divide(bad * bad, n), F.lit(0.0))).alias("s"))
    share = F.try_divide("k", "total")
    noise = share * (1 - share)
    between = F.col("s") - F.col("k") * share - noise * (F.col("j") - 1)
    correlation = F.try_divide(between, noise * (F.col("total") - F.try_divide("squares", "total") - (F.col("j") - 1)))
    strength = F.when(F.col("j") < 2, 10.0).otherwise(F.coalesce(F.when(
        correlation > 0, F.greatest(F.lit(1.0), F.least(F.lit(1000.0), 1 / correlation - 1))), F.lit(1000.0)))
    prior = spread.select(parent, strength.alias("strength")).join(parents, parent)
    return (children.join(prior, parent)
            .select(child, (bad + F.col("mean") * F.col("strength")).alias("a"),
                    (n - bad + (1 - F.col("mean")) * F.col("strength")).alias("b"))
            .withColumn("mean", F.col("a") / (F.col("a") + F.col("b"))))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Per host: mean and sd of the posterior share of bad pages.

    ``outcomes`` has columns host and bad (true, false, or NULL for pages without
    a label, whose hosts get their prior). Hosts are summed up before any join.
    See ``suffix_of`` and ``domain_of`` for the levels above a host.
    Before any label is seen, one page in ten is taken to be bad.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").cast("double").alias("n"),
                                         F.sum(F.coalesce(F.col("bad").cast("double"), F.lit(0.0))).alias("bad"))
    hosts = (hosts.withColumn("suffix", suffix_of(F.col("host"))).withColumn("domain", domain_of(F.col("host"), F.col("suffix")))
             .withColumn("top", F.lit(0)))
    up = lambda df, child, *keep: df.groupBy(child, *keep).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains, suffixes = up(hosts, "domain", "suffix"), up(hosts, "suffix", "top")
    every = up(hosts, "top").select("top", ((F.col("bad") + 0.1) / (F.col("n") + 1)).alias("mean"))
    by_suffix = _posterior(suffixes, "suffix", "top", every).select("suffix", "mean")
    by_domain = _posterior(domains, "domain", "suffix", by_suffix).select("domain", "mean")
    a, b = F.col("a"), F.col("b")
    return (_posterior(hosts, "host", "domain", by_domain)
            .select("host", "mean", F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1))).alias("sd")))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], max_bad: float = 0.2, z: float = 1.64) -> DataFrame:
    """Add host, path, rule, bad_share and verdict (``allow`` or ``block``) to pages.

    ``pages`` has columns url and bad (see ``host_reputation``) and any others; those
    named like the new ones are replaced.
    Where no rule fits, a page is blocked if even the lower bound of its host's
    share of bad pages, mean - z * sd, is above ``max_bad``. A NULL url, or one
    without ``://``, has an empty host and path and is judged like any host.
    """
    added = ["host", "path", "rule", "verdict", "bad_share"]
    others = [F.col(f"`{c}`") for c in pages.columns if c not in ["url", "bad", *added]]
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    read = pages.select(F.struct(F.lit(0).alias(""), *others).alias("page"), host.alias("host"), path.alias("path"), "bad",
                        matching_rule(host, path, rules).alias("fits"))
    known = host_reputation(read.select("host", "bad"))
    sure = F.col("mean") - z * F.col("sd") > max_bad
    return (read.join(known, "host", "left")
            .select(*[F.col("page")[c].alias(c) for c in pages.columns if c not in ["url", "bad", *added]], "host", "path",
                    F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", F.when(sure, "block").otherwise("allow")).alias("verdict"),
                    F.col("mean").alias("bad_share")))
