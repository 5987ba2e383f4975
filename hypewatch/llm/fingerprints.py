"""Homomorphic fingerprints of documents.

A document is taken as the multiset of its paragraphs (lines). Every paragraph
is hashed to a wide vector, and the fingerprint is the sum of the vectors of
all paragraphs, lane by lane, modulo 2^62. So

* the order of paragraphs does not matter,
* adding or deleting a paragraph adds or subtracts its vector (``combine``),
  without the rest of the text,
* equal texts have equal fingerprints.

The vector has two parts. The first ``WIDE`` lanes are independent 62-bit
hashes of the whole paragraph and decide equality. The others add up one random
bit per lane for every short run of words in the paragraph. Twice such a count
less the number of runs is a sum of random signs, so the squared distance of
two fingerprints estimates how many runs the documents do not share
(``likeness``). Everything is a Spark SQL expression on one row: there is no
shuffle, and a hot group of equal texts costs no more than other rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = 4
#: Each sum of random bits packs three counters, at bits 0, 21 and 42.
PACKED = 21
MODULUS = (1 << 62) - 1
COUNTERS = (1 << 42) | (1 << 21) | 1
#: Up to four words of one line, without punctuation between them.
RUN_OF_WORDS = r"[^\s\p{P}|]+(?:[ \t]+[^\s\p{P}|]+){0,3}"


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _sum(items: Column, lane) -> Column:
    return F.aggregate(items, _long(0), lambda total, item: (total + lane(item)).bitwiseAND(_long(MODULUS)))


def run_hashes(text: Column) -> Column:
    """One hash for every run of words; the input of the counting lanes."""
    return F.transform(F.regexp_extract_all(text, F.lit(RUN_OF_WORDS), F.lit(0)), lambda run: F.xxhash64(run))


def fingerprint(text: Column, runs: Column) -> Column:
    """Fingerprint of ``text`` as array<bigint>; ``runs`` is ``run_hashes(text)``.

    NULL text must be passed as an empty string. Compute ``runs`` in an earlier
    column, so that it is made once and not once per lane.
    """
    paragraphs = F.split(text, "\n")
    wide = [_sum(paragraphs, lambda p, seed=seed: F.xxhash64(F.lit(seed), p).bitwiseAND(_long(MODULUS)))
            for seed in range(WIDE)]
    counts = [_sum(runs, lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(_long(COUNTERS)))
              for k in range(PACKED)]
    return F.array(*wide, F.size(runs).cast("bigint"), *counts)


def combine(a: Column, b: Column, remove: bool = False) -> Column:
    """Fingerprint after the paragraphs behind ``b`` joined (or left) those behind ``a``."""
    return F.zip_with(a, b, lambda x, y: (x - y if remove else x + y).bitwiseAND(_long(MODULUS)))


def _signs(print_: Column) -> Column:
    """The sums of random signs: twice each counter less the number of runs, nearest to zero."""
    half = 1 << 19
    n = F.element_at(print_, WIDE + 1)
    return F.flatten(F.transform(F.slice(print_, WIDE + 2, PACKED), lambda v: F.array(*[
        F.pmod(F.shiftrightunsigned(v, shift).bitwiseAND(_long(2 * half - 1)) * 2 - n + half, _long(2 * half)) - half
        for shift in (0, 21, 42)])))


def _squares(signs: Column) -> Column:
    return F.aggregate(signs, F.lit(0.0), lambda total, s: total + s.cast("double") * s)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs that two fingerprints have in common, 0 to 1.

    1 for equal fingerprints, two empty texts included; about 0 for texts without
    a common run. The standard error is about 0.1.
    """
    x, y = _signs(a), _signs(b)
    apart = _squares(F.zip_with(x, y, lambda s, t: s - t))
    share = 1 - F.try_divide(apart, _squares(x) + _squares(y))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)), F.lit(0.0)))


def as_text(print_: Column) -> Column:
    """The fingerprint as one string of hexadecimal lanes."""
    return F.array_join(F.transform(print_, lambda v: F.lpad(F.hex(v), 16, "0")), "")
