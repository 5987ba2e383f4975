"""hypewatch: public attention against market activity, as Spark jobs.

The package turns raw news dumps, landed tweet batches and search-interest
reports into daily series, aligns them with transaction and price data in a
daily panel that keeps "zero" apart from "not observed", and fits one-variable
regressions with significance tests and residual diagnostics.

Layout:

* ``sources``   -- readers and writers (text lines, JSON archives, CSV series,
  pair files, per-user outputs).
* ``functions`` -- column expressions: date rules, tweet JSON fields, hashtag
  matching, calendar weeks, distribution functions.
* ``operators`` -- DataFrame-to-DataFrame building blocks (counting, tweet
  cleaning, rankings, panel joins, statistics, sketches).
* ``plans``     -- complete jobs over a folder of input tables; each returns a
  DataFrame and takes ``(spark, root)``.
* ``streaming`` -- Structured Streaming forms of the archive and count jobs.
"""

__all__ = ["schemas"]
