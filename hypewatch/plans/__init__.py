"""Complete jobs over a folder of input tables.

Each public function takes ``(spark, root)``, where ``root`` holds one
Parquet dataset per input table, and returns a lazy DataFrame. Nothing is
collected to the driver; callers decide where results go (see ``jobs`` for
the writing entry points).
"""
