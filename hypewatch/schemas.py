"""Explicit schemas for every input table and for raw tweet JSON.

Every job reads with one of these schemas so that no scan infers types and
every column keeps its documented type (ids stay 64-bit integers).
"""

from pyspark.sql import types as T

TWEET_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The flat archive: six fields per tweet.
TWEET_ARCHIVE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("followers", T.LongType()),
])

DUMP_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dump", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

TREND_LINES = T.StructType([
    T.StructField("report_id", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

TX_DAILY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("n_transactions", T.LongType()),
])

PRICE_DAILY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("avg_24h", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
])

TABLES = {
    "tweet_lines": TWEET_LINES,
    "tweet_archive": TWEET_ARCHIVE,
    "news_lines": DUMP_LINES,
    "press_lines": DUMP_LINES,
    "trend_lines": TREND_LINES,
    "tx_daily": TX_DAILY,
    "price_daily": PRICE_DAILY,
}

# The fields of a raw tweet line that any job reads. Types follow the public
# tweet JSON format; a field of another type parses as NULL on its own.
RAW_TWEET = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ])),
    T.StructField("geo", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
])

# The daily panel: one row per spine day, fifteen columns.
DAILY_PANEL = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("n_transactions", T.LongType()),
    T.StructField("n_tweets", T.LongType()),
    T.StructField("n_news", T.LongType()),
    T.StructField("n_press", T.LongType()),
    T.StructField("search_interest", T.IntegerType()),
    T.StructField("n_tweets_top_user", T.LongType()),
])
