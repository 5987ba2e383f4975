"""Tweet lines and the flat archive: parsing, validation, flattening.

A landed batch holds one raw tweet per line as JSON. Every job that reads
lines goes through :func:`read_tweet_fields`, which parses each line once
with a fixed schema and exposes the fields the jobs use. Which of them are
kept is decided by Catalyst's column pruning.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hypewatch.functions.dates import created_instant
from hypewatch.functions.text import has_hashtag
from hypewatch.functions.tweets import has_key, is_blank, number_at, only_object, parse_line, text_field
from hypewatch.schemas import RAW_TWEET

DELETE_NOTICE = T.StructType().add("delete", T.StructType().add("status", T.StructType().add("id", T.LongType())))
ARCHIVE_COLUMNS = ["id", "message", "date", "user_id", "user", "followers"]

# Quarantine reasons, in the order they are checked.
REASONS = ("empty", "not_json", "notice", "no_id", "bad_time")


def read_tweet_fields(lines: DataFrame, value: str = "value", keys: Collection[str] | None = None) -> DataFrame:
    """Add the parsed fields of each raw line.

    Added columns: ``is_blank``, ``is_object``, ``id``, ``text``,
    ``created_text``, ``created_at`` (instant or NULL), ``retweet_count``,
    ``user_id``, ``user_name``, ``screen_name``, ``followers``,
    ``coordinates`` and ``is_notice``. Fields of a line that is not one JSON
    object are all NULL.

    Each line is parsed exactly once. The parse leaves through a one-row
    generator (``inline`` of a one-element array): Catalyst can push filters
    through projections, where it would copy the whole JSON parse into the
    filter once per field it tests, but it cannot push a filter on generated
    columns below the generator. ``keys`` names the top-level JSON keys that a job
    uses; the fields of others are then NULL and are not parsed.
    """
    v = F.col(value)
    keep = list(lines.columns)
    parsed = lines.select(*keep, parse_line(v, keys=keys).alias("_j"))
    # One-row generator: a barrier that filters on the fields cannot cross.
    barrier = parsed.select(*keep, F.inline(F.array(F.struct(only_object(v, F.col("_j")).alias("_pj"), is_blank(v).alias("_pb")))))
    j, obj = F.col("_pj"), F.col("_pj").isNotNull()

    def get(*path: str) -> Column:
        if keys is not None and path[0] not in keys:
            return F.lit(None).cast(reduce(lambda kind, name: kind[name].dataType, path, RAW_TWEET))
        return reduce(lambda c, name: c[name], path, j)

    # Fields are derived above the generator, so a job computes only the
    # fields it uses.
    created_text = text_field(get("created_at"), v, "$.created_at")
    return barrier.select(
        *keep,
        F.col("_pb").alias("is_blank"),
        obj.alias("is_object"),
        get("id").alias("id"),
        text_field(get("text"), v, "$.text").alias("text"),
        created_text.alias("created_text"),
        get("retweet_count").alias("retweet_count"),
        get("user", "id").alias("user_id"),
        text_field(get("user", "name"), v, "$.user.name").alias("user_name"),
        text_field(get("user", "screen_name"), v, "$.user.screen_name").alias("screen_name"),
        get("user", "followers_count").alias("followers"),
        get("geo", "coordinates").alias("coordinates"),
        (obj & has_key(v, "delete", "limit")).alias("is_notice"),
        created_instant(created_text).alias("created_at"),
    )


def with_reason(fields: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check of a line, NULL when usable.

    Checks, in order: empty (only white space), not_json (not one complete
    JSON object), notice (object with a top-level delete or limit key),
    no_id (no integer top-level id), bad_time (creation time missing or
    unreadable).
    """
    reason = (
        F.when(F.col("is_blank"), F.lit("empty"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("is_notice"), F.lit("notice"))
        .when(F.col("id").isNull(), F.lit("no_id"))
        .when(F.col("created_at").isNull(), F.lit("bad_time"))
    )
    return fields.withColumn("reason", reason)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parsed fields plus the quarantine reason of every line."""
    return with_reason(read_tweet_fields(lines))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not usable tweets, with the reason, value unchanged."""
    return (classify_lines(lines)
            .filter(F.col("reason").isNotNull())
            .select("line_id", "batch", "line_no", "landed_at", "reason", "value"))


def delete_notices(lines: DataFrame) -> DataFrame:
    """The lines that are delete notices, with the ``id`` of the tweet that each names.

    A notice is a JSON object with an integer at ``delete.status.id``.
    """
    value = F.col("value")
    notices = lines.filter(value.contains('"delete"')).withColumn("_j", parse_line(value, DELETE_NOTICE))
    return (notices.withColumn("id", only_object(value, F.col("_j"))["delete"]["status"]["id"]).drop("_j")
            .filter(F.col("id").isNotNull()))


def deleted_ids(lines: DataFrame) -> DataFrame:
    """Column ``id``: every tweet that a delete notice among the lines names, once."""
    return delete_notices(lines).select("id").distinct()


def usable_tweets(lines: DataFrame) -> DataFrame:
    """Lines that pass every check, with their parsed fields."""
    return classify_lines(lines).filter(F.col("reason").isNull())


def tweet_objects(lines: DataFrame) -> DataFrame:
    """Tweet lines in the wide sense: JSON objects with an integer top-level id."""
    return read_tweet_fields(lines).filter(F.col("is_object") & F.col("id").isNotNull())


def flatten_to_archive(fields: DataFrame) -> DataFrame:
    """Six archive fields of each parsed line (all NULL for non-objects)."""
    return fields.select(
        F.col("id"),
        F.col("text").alias("message"),
        F.col("created_text").alias("date"),
        F.col("user_id"),
        F.col("user_name").alias("user"),
        F.col("followers"),
    )


def flatten_tweets(raw: DataFrame) -> DataFrame:
    """Six archive fields of tweets already read as nested JSON (``schemas.RAW_TWEET``).

    Keeps every row: ``text`` becomes ``message``, ``created_at`` becomes
    ``date`` (text unchanged), and the author's id, display name and
    followers come out of the ``user`` struct.
    """
    return raw.select(
        F.col("id"), F.col("text").alias("message"), F.col("created_at").alias("date"),
        F.col("user.id").alias("user_id"), F.col("user.name").alias("user"),
        F.col("user.followers_count").alias("followers"))


def consolidate_lines(lines: DataFrame) -> DataFrame:
    """Flat archive rows of every non-blank line, duplicates and ``{}`` kept.

    This is a narrow, shuffle-free projection: the row count equals the
    number of non-blank lines.
    """
    fields = read_tweet_fields(lines)
    return flatten_to_archive(fields.filter(~F.col("is_blank")))


def with_hashtag(fields: DataFrame, tag: str) -> DataFrame:
    """Keep tweet lines whose text carries ``#tag`` as a whole tag, any case."""
    return fields.filter(F.col("is_object") & F.col("id").isNotNull()
                         & F.coalesce(has_hashtag(F.col("text"), tag), F.lit(False)))


def hashtag_lines(lines: DataFrame, tag: str) -> DataFrame:
    """Tweet lines (objects with an integer id) carrying ``#tag``."""
    return with_hashtag(read_tweet_fields(lines), tag)


def filter_user(tweets: DataFrame, name: str, column: str = "user") -> DataFrame:
    """Rows whose display name equals ``name`` exactly (value bound, never pasted)."""
    return tweets.filter(F.col(column) == F.lit(name))


def tweet_details(fields: DataFrame) -> DataFrame:
    """Creation time, screen name, text and coordinates of each tweet line."""
    return fields.filter(F.col("is_object") & F.col("id").isNotNull()).select(
        "line_id", "id", "created_at", "screen_name", "text",
        *[F.when(F.col("coordinates").isNotNull(), F.try_element_at(F.col("coordinates"), F.lit(i + 1)))
          .otherwise(number_at(F.col("value"), "$.geo.coordinates", i)).alias(name)
          for i, name in enumerate(("latitude", "longitude"))],
    )


def query_tweets(spark, tweets: DataFrame, sql: str, **params) -> DataFrame:
    """Run SQL over ``tweets``, which the statement calls ``{tweets}``; values are bound.

    Named parameters (``:name`` in the text) are passed as arguments and are
    never pasted into the statement.
    """
    return spark.sql(sql, args=params or None, tweets=tweets)


def union_batches(batches) -> DataFrame:
    """Bag union of several batches by column name; duplicates stay, and a column that a batch lacks is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
