"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete statement over views named after the input
tables. It is written independently of the Spark jobs: DuckDB's own JSON
reader, RE2 regular expressions and ``strptime`` stand in for the Spark
expressions, so agreement between the two is a real check. The test suite
runs both on the same tables and compares the results.
"""

# --- shared pieces --------------------------------------------------------

# Tweet creation time such as "Thu Jul 07 21:40:31 +0000 2016".
_CREATED_RE = (r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
               r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}")


def _instant(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_CREATED_RE}') "
            f"THEN try_strptime(substr({text}, 5), '%b %d %H:%M:%S %z %Y') END")


def _json_field(path: str, kinds: str, cast: str | None = None) -> str:
    value = f"json_extract_string(value, '{path}')"
    if cast:
        value = f"TRY_CAST({value} AS {cast})"
    return f"CASE WHEN is_object AND json_type(value, '{path}') IN ({kinds}) THEN {value} END"


_INT = "'UBIGINT', 'BIGINT'"
_STR = "'VARCHAR'"

# Every tweet line with its fields and quarantine reason (CTE ``tl``).
TWEET_LINES_CTE = f"""
tl_p AS (
  SELECT l.*, regexp_full_match(l.value, '\\s*') AS is_blank,
         COALESCE(json_valid(l.value) AND json_type(CASE WHEN json_valid(l.value) THEN l.value END) = 'OBJECT',
                  false) AS is_object
  FROM tweet_lines l
), tl_f AS (
  SELECT tl_p.*,
    {_json_field('$.id', _INT, 'BIGINT')} AS id,
    {_json_field('$.text', _STR)} AS text,
    {_json_field('$.created_at', _STR)} AS created_text,
    {_json_field('$.retweet_count', _INT, 'BIGINT')} AS retweet_count,
    {_json_field('$.user.id', _INT, 'BIGINT')} AS user_id,
    {_json_field('$.user.name', _STR)} AS user_name,
    {_json_field('$.user.screen_name', _STR)} AS screen_name,
    {_json_field('$.user.followers_count', _INT, 'BIGINT')} AS followers,
    CASE WHEN is_object AND json_type(value, '$.geo.coordinates[0]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(value, '$.geo.coordinates[0]') AS DOUBLE) END AS latitude,
    CASE WHEN is_object AND json_type(value, '$.geo.coordinates[1]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(value, '$.geo.coordinates[1]') AS DOUBLE) END AS longitude,
    CASE WHEN is_object THEN json_exists(value, '$.delete') OR json_exists(value, '$.limit')
         ELSE false END AS is_notice
  FROM tl_p
), tl_t AS (
  SELECT tl_f.*, {_instant('created_text')} AS created_at FROM tl_f
), tl AS (
  SELECT tl_t.*,
    CASE WHEN is_blank THEN 'empty' WHEN NOT is_object THEN 'not_json' WHEN is_notice THEN 'notice'
         WHEN id IS NULL THEN 'no_id' WHEN created_at IS NULL THEN 'bad_time' END AS reason
  FROM tl_t
), usable AS (SELECT * FROM tl WHERE reason IS NULL
), objs AS (SELECT * FROM tl WHERE is_object AND id IS NOT NULL
), tagged AS (
  SELECT * FROM objs
  WHERE regexp_matches(text, '(?i)(^|[^\\p{{L}}\\p{{Nd}}_])#orecoin([^\\p{{L}}\\p{{Nd}}_]|$)')
)"""

# The archive with each row's day cut from characters 5-10 and 27-30 (CTE ``ar``).
ARCHIVE_CTE = """
ar AS (
  SELECT a.*, CASE WHEN length(a.date) >= 30
    THEN CAST(try_strptime(substr(a.date, 5, 6) || ' ' || substr(a.date, 27, 4), '%b %d %Y') AS DATE) END AS day
  FROM tweet_archive a
)"""

_LONG_DATE_RE = ("^(?i)(jan|january|feb|february|mar|march|apr|april|may|jun|june|jul|july|aug|august|"
                 "sep|september|oct|october|nov|november|dec|december) +([0-9]{1,2}), +([0-9]{4})([^0-9]|$)")


def _long_date(text: str) -> str:
    m = f"lower(substr(regexp_extract({text}, '{_LONG_DATE_RE}', 1), 1, 3))"
    d = f"CAST(regexp_extract({text}, '{_LONG_DATE_RE}', 2) AS INTEGER)"
    y = f"CAST(regexp_extract({text}, '{_LONG_DATE_RE}', 3) AS INTEGER)"
    return (f"CASE WHEN regexp_matches({text}, '{_LONG_DATE_RE}') THEN "
            f"make_date({y}, CAST((instr('janfebmaraprmayjunjulaugsepoctnovdec', {m}) + 2) / 3 AS INTEGER), 1)"
            f" + ({d} - 1) END")


def _dmy_date(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END")


def _utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


# --- counts ---------------------------------------------------------------

NEWS_DAILY_COUNTS = f"SELECT {_long_date('value')} AS day, COUNT(*) AS n FROM news_lines GROUP BY 1"

PRESS_DAILY_COUNTS = f"SELECT {_dmy_date('value')} AS day, COUNT(*) AS n FROM press_lines GROUP BY 1"

RAW_TWEET_DAILY_COUNTS = f"""WITH {TWEET_LINES_CTE}
SELECT {_utc_day('created_at')} AS day, COUNT(*) AS n FROM tl GROUP BY 1"""

RAW_TWEET_DAILY_COUNTS_RELABEL = f"""WITH {TWEET_LINES_CTE}
SELECT {_utc_day("created_at + INTERVAL 4 HOUR")} AS day, COUNT(*) AS n FROM tl GROUP BY 1"""

RAW_TWEET_DAILY_COUNTS_IN_ZONE = f"""WITH {TWEET_LINES_CTE}
SELECT CAST(timezone('America/New_York', created_at) AS DATE) AS day, COUNT(*) AS n FROM tl GROUP BY 1"""

TWEETS_DAILY_WITH_OUTAGES = f"""WITH {TWEET_LINES_CTE},
c AS (SELECT {_utc_day('created_at')} AS day, COUNT(*) AS n FROM tl WHERE created_at IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT cal.day, CASE WHEN cal.day IN (DATE '2016-07-02', DATE '2016-07-03') THEN NULL
                     ELSE COALESCE(c.n, 0) END AS n
FROM cal LEFT JOIN c USING (day)"""

DUMP_PARSE_REPORT = f"""
SELECT 'news' AS source, dump, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE length(value) = 0) AS n_empty,
       COUNT({_long_date('value')}) AS n_date_lines, MIN({_long_date('value')}) AS first_day,
       MAX({_long_date('value')}) AS last_day
FROM news_lines GROUP BY dump
UNION ALL
SELECT 'press', dump, COUNT(*), COUNT(*) FILTER (WHERE length(value) = 0),
       COUNT({_dmy_date('value')}), MIN({_dmy_date('value')}), MAX({_dmy_date('value')})
FROM press_lines GROUP BY dump"""

# --- landed lines ---------------------------------------------------------

CONSOLIDATE_TWEET_BATCHES = f"""WITH {TWEET_LINES_CTE}
SELECT id, text AS message, created_text AS date, user_id, user_name AS "user", followers
FROM tl WHERE NOT is_blank"""

TWEET_LINE_QUARANTINE = f"""WITH {TWEET_LINES_CTE}
SELECT line_id, batch, line_no, landed_at, reason, value FROM tl WHERE reason IS NOT NULL"""

BATCH_LINE_REPORT = f"""WITH {TWEET_LINES_CTE},
ranked AS (
  SELECT line_id, row_number() OVER (PARTITION BY id ORDER BY landed_at, line_id) AS k FROM usable
)
SELECT batch, MIN(landed_at) AS landed_at, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE reason IS NULL) AS n_usable,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined,
       COUNT(*) FILTER (WHERE ranked.k > 1) AS n_redelivered,
       COUNT(*) FILTER (WHERE reason IS NULL AND landed_at - created_at > INTERVAL 72 HOUR)
         AS n_late
FROM tl LEFT JOIN ranked USING (line_id)
GROUP BY batch"""

LATE_TWEET_LINES = f"""WITH {TWEET_LINES_CTE}
SELECT line_id, batch, id, created_at, landed_at,
       (epoch_us(landed_at) - epoch_us(created_at)) / 3600000000.0 AS hours_late
FROM usable WHERE landed_at - created_at > INTERVAL 72 HOUR"""

HASHTAG_TWEETS = f"""WITH {TWEET_LINES_CTE}
SELECT line_id, id, created_at, user_name, text FROM tagged"""

TWEET_DETAILS = f"""WITH {TWEET_LINES_CTE}
SELECT line_id, id, created_at, screen_name, text, latitude, longitude FROM objs"""

COLLECTION_SPAN = f"""WITH {TWEET_LINES_CTE}
SELECT COUNT(*) AS n_lines, COUNT(DISTINCT id) AS n_tweets, MIN(created_at) AS first_created,
       MAX(created_at) AS last_created, MIN(id) AS min_id FROM tagged"""

TWEET_PAGE_BY_ID = f"""WITH {TWEET_LINES_CTE},
first AS (SELECT id, arg_min_null(created_at, line_id) AS created_at, arg_min_null(user_name, line_id) AS user_name,
                 arg_min_null(text, line_id) AS text FROM tagged GROUP BY id),
page AS (SELECT * FROM first ORDER BY id DESC LIMIT 1000)
SELECT id, created_at, user_name, text, (SELECT MIN(id) FROM page) - 1 AS next_max_id FROM page"""

PAGE_THROUGH_TWEETS = f"""WITH {TWEET_LINES_CTE},
r AS (SELECT id, row_number() OVER (ORDER BY id DESC) AS k FROM (SELECT DISTINCT id FROM tagged))
SELECT CAST(ceil(k / 1000.0) AS INTEGER) AS page, id FROM r WHERE k <= 1000000"""

TOP_RETWEETED = f"""WITH {TWEET_LINES_CTE},
c AS (SELECT * FROM objs WHERE retweet_count IS NOT NULL),
m AS (SELECT id, MAX(retweet_count) AS retweet_count FROM c GROUP BY id),
w AS (SELECT m.id, m.retweet_count, arg_min_null(c.text, c.line_id) AS text, arg_min_null(c.user_name, c.line_id) AS user_name
      FROM m JOIN c ON c.id = m.id AND c.retweet_count = m.retweet_count GROUP BY m.id, m.retweet_count)
SELECT CAST(row_number() OVER (ORDER BY retweet_count DESC, id) AS INTEGER) AS rank, id, user_name, text,
       retweet_count
FROM w ORDER BY retweet_count DESC, id LIMIT 10"""

TOP_RAW_AUTHORS = f"""WITH {TWEET_LINES_CTE},
c AS (SELECT user_name, COUNT(*) AS n FROM objs WHERE user_name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_name COLLATE "C") AS INTEGER) AS rank, user_name, n
FROM c ORDER BY n DESC, user_name COLLATE "C" LIMIT 10"""

HASHTAG_DAILY_COUNTS = f"""WITH {TWEET_LINES_CTE},
d AS (SELECT {_utc_day('created_at')} AS day, id FROM tagged WHERE created_at IS NOT NULL),
c AS (SELECT day, COUNT(DISTINCT id) AS n_tweets, COUNT(*) AS n_lines FROM d GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(DATE '2016-06-21', DATE '2016-07-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT cal.day, COALESCE(n_tweets, 0) AS n_tweets, COALESCE(n_lines, 0) AS n_lines FROM cal LEFT JOIN c USING (day)"""

HASHTAG_SHARE_DAILY = f"""WITH {TWEET_LINES_CTE},
t AS (SELECT line_id FROM tagged)
SELECT {_utc_day('created_at')} AS day, COUNT(*) AS n_lines, COUNT(t.line_id) AS n_tagged,
       COUNT(t.line_id) / COUNT(*) AS share
FROM usable LEFT JOIN t USING (line_id) GROUP BY 1"""

RETWEETED_ACCOUNTS = f"""WITH {TWEET_LINES_CTE}
SELECT lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1)) AS account, COUNT(DISTINCT id) AS n_retweets,
       COUNT(DISTINCT user_id) AS n_users, MIN(created_at) AS first_created, MAX(created_at) AS last_created
FROM usable WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+:') GROUP BY 1"""

TWEET_REACH_DAILY = f"""WITH {TWEET_LINES_CTE},
a AS (SELECT {_utc_day('created_at')} AS day, user_id, COALESCE(MAX(followers), 0) AS followers
      FROM usable WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT day, COUNT(*) AS n_authors, CAST(SUM(followers) AS BIGINT) AS reach FROM a GROUP BY day"""

HASHTAG_TOP_AUTHORS = f"""WITH {TWEET_LINES_CTE},
first AS (SELECT id, arg_min_null(user_name, line_id) AS user_name FROM tagged GROUP BY id),
c AS (SELECT user_name, COUNT(*) AS n FROM first WHERE user_name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_name COLLATE "C") AS INTEGER) AS rank, user_name, n
FROM c ORDER BY n DESC, user_name COLLATE "C" LIMIT 10"""

APPROX_DISTINCT_TWEETS_PER_DAY_EXACT = f"""WITH {TWEET_LINES_CTE}
SELECT {_utc_day('created_at')} AS day, COUNT(DISTINCT id) AS n FROM usable GROUP BY 1"""

# --- the archive ----------------------------------------------------------

USER_TIMESTAMP_COUNTS = """
SELECT "user", date, COUNT(*) AS n FROM tweet_archive WHERE "user" = 'OreWire Daily'
GROUP BY "user", date"""

USER_DAILY_TWEET_COUNTS = f"""WITH {ARCHIVE_CTE}
SELECT 'OreWire Daily' AS "user", day, COUNT(*) AS n FROM ar WHERE ar."user" = 'OreWire Daily' GROUP BY day"""

TOP_USERS_RANKING = """
WITH c AS (SELECT t."user", COUNT(*) AS n FROM tweet_archive t WHERE t."user" IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, c."user" COLLATE "C") AS INTEGER) AS rank, c."user", n
FROM c ORDER BY n DESC, c."user" COLLATE "C" LIMIT 5"""

TOP_USER_DAILY_SERIES = f"""WITH {ARCHIVE_CTE},
c AS (SELECT ar."user", COUNT(*) AS n FROM ar WHERE ar."user" IS NOT NULL GROUP BY 1),
top AS (SELECT c."user" FROM c ORDER BY n DESC, c."user" COLLATE "C" LIMIT 5)
SELECT ar."user", ar.day, COUNT(*) AS n FROM ar JOIN top ON ar."user" = top."user" GROUP BY 1, 2"""

ALL_USER_DAILY_COUNTS = f"""WITH {ARCHIVE_CTE}
SELECT ar."user", day, COUNT(*) AS n FROM ar WHERE ar."user" IS NOT NULL GROUP BY 1, 2"""

USER_DAILY_COUNTS_BY_ID = f"""WITH {ARCHIVE_CTE}
SELECT user_id, day, COUNT(*) AS n FROM ar WHERE user_id IS NOT NULL GROUP BY 1, 2"""

TOP_USERS_BY_ID = """
WITH c AS (SELECT user_id, COUNT(*) AS n FROM tweet_archive WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM c ORDER BY n DESC, user_id LIMIT 5"""

TWEETS_PER_DAY_FILLED = f"""WITH {ARCHIVE_CTE},
c AS (SELECT day, COUNT(*) AS n FROM ar WHERE day IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT cal.day, COALESCE(n, 0) AS n FROM cal LEFT JOIN c USING (day)"""

ARCHIVE_DUPLICATE_IDS = """
SELECT id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (message, date, user_id, "user", followers)) AS n_versions
FROM tweet_archive WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2"""

DISPLAY_NAME_COLLISIONS = """
SELECT t."user", COUNT(DISTINCT user_id) AS n_ids, COUNT(*) AS n_rows
FROM tweet_archive t WHERE t."user" IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT user_id) >= 2"""

# --- archive and batches --------------------------------------------------

_CANDIDATES = f"""{TWEET_LINES_CTE},
cand AS (
  SELECT id, text AS message, created_text AS date, user_id, user_name AS "user", followers,
         landed_at, line_id, 'batch' AS origin FROM usable
  UNION ALL
  SELECT id, message, date, user_id, "user", followers, NULL, NULL, 'archive' FROM tweet_archive
  WHERE id IS NOT NULL
), latest AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT cand.*, row_number() OVER (PARTITION BY id ORDER BY (origin = 'batch') DESC,
      landed_at DESC NULLS LAST, line_id DESC NULLS LAST, followers DESC NULLS LAST,
      message COLLATE "C" ASC NULLS LAST, date COLLATE "C" ASC NULLS LAST, "user" COLLATE "C" ASC NULLS LAST,
      user_id ASC NULLS LAST) AS k FROM cand) WHERE k = 1
)"""

ARCHIVE_UPSERT_BY_ID = f"""WITH {_CANDIDATES}
SELECT id, message, date, user_id, "user", followers, origin FROM latest"""

TOP_USERS_ALL_SOURCES = f"""WITH {_CANDIDATES},
c AS (SELECT latest."user", COUNT(*) AS n FROM latest WHERE latest."user" IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, c."user" COLLATE "C") AS INTEGER) AS rank, c."user", n
FROM c ORDER BY n DESC, c."user" COLLATE "C" LIMIT 5"""

TWEET_REDELIVERIES = f"""WITH {TWEET_LINES_CTE},
both_ AS (
  SELECT id, true AS is_line, landed_at, followers FROM usable
  UNION ALL SELECT id, false, NULL, followers FROM tweet_archive WHERE id IS NOT NULL
)
SELECT id, COUNT(*) FILTER (WHERE is_line) AS n_lines, COUNT(*) FILTER (WHERE NOT is_line) AS n_archive_rows,
       MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed,
       COUNT(DISTINCT followers) > 1 AS followers_changed
FROM both_ GROUP BY id HAVING COUNT(*) >= 2"""

TWEET_HISTORY_DAILY = f"""WITH {TWEET_LINES_CTE},
t AS (
  SELECT id, created_at, 0 AS a FROM usable
  UNION ALL
  SELECT id, {_instant('date')}, 1 FROM tweet_archive WHERE id IS NOT NULL AND {_instant('date')} IS NOT NULL
), per_id AS (SELECT id, MIN(created_at) AS first, MAX(a) AS a FROM t GROUP BY id),
c AS (SELECT {_utc_day('first')} AS day, COUNT(*) AS n_tweets, SUM(a) AS n_from_archive FROM per_id GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT cal.day, COALESCE(n_tweets, 0) AS n_tweets, CAST(COALESCE(n_from_archive, 0) AS BIGINT) AS n_from_archive
FROM cal LEFT JOIN c USING (day)"""

# --- search-interest reports ----------------------------------------------

TREND_WEEKS_CTE = """
tw_l AS (SELECT DISTINCT report_id, line_no, value FROM trend_lines),
tw_cut AS (SELECT report_id, MIN(line_no) AS cut FROM tw_l WHERE length(value) = 0 GROUP BY 1),
weeks AS (
  SELECT tw_l.report_id, tw_l.line_no,
         CAST(try_strptime(substr(value, 1, 10), '%Y-%m-%d') AS DATE) AS week_start,
         CAST(try_strptime(substr(value, 14, 10), '%Y-%m-%d') AS DATE) AS week_end,
         TRY_CAST(substr(value, 25) AS INTEGER) AS value
  FROM tw_l LEFT JOIN tw_cut USING (report_id)
  WHERE tw_cut.cut IS NULL OR tw_l.line_no < tw_cut.cut
)"""

TREND_REPORT_WEEKS = f"WITH {TREND_WEEKS_CTE} SELECT * FROM weeks"

TREND_REPORT_DAILY_VALUES = f"""WITH {TREND_WEEKS_CTE}
SELECT CAST(unnest(generate_series(week_start, week_start + 6, INTERVAL 1 DAY)) AS DATE) AS day, value
FROM weeks WHERE report_id = 1 AND week_start IS NOT NULL"""

TREND_EXPORT_DIFFERENCES = f"""WITH {TREND_WEEKS_CTE},
a AS (SELECT week_start, arg_min_null(value, line_no) AS value_a FROM weeks
      WHERE report_id = 1 AND week_start IS NOT NULL GROUP BY 1),
b AS (SELECT week_start, arg_min_null(value, line_no) AS value_b FROM weeks
      WHERE report_id = 3 AND week_start IS NOT NULL GROUP BY 1)
SELECT week_start, value_a, value_b, value_b - value_a AS diff
FROM a JOIN b USING (week_start) WHERE value_a IS DISTINCT FROM value_b"""


def _week(day: str) -> str:
    return f"CAST(floor(dayofyear({day}) / 7) + 1 AS INTEGER)"


PANEL_SEARCH_INTEREST_CONTAINING_WEEK = f"""WITH {TREND_WEEKS_CTE},
w AS (SELECT * FROM weeks WHERE report_id = 1 AND week_start IS NOT NULL),
k AS (SELECT year(week_start) AS year, {_week('week_start')} AS week, arg_max_null(value, week_start) AS v
      FROM w GROUP BY 1, 2),
d AS (SELECT DISTINCT day FROM tx_daily),
c AS (SELECT d.day, arg_max_null(w.value, w.week_start) AS v FROM d JOIN w
      ON d.day BETWEEN w.week_start AND w.week_start + 6 GROUP BY d.day)
SELECT d.day, CAST(year(d.day) AS INTEGER) AS year, {_week('d.day')} AS week,
       k.v AS interest_week_key, c.v AS interest_containing
FROM d LEFT JOIN k ON k.year = year(d.day) AND k.week = {_week('d.day')} LEFT JOIN c ON c.day = d.day"""

# --- the daily panel ------------------------------------------------------

DAILY_PANEL_CTE = f"""{TWEET_LINES_CTE}, {ARCHIVE_CTE}, {TREND_WEEKS_CTE},
s_news AS (SELECT day, COUNT(*) AS n FROM (SELECT {_long_date('value')} AS day FROM news_lines)
           WHERE day IS NOT NULL GROUP BY 1),
s_press AS (SELECT day, COUNT(*) AS n FROM (SELECT {_dmy_date('value')} AS day FROM press_lines)
            WHERE day IS NOT NULL GROUP BY 1),
s_tweets AS (SELECT {_utc_day('created_at')} AS day, COUNT(*) AS n FROM tl WHERE created_at IS NOT NULL GROUP BY 1),
s_wk AS (SELECT year(week_start) AS year, {_week('week_start')} AS week, arg_max_null(value, week_start) AS v
         FROM weeks WHERE report_id = 1 AND week_start IS NOT NULL GROUP BY 1, 2),
s_topname AS (SELECT ar."user" FROM ar WHERE ar."user" IS NOT NULL GROUP BY 1
              ORDER BY COUNT(*) DESC, ar."user" COLLATE "C" LIMIT 1),
s_top AS (SELECT day, COUNT(*) AS n FROM ar WHERE ar."user" = (SELECT * FROM s_topname) AND day IS NOT NULL
          GROUP BY 1),
panel AS (
  SELECT t.day, CAST(year(t.day) AS INTEGER) AS year, CAST(month(t.day) AS INTEGER) AS month,
         {_week('t.day')} AS week, p.avg_24h AS price, p.ask, p.bid, p.last, p.total_volume AS volume,
         t.n_transactions, s_tweets.n AS n_tweets,
         CASE WHEN t.day >= DATE '2014-02-09' THEN COALESCE(s_news.n, 0) END AS n_news,
         CASE WHEN t.day >= DATE '2014-01-27' THEN COALESCE(s_press.n, 0) END AS n_press,
         s_wk.v AS search_interest, s_top.n AS n_tweets_top_user
  FROM tx_daily t LEFT JOIN price_daily p ON p.day = t.day
  LEFT JOIN s_tweets ON s_tweets.day = t.day LEFT JOIN s_news ON s_news.day = t.day
  LEFT JOIN s_press ON s_press.day = t.day LEFT JOIN s_top ON s_top.day = t.day
  LEFT JOIN s_wk ON s_wk.year = year(t.day) AND s_wk.week = {_week('t.day')}
),
wpanel AS (
  SELECT MIN(day) AS day, year, week, CAST(trunc(AVG(price)) AS INTEGER) AS price,
         CAST(trunc(AVG(n_transactions)) AS INTEGER) AS n_transactions, AVG(n_tweets) AS n_tweets,
         CAST(trunc(AVG(n_news)) AS INTEGER) AS n_news, CAST(trunc(AVG(n_press)) AS INTEGER) AS n_press,
         CAST(trunc(AVG(search_interest)) AS INTEGER) AS search_interest
  FROM panel GROUP BY year, week
),
mrows AS (
  SELECT 1 AS model, day, CAST(n_tweets AS DOUBLE) AS x, price AS y FROM panel
  UNION ALL SELECT 2, day, n_tweets, n_transactions FROM panel
  UNION ALL SELECT 3, day, n_news, price FROM panel
  UNION ALL SELECT 4, day, n_news, n_transactions FROM panel
  UNION ALL SELECT 5, day, n_press, price FROM panel
  UNION ALL SELECT 6, day, n_press, n_transactions FROM panel
  UNION ALL SELECT 7, day, n_tweets_top_user, price FROM panel
  UNION ALL SELECT 8, day, n_tweets_top_user, n_transactions FROM panel
  UNION ALL SELECT 9, day, price, search_interest FROM wpanel
  UNION ALL SELECT 10, day, search_interest, price FROM wpanel
  UNION ALL SELECT 11, day, search_interest, n_transactions FROM wpanel
),
fits AS (
  SELECT model, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM mrows GROUP BY model
),
resid AS (
  SELECT m.model, CAST(row_number() OVER (PARTITION BY m.model ORDER BY m.day DESC, m.y DESC, m.x DESC)
                       AS INTEGER) AS idx,
         m.day, m.x, m.y, f.intercept + f.slope * m.x AS fitted, m.y - (f.intercept + f.slope * m.x) AS residual
  FROM mrows m JOIN fits f USING (model) WHERE m.x IS NOT NULL AND m.y IS NOT NULL
)"""

DAILY_PANEL = f"WITH {DAILY_PANEL_CTE} SELECT * FROM panel"

WEEKLY_PANEL = f"WITH {DAILY_PANEL_CTE} SELECT * FROM wpanel"

WEEKLY_PANEL_UNTRUNCATED = f"""WITH {DAILY_PANEL_CTE}
SELECT MIN(day) AS day, year, week, AVG(price) AS price, AVG(n_transactions) AS n_transactions,
       AVG(n_tweets) AS n_tweets, AVG(n_news) AS n_news, AVG(n_press) AS n_press,
       AVG(search_interest) AS search_interest
FROM panel GROUP BY year, week"""

_MEASURES = ["price", "ask", "bid", "last", "volume", "n_transactions", "n_tweets", "n_news", "n_press",
             "search_interest", "n_tweets_top_user"]

PANEL_SUMMARY = f"""WITH {DAILY_PANEL_CTE},
long AS ({' UNION ALL '.join(f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM panel" for m in _MEASURES)})
SELECT measure, MIN(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, MAX(value) AS max, AVG(value) AS mean,
       COUNT(*) FILTER (WHERE value IS NULL) AS n_missing
FROM long GROUP BY measure"""

LATEST_PANEL_ROWS = f"""WITH {DAILY_PANEL_CTE}
SELECT * FROM panel ORDER BY day DESC, price DESC NULLS LAST LIMIT 6"""

PLOT_SERIES = f"""WITH {DAILY_PANEL_CTE}
SELECT 'price' AS series, day, price AS value FROM panel WHERE day >= DATE '2010-04-10'
UNION ALL SELECT 'n_transactions', day, n_transactions FROM panel
UNION ALL SELECT 'n_tweets', day, n_tweets FROM panel WHERE n_tweets IS NOT NULL
UNION ALL SELECT 'n_news', day, n_news FROM panel WHERE day >= DATE '2014-02-09'
UNION ALL SELECT 'n_press', day, n_press FROM panel WHERE day >= DATE '2014-01-27'
UNION ALL SELECT 'search_interest', day, search_interest FROM panel WHERE day >= DATE '2011-01-01'"""

# --- models ---------------------------------------------------------------

PRICE_ON_NEWS_FIT = f"""WITH {DAILY_PANEL_CTE}
SELECT CAST(regr_count(price, n_news) AS BIGINT) AS n, regr_slope(price, n_news) AS slope,
       regr_intercept(price, n_news) AS intercept, regr_r2(price, n_news) AS r2 FROM panel"""

OLS_FITS = f"""WITH {DAILY_PANEL_CTE},
models(model, response, predictor, grain) AS (VALUES
  (1, 'price', 'n_tweets', 'day'), (2, 'n_transactions', 'n_tweets', 'day'), (3, 'price', 'n_news', 'day'),
  (4, 'n_transactions', 'n_news', 'day'), (5, 'price', 'n_press', 'day'), (6, 'n_transactions', 'n_press', 'day'),
  (7, 'price', 'n_tweets_top_user', 'day'), (8, 'n_transactions', 'n_tweets_top_user', 'day'),
  (9, 'search_interest', 'price', 'week'), (10, 'price', 'search_interest', 'week'),
  (11, 'n_transactions', 'search_interest', 'week'))
SELECT models.model, response, predictor, grain, CAST(COALESCE(f.n, 0) AS BIGINT) AS n, f.slope, f.intercept, f.r2
FROM models LEFT JOIN (
  SELECT model, regr_count(y, x) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         regr_r2(y, x) AS r2 FROM mrows GROUP BY model) f ON f.model = models.model"""

REGRESSION_RESIDUALS = f"WITH {DAILY_PANEL_CTE} SELECT * FROM resid"

RESIDUAL_AUTOCORRELATION = f"""WITH {DAILY_PANEL_CTE},
st AS (SELECT model, COUNT(*) AS n, AVG(residual) AS m,
              CAST(LEAST(floor(10 * log10(COUNT(*))), COUNT(*) - 1) AS INTEGER) AS max_lag
       FROM resid WHERE residual IS NOT NULL GROUP BY model
       HAVING COUNT(*) >= 2 AND MAX(residual) > MIN(residual)),
d AS (SELECT r.model, r.idx, r.residual - st.m AS d, st.max_lag FROM resid r JOIN st USING (model)),
lags AS (SELECT model, CAST(unnest(generate_series(0, max_lag)) AS INTEGER) AS lag FROM st),
num AS (SELECT l.model, l.lag, SUM(a.d * b.d) AS num FROM lags l JOIN d a ON a.model = l.model
        JOIN d b ON b.model = l.model AND b.idx = a.idx + l.lag GROUP BY l.model, l.lag),
den AS (SELECT model, SUM(d * d) AS ss FROM d GROUP BY model)
SELECT num.model, num.lag, num.num / den.ss AS acf, 1.959964 / sqrt(st.n) AS band
FROM num JOIN den USING (model) JOIN st USING (model)"""

WEEKLY_MODELS_FROM_2013_FITS = f"""WITH {DAILY_PANEL_CTE},
w AS (SELECT * FROM wpanel WHERE day >= DATE '2013-01-01'),
r AS (SELECT 9 AS model, price AS x, search_interest AS y FROM w
      UNION ALL SELECT 10, search_interest, price FROM w
      UNION ALL SELECT 11, search_interest, n_transactions FROM w)
SELECT model, CAST(regr_count(y, x) AS BIGINT) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2 FROM r GROUP BY model"""

# Query name -> reference SQL, for the jobs whose whole result SQL can state.
BY_QUERY = {
    "news_daily_counts": NEWS_DAILY_COUNTS,
    "press_daily_counts": PRESS_DAILY_COUNTS,
    "raw_tweet_daily_counts": RAW_TWEET_DAILY_COUNTS,
    "raw_tweet_daily_counts_relabel": RAW_TWEET_DAILY_COUNTS_RELABEL,
    "raw_tweet_daily_counts_in_zone": RAW_TWEET_DAILY_COUNTS_IN_ZONE,
    "tweets_daily_with_outages": TWEETS_DAILY_WITH_OUTAGES,
    "dump_parse_report": DUMP_PARSE_REPORT,
    "consolidate_tweet_batches": CONSOLIDATE_TWEET_BATCHES,
    "tweet_line_quarantine": TWEET_LINE_QUARANTINE,
    "batch_line_report": BATCH_LINE_REPORT,
    "late_tweet_lines": LATE_TWEET_LINES,
    "hashtag_tweets": HASHTAG_TWEETS,
    "tweet_details": TWEET_DETAILS,
    "collection_span": COLLECTION_SPAN,
    "tweet_page_by_id": TWEET_PAGE_BY_ID,
    "page_through_tweets": PAGE_THROUGH_TWEETS,
    "top_retweeted": TOP_RETWEETED,
    "top_raw_authors": TOP_RAW_AUTHORS,
    "hashtag_daily_counts": HASHTAG_DAILY_COUNTS,
    "hashtag_share_daily": HASHTAG_SHARE_DAILY,
    "retweeted_accounts": RETWEETED_ACCOUNTS,
    "tweet_reach_daily": TWEET_REACH_DAILY,
    "hashtag_top_authors": HASHTAG_TOP_AUTHORS,
    "user_timestamp_counts": USER_TIMESTAMP_COUNTS,
    "user_daily_tweet_counts": USER_DAILY_TWEET_COUNTS,
    "top_users_ranking": TOP_USERS_RANKING,
    "top_user_daily_series": TOP_USER_DAILY_SERIES,
    "all_user_daily_counts": ALL_USER_DAILY_COUNTS,
    "user_daily_counts_by_id": USER_DAILY_COUNTS_BY_ID,
    "top_users_by_id": TOP_USERS_BY_ID,
    "tweets_per_day_filled": TWEETS_PER_DAY_FILLED,
    "archive_duplicate_ids": ARCHIVE_DUPLICATE_IDS,
    "display_name_collisions": DISPLAY_NAME_COLLISIONS,
    "archive_upsert_by_id": ARCHIVE_UPSERT_BY_ID,
    "top_users_all_sources": TOP_USERS_ALL_SOURCES,
    "tweet_redeliveries": TWEET_REDELIVERIES,
    "tweet_history_daily": TWEET_HISTORY_DAILY,
    "trend_report_weeks": TREND_REPORT_WEEKS,
    "trend_report_daily_values": TREND_REPORT_DAILY_VALUES,
    "trend_export_differences": TREND_EXPORT_DIFFERENCES,
    "panel_search_interest_containing_week": PANEL_SEARCH_INTEREST_CONTAINING_WEEK,
    "daily_panel": DAILY_PANEL,
    "weekly_panel": WEEKLY_PANEL,
    "weekly_panel_untruncated": WEEKLY_PANEL_UNTRUNCATED,
    "panel_summary": PANEL_SUMMARY,
    "latest_panel_rows": LATEST_PANEL_ROWS,
    "plot_series": PLOT_SERIES,
}

WEEKLY_PANEL_CONTAINING_WEEK = f"""WITH {DAILY_PANEL_CTE},
w AS (SELECT day - CAST(dayofweek(day) AS INTEGER) AS week_start, * FROM panel),
agg AS (SELECT week_start, COUNT(*) AS n_days, AVG(price) AS price, AVG(n_transactions) AS n_transactions,
               AVG(n_tweets) AS n_tweets, AVG(n_news) AS n_news, AVG(n_press) AS n_press FROM w GROUP BY 1),
si AS (SELECT week_start, arg_max_null(value, line_no) AS search_interest FROM weeks
       WHERE report_id = 1 AND week_start IS NOT NULL GROUP BY 1)
SELECT agg.week_start, CAST(agg.week_start + 6 AS DATE) AS week_end, n_days, price, n_transactions, n_tweets,
       n_news, n_press, si.search_interest
FROM agg LEFT JOIN si USING (week_start)"""

BY_QUERY["weekly_panel_containing_week"] = WEEKLY_PANEL_CONTAINING_WEEK

PANEL_COVERAGE = f"""WITH {DAILY_PANEL_CTE},
long AS ({' UNION ALL '.join(f"SELECT '{m}' AS measure, day, CAST({m} AS DOUBLE) AS value FROM panel" for m in _MEASURES)})
SELECT measure, MIN(day) FILTER (WHERE value IS NOT NULL) AS first_observed,
       MAX(day) FILTER (WHERE value IS NOT NULL) AS last_observed,
       COUNT(*) FILTER (WHERE value = 0) AS n_zero, COUNT(*) FILTER (WHERE value IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE value < 0) AS n_negative, COUNT(*) FILTER (WHERE value > 0) AS n_positive
FROM long GROUP BY measure"""

BY_QUERY["panel_coverage"] = PANEL_COVERAGE

ARCHIVE_WITHOUT_DELETED_TWEETS = f"""WITH {_CANDIDATES},
gone AS (SELECT TRY_CAST(json_extract_string(value, '$.delete.status.id') AS BIGINT) AS id FROM tl
         WHERE is_object AND json_type(value, '$.delete.status.id') IN ({_INT}))
SELECT id, message, date, user_id, "user", followers, origin FROM latest
WHERE id NOT IN (SELECT id FROM gone WHERE id IS NOT NULL)"""

BY_QUERY["archive_without_deleted_tweets"] = ARCHIVE_WITHOUT_DELETED_TWEETS

_ATTENTION = ("n_tweets", "n_news", "n_press", "n_tweets_top_user")
ATTENTION_LEAD_LAG = f"""WITH {DAILY_PANEL_CTE},
d AS (SELECT day, {', '.join(f"AVG({m}) AS {m}" for m in (*_ATTENTION, 'price', 'n_transactions'))} FROM panel GROUP BY day),
p AS (SELECT a.day, {', '.join(f"a.{m} - b.{m} AS {m}" for m in _ATTENTION)},
             {', '.join(f"CASE WHEN a.{m} > 0 AND b.{m} > 0 THEN ln(a.{m} / b.{m}) END AS {m}" for m in ('price', 'n_transactions'))}
      FROM d a JOIN d b ON b.day = a.day - 1),
x AS ({' UNION ALL '.join(f"SELECT '{m}' AS attention, day, {m} AS x FROM p WHERE {m} IS NOT NULL" for m in _ATTENTION)}),
y AS ({' UNION ALL '.join(f"SELECT '{m}' AS market, day, {m} AS y FROM p WHERE {m} IS NOT NULL" for m in ('price', 'n_transactions'))}),
k AS (SELECT attention, market, CAST(lag AS INTEGER) AS lag
      FROM (VALUES {', '.join(f"('{m}')" for m in _ATTENTION)}) a(attention), (VALUES ('price'), ('n_transactions')) m(market),
           generate_series(-14, 14) g(lag))
SELECT k.attention, k.market, k.lag, COUNT(y.y) AS n,
       CASE WHEN COUNT(y.y) > 1 AND MIN(x.x) FILTER (WHERE y.y IS NOT NULL) < MAX(x.x) FILTER (WHERE y.y IS NOT NULL)
                 AND MIN(y.y) < MAX(y.y) THEN corr(x.x, y.y) END AS r
FROM k LEFT JOIN x ON x.attention = k.attention LEFT JOIN y ON y.market = k.market AND y.day = x.day + k.lag
GROUP BY ALL"""

BY_QUERY["attention_lead_lag"] = ATTENTION_LEAD_LAG

PRICE_MOVE_HEADLINES = f"""WITH d AS (SELECT day, AVG(avg_24h) AS price FROM price_daily GROUP BY day),
c AS (SELECT a.day, a.price / b.price - 1 AS change FROM d a JOIN d b ON b.day = a.day - 1
      WHERE b.price > 0 AND a.price IS NOT NULL AND a.day >= DATE '2014-02-09'),
m AS (SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, day) AS INTEGER) AS rank, * FROM c QUALIFY rank <= 10),
l AS (SELECT {_long_date('value')} AS news_day, lag(value) OVER (PARTITION BY dump ORDER BY line_no, line_id) AS headline
      FROM news_lines),
h AS (SELECT rank, news_day, headline, COUNT(*) AS n FROM m JOIN l ON news_day = day OR news_day = day - 1
      WHERE regexp_matches(headline, '\\S') GROUP BY ALL)
SELECT m.rank, m.day, m.change, h.news_day, h.headline, COALESCE(h.n, 0) AS n_articles FROM m LEFT JOIN h USING (rank)"""

BY_QUERY["price_move_headlines"] = PRICE_MOVE_HEADLINES

# All columns but the p-value, for which SQL has no distribution function.
WEEKLY_MODELS_CONTAINING_WEEK_FITS = f"""WITH {DAILY_PANEL_CTE},
w AS (SELECT line_no, week_start, value AS search_interest, CAST(trunc(AVG(price)) AS INTEGER) AS price,
             CAST(trunc(AVG(n_transactions)) AS INTEGER) AS n_transactions
      FROM weeks LEFT JOIN panel ON day BETWEEN week_start AND week_start + 6
      WHERE report_id = 1 AND week_start IS NOT NULL GROUP BY ALL),
r AS (SELECT 9 AS model, price AS x, search_interest AS y FROM w
      UNION ALL SELECT 10, search_interest, price FROM w
      UNION ALL SELECT 11, search_interest, n_transactions FROM w)
SELECT model, CAST(regr_count(y, x) AS BIGINT) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2, (SELECT regr_slope(y, x) FROM mrows WHERE mrows.model = r.model) AS slope_week_key
FROM r GROUP BY model"""
