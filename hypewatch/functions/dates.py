"""Date and time rules, written as built-in Spark expressions.

Each function takes and returns a ``Column``; none depends on the session
time zone, because instants are reduced to calendar days through
``unix_seconds`` rather than through ``to_date``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dated news line starts with an English month (full name or its first three
# letters, any case), spaces, a one- or two-digit day, a comma, spaces and a
# four-digit year that no further digit follows. Anything may come after it.
LONG_DATE_PATTERN = (
    r"^(?i)(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|"
    r"aug(?:ust)?|sep(?:tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?) +"
    r"([0-9]{1,2}), +([0-9]{4})(?![0-9])"
)

# The twelve month abbreviations in calendar order; a month's number is the
# position of its abbreviation in this string, divided by three.
MONTH_ABBREVIATIONS = "janfebmaraprmayjunjulaugsepoctnovdec"

# A press-release date line is exactly dd/MM/yyyy, nothing before or after.
DMY_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# Tweet creation time as the streaming service writes it, such as
# "Thu Jul 07 21:40:31 +0000 2016": weekday, month, day, time, numeric
# offset, year. The weekday is checked for form only, not against the date.
CREATED_AT_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
)

SECONDS_PER_DAY = 86400


def long_date(line: Column) -> Column:
    """Day of a line that starts like ``July 27, 2016`` (lenient calendar).

    The day is the first of the month plus (day - 1) days, so February 30
    rolls into March. Lines that do not match return NULL.
    """
    month_text = F.regexp_extract(line, LONG_DATE_PATTERN, 1)
    day_text = F.regexp_extract(line, LONG_DATE_PATTERN, 2)
    year_text = F.regexp_extract(line, LONG_DATE_PATTERN, 3)
    month = (F.instr(F.lit(MONTH_ABBREVIATIONS), F.lower(F.substring(month_text, 1, 3))) + 2) / 3
    first = F.make_date(year_text.cast("int"), month.cast("int"), F.lit(1))
    return F.when(line.rlike(LONG_DATE_PATTERN),
                  F.date_add(first, day_text.cast("int") - 1))


def dmy_date(line: Column) -> Column:
    """Day of a line whose whole text is a real ``dd/MM/yyyy`` date, else NULL."""
    return F.when(line.rlike(DMY_DATE_PATTERN) & (F.length(line) == 10),
                  F.try_to_date(line, "dd/MM/yyyy"))


def archive_day(date_text: Column) -> Column:
    """Day of an archived tweet: characters 5-10 (``MMM dd``) and 27-30 (year).

    Time and offset are ignored; text whose pieces are not a real date gives
    NULL, which includes date texts that lack the offset.
    """
    piece = F.concat_ws(" ", F.substring(date_text, 5, 6), F.substring(date_text, 27, 4))
    return F.when(F.length(date_text) >= 30, F.try_to_date(piece, "MMM dd yyyy"))


def created_instant(created_at: Column) -> Column:
    """Instant of a ``EEE MMM dd HH:mm:ss Z yyyy`` text, using its true offset."""
    return F.when(created_at.rlike(CREATED_AT_PATTERN),
                  F.try_to_timestamp(F.substring(created_at, 5, 100),
                                     F.lit("MMM dd HH:mm:ss Z yyyy")))


def utc_day(instant: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int"))


def zone_day(instant: Column, tz: str) -> Column:
    """Calendar date of an instant in time zone ``tz`` (daylight saving applied)."""
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return utc_day(instant)
    return utc_day(F.from_utc_timestamp(instant, tz))


def shifted_utc_day(instant: Column, hours: int) -> Column:
    """UTC date of the instant moved ``hours`` later."""
    seconds = F.unix_seconds(instant) + F.lit(hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def study_week(day: Column, rule: str = "yday") -> Column:
    """Week number of the study.

    ``rule='yday'`` (default): ``floor(day of year / 7) + 1``, so January
    1-6 are week 1 and December 31 is week 53. ``rule='sequential'``:
    ``floor((day of year - 1) / 7) + 1``, seven-day blocks from January 1.
    Neither is the ISO week; weekly search rows are matched to days by
    ``(year, study_week)``.
    """
    if rule == "yday":
        return (F.floor(F.dayofyear(day) / 7) + 1).cast("int")
    if rule == "sequential":
        return (F.floor((F.dayofyear(day) - 1) / 7) + 1).cast("int")
    raise ValueError(f"unknown week rule {rule!r}")


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
