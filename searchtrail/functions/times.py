"""Log timestamp parsing and wall-clock arithmetic, independent of the session time zone.

Spark's built-in datetime patterns do not fit the logs. They cannot parse a weekday, they apply
a UTC offset that must be ignored, and they reject 31 April and 24:00:00, which the logs use for
the last day of the month and for the next midnight. Instead, a regex validates the format and
value ranges, and the fields are then extracted by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    find_in_set,
    lit,
    make_date,
    make_dt_interval,
    split_part,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    when,
)

SECONDS_PER_DAY = 86_400

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?!0000)\d{4}"
_CLOCK = r"(?:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00)"
_OFFSET = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"

# The two log timestamp formats: 05.03.2024_09:30:00 and Tue,_5_Mar_2024_09:30:00_+0300.
_DOTTED = rf"\A{_DAY}\.{_MONTH}\.{_YEAR}_{_CLOCK}\z"
_ENGLISH = rf"\A\w{{3}},_{_DAY}_(?:{'|'.join(MONTHS)})_{_YEAR}_{_CLOCK}_{_OFFSET}\z"
_STRICT = r"\A(?=\d\d)" + _DOTTED


def is_strict_time(text: Column) -> Column:
    """Check whether the text matches the strict format, `dd.MM.yyyy_HH:mm:ss`."""
    return text.rlike(_STRICT)


def parse_strict_time(text: Column) -> Column:
    """Parse a session start, session end or open timestamp; null unless in the strict format."""
    return when(is_strict_time(text), _parse_dotted_time(text))


def parse_log_time(text: Column, lenient: Column) -> Column:
    """Parse a strict timestamp; `lenient` also allows single-digit days and the English format."""
    is_dotted = is_strict_time(text) | (lenient & text.rlike(_DOTTED))
    is_english = lenient & text.rlike(_ENGLISH)
    return when(is_dotted, _parse_dotted_time(text)).when(
        is_english, _parse_english_time(text)
    )


def time_status(text: Column, parsed: Column) -> Column:
    """Return a timestamp's parse status: `ok`, `missing` or `invalid`."""
    return (
        when(parsed.isNotNull(), "ok").when(text == "", "missing").otherwise("invalid")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from `start` to `end`."""
    return (end - start).cast("long")


def to_epoch_seconds(ts: Column) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), ts)


def truncate_to_month(ts: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(ts.cast("date"), "month")


def is_late_arrival(ts: Column, loaded_at: Column, hours: int) -> Column:
    """Check whether a row was loaded more than `hours` after its event time; null if undated."""
    return loaded_at - ts > make_dt_interval(hours=lit(hours))


def _parse_dotted_time(text: Column) -> Column:
    day = substring_index(text, ".", 1).cast("int")
    date = _make_clamped_date(
        _extract_int(text, -13, 4), _extract_int(text, -16, 2), day
    )
    return _add_time_of_day(date, text, -8)


def _parse_english_time(text: Column) -> Column:
    day = split_part(text, lit("_"), lit(2)).cast("int")
    month = find_in_set(substring(text, -23, 3), lit(",".join(MONTHS)))
    weekday = find_in_set(substring(text, 1, 3), lit(",".join(WEEKDAYS)))
    date = _make_clamped_date(_extract_int(text, -19, 4), month, day)
    return when(F.weekday(date) + 1 == weekday, _add_time_of_day(date, text, -14))


def _make_clamped_date(year: Column, month: Column, day: Column) -> Column:
    # Days 1-31 are all valid in January, and add_months clamps to the end of a shorter month.
    return add_months(make_date(year, lit(1), day), month - 1)


def _add_time_of_day(date: Column, text: Column, start: int) -> Column:
    hour, minute, second = (
        _extract_int(text, start + offset, 2) for offset in (0, 3, 6)
    )
    seconds = (hour * 60 + minute) * 60 + second
    return timestamp_add("SECOND", seconds, date.cast("timestamp_ntz"))


def _extract_int(text: Column, start: int, width: int) -> Column:
    return substring(text, start, width).cast("int")
