"""Date text such as ``Fri Mar 08 22:04:09 +0000 2024``, and clock arithmetic in UTC.

Everything here works on seconds since the epoch, so no result depends on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from feedlens.functions.fields import cast_lenient

MICROS = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_DATE_PATTERN = rf"\A[A-Za-z]{{3}} {_MONTH} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}}\z"

# Weekday, month, day, hour, minute, second and a five-character time zone, matched by field width only.
_DATE_FIELDS_PATTERN = r"(\S{3}) (\S{3}) (\S{2}) (\S{2}):(\S{2}):(\S{2}) (\S{5})"


def parse_date_text(text: Column | str) -> Column:
    """Parse a date string without validating the weekday. Return null for other formats, including named zones."""
    without_weekday = F.substr(text, F.lit(5))
    parsed = F.try_to_timestamp(without_weekday, F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(F.rlike(text, F.lit(_DATE_PATTERN)), parsed)


def format_date_text(time: Column | str) -> Column:
    """Format a timestamp as a date string in UTC."""
    day = utc_day(time)
    second_of_day = F.pmod(F.unix_seconds(floor_time(time, 1)), F.lit(DAY))
    time_parts = (
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    parts = (F.dayname(day), F.monthname(day), F.day(day), *time_parts, F.year(day))
    return F.when(
        F.isnotnull(time),
        F.format_string("%s %s %02d %02d:%02d:%02d +0000 %04d", *parts),
    )


def written_hour(text: Column | str) -> Column:
    """Extract the hour from the first date-like substring without time zone conversion, or null if none matches."""
    return cast_lenient(F.regexp_extract(text, _DATE_FIELDS_PATTERN, 4), IntegerType())


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of ``seconds``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)))


def interval_index(time: Column | str, seconds: int) -> Column:
    """Return the number of whole intervals of ``seconds`` between the epoch and a timestamp."""
    return F.floor(F.unix_seconds(time) / seconds)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(interval_index(time, DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the start date (Monday) of a timestamp's week in UTC."""
    day = utc_day(time)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to whole seconds, rounding towards negative infinity."""
    return F.floor(micros / MICROS)
