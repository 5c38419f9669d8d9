"""Time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PACIFIC = "America/Los_Angeles"


def iso_to_timestamp(text: Column) -> Column:
    """ISO-8601 text with a zone ('Z' or an offset) as an instant; null if bad."""
    return F.try_to_timestamp(text)


def iso_to_epoch_seconds(text: Column) -> Column:
    """ISO-8601 text as whole epoch seconds (fraction dropped)."""
    return F.unix_seconds(iso_to_timestamp(text))


def seconds_between(start: Column, finish: Column) -> Column:
    """Fractional seconds from `start` to `finish`; 0 when either is missing.
    Negative differences are kept."""
    diff = (F.unix_micros(finish) - F.unix_micros(start)).cast("double") / F.lit(1e6)
    return F.coalesce(diff, F.lit(0.0))


def wall_clock_as_utc(text: Column) -> Column:
    """Read ISO text as its written wall-clock time, discarding any offset,
    and take that wall-clock time as UTC."""
    stripped = F.regexp_replace(text, r"(Z|z|[+-]\d{2}(:?\d{2})?)$", "")
    return F.try_to_timestamp(F.concat(stripped, F.lit("Z")))


def local_wall_clock(ts: Column, zone: str) -> Column:
    """Wall-clock time of instant `ts` in `zone`, as timestamp_ntz."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))


def utc_date_text(ts: Column) -> Column:
    """The UTC calendar date of instant `ts` as 'YYYY-MM-DD'."""
    return F.date_format(local_wall_clock(ts, "UTC"), "yyyy-MM-dd")


def in_working_hours(ts: Column, zone: str = PACIFIC, start_hour: int = 9,
                     end_hour: int = 17) -> Column:
    """Monday to Friday, from start_hour:00 up to (not including) end_hour:00,
    in local time of `zone` with daylight saving applied."""
    local = local_wall_clock(ts, zone)
    weekday = F.weekday(local)  # 0 = Monday
    hour = F.hour(local)
    return (weekday <= 4) & (hour >= start_hour) & (hour < end_hour)
