"""UTC date and timestamp expressions, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROSECONDS_PER_SECOND = 1_000_000

# Extract start date for a batch that has never run.
MIN_DATE = "1900-01-01"

# Extract schedules store their last run as a 12-hour string, often unpadded and with 00 for 12.
RUN_TIME_FORMAT = "MM/dd/yy hh:mm:ss a"
RUN_TIME_PATTERN = (
    r"\A(\d\d?)/(\d\d?)/(\d\d) (0?\d|1[0-2]):([0-5]?\d):([0-5]?\d) [AP]M\z"
)

ISO_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\d)(?:([T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a timestamp literal. ``lit`` would shift values that predate the Gregorian calendar."""
    if timestamp is None:
        return F.lit(None).cast("timestamp")
    return F.expr(f"TIMESTAMP_LTZ '{timestamp.astimezone(timezone.utc).isoformat()}'")


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to a timestamp's UTC date."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(utc_epoch_day(timestamp))


def utc_midnight(date: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    wall_clock = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    fraction = F.pmod(F.unix_micros(timestamp), MICROSECONDS_PER_SECOND).cast("string")
    return F.concat(wall_clock.cast("string"), F.lit("."), F.lpad(fraction, 6, "0"))


def subtract_minutes(moment: Column | str, minutes: Column) -> Column:
    """Subtract minutes from a timestamp, treating null minutes as zero."""
    return F.timestamp_add(
        "SECOND", F.coalesce(minutes.cast("long"), F.lit(0)) * -60, moment
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down, so -0.5 s becomes -1."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    floored = micros - F.pmod(micros, MICROSECONDS_PER_SECOND)
    return F.call_function("div", floored, F.lit(MICROSECONDS_PER_SECOND))


def lookback_date(last_update: Column | str) -> Column:
    """Return the day before a batch's last update as a string, so extracts overlap by a day."""
    return F.coalesce(
        F.date_sub(utc_date(last_update), 1).cast("string"), F.lit(MIN_DATE)
    )


def run_time_text(moment: Column) -> Column:
    """Write a timestamp the way extract schedules keep it, such as ``04/12/23 01:00:00 AM``."""
    text = F.to_csv(
        F.struct(moment), {"timestampFormat": RUN_TIME_FORMAT, "timeZone": "UTC"}
    )
    return F.when(moment.isNotNull(), text)


def parse_run_time(text: Column) -> Column:
    """Parse a schedule's 12-hour run time, returning null if it is invalid."""
    month, day, year, hour, minute, second = (
        F.regexp_extract(text, RUN_TIME_PATTERN, group).try_cast("int")
        for group in range(1, 7)
    )
    hour_of_day = hour % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    return F.try_make_timestamp(
        year + 2000, month, day, hour_of_day, minute, second, F.lit("UTC")
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC; return null if it is invalid."""
    day, hour_minute, seconds, zone = (
        F.nullif(F.regexp_extract(text, ISO_TIME_PATTERN, group), F.lit(""))
        for group in range(1, 5)
    )
    return F.concat(
        day,
        F.coalesce(hour_minute, F.lit("T00:00")),
        F.coalesce(seconds, F.lit(":00")),
        F.coalesce(zone, F.lit("Z")),
    ).try_cast("timestamp")
