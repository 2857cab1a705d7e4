"""Column functions for recording offsets and timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callveil.functions.arrays import closed_range

_SECONDS = r"\A[0-9]{1,9}(?:\.[0-9]+)?\z"
_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC = r"(?:Z|\+00:00)\z"
_ANY_OFFSET = r"(?:Z|[+-]\d\d:\d\d)\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_millis(seconds: Column) -> Column:
    """Convert a seconds string to milliseconds, rounding half up; null unless it is a plain unsigned decimal.

    The conversion goes through a decimal, since a double would turn 1.001 s into 1000 ms.
    """
    return F.when(
        seconds.rlike(_SECONDS),
        (seconds.try_cast("decimal(13,3)") * 1000).cast("bigint"),
    )


def to_seconds_text(millis: Column) -> Column:
    """Format milliseconds as the decimal seconds string used in transcripts."""
    return (millis.cast("decimal(19,0)") * F.expr("0.001BD")).cast("string")


def build_mute_time_stamps(starts_ms: Column, ends_ms: Column) -> Column:
    """Build a request's `mute_time_stamps` from arrays of start and end offsets in milliseconds."""
    return F.zip_with(
        starts_ms,
        ends_ms,
        lambda start, end: F.struct(
            to_seconds_text(start).alias("start_time"),
            to_seconds_text(end).alias("end_time"),
        ),
    )


def interval_duration_ms(start_ms: Column, end_ms: Column) -> Column:
    """Return the interval's duration; null if either bound is null or the end precedes the start."""
    return F.when(start_ms <= end_ms, end_ms - start_ms)


def valid_intervals(entries: Column) -> Column:
    """Return the entries with a valid `start_time` and `end_time` as millisecond ranges."""
    ranges = F.transform(
        entries,
        lambda entry: closed_range(
            to_millis(entry["start_time"]), to_millis(entry["end_time"])
        ),
    )
    return F.filter(ranges, lambda interval: interval["first"] <= interval["last"])


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to the UTC `TIMESTAMP_NTZ` used by all tables."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def parse_instant(text: Column, any_offset: bool = False) -> Column:
    """Parse an ISO-8601 UTC timestamp, or return null. With `any_offset`, also convert other offsets to UTC."""
    return F.when(
        text.rlike(_INSTANT + (_ANY_OFFSET if any_offset else _UTC)),
        to_utc_ntz(text.try_cast("timestamp_ltz")),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two `TIMESTAMP_NTZ` values as a decimal."""
    return (end - start).cast("decimal(18,6)")


def time_slot(timestamp: Column, seconds: int) -> Column:
    """Return the index of the time bucket, `seconds` wide, that contains a `TIMESTAMP_NTZ`."""
    return F.floor(seconds_between(F.expr(_EPOCH), timestamp) / seconds).cast("bigint")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a `TIMESTAMP_NTZ` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
