"""Time-zone-independent arithmetic on TIMESTAMP_NTZ columns.

`date_trunc`, `timestamp_diff`, `unix_micros` and `lit(datetime)` all convert through a local time zone and are off
by an hour near DST transitions. Timestamp subtraction is unaffected, so this module builds on it.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

from trackmill.functions.numbers import floor_div

# Midnight on a Monday before all data, so that daily and weekly buckets align with the calendar.
ORIGIN = datetime(1, 1, 1)


def ntz_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return _seconds_between(start, end).cast("double") / 3600


def micros_since_origin(timestamp: Column) -> Column:
    """Return the number of microseconds from `ORIGIN` to `timestamp`."""
    return (_seconds_between(ntz_literal(ORIGIN), timestamp) * 1_000_000).cast("long")


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing `timestamp`. `width` must be a whole number of seconds."""
    return floor_div(
        (timestamp - ntz_literal(ORIGIN)).cast("long"), width // timedelta(seconds=1)
    )


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket, given its index from `time_bucket_index`."""
    return ntz_literal(ORIGIN) + lit(width) * bucket_index


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")
