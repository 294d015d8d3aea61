"""Closed-form working time between two timestamps. The cost is independent of the interval length."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    datediff,
    greatest,
    least,
    lit,
    pmod,
    transform,
    when,
)

from trackmill.functions.numbers import floor_div
from trackmill.functions.timestamps import ORIGIN, micros_since_origin, ntz_literal

# Durations in microseconds. Working hours are 09:00 to 17:00 local time, Monday to Friday.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
WORKDAY_START_MICROS = 9 * MICROS_PER_HOUR
WORKDAY_DURATION_MICROS = 8 * MICROS_PER_HOUR
WORKDAYS_PER_WEEK = 5


def to_local_micros(timestamp: Column, utc_offset_minutes: Column) -> Column:
    """Convert a UTC timestamp to local microseconds since the origin. A null offset is treated as zero."""
    return (
        micros_since_origin(timestamp)
        + coalesce(utc_offset_minutes, lit(0)).cast("long") * MICROS_PER_MINUTE
    )


def working_minutes(local_start: Column, local_end: Column, holidays: Column) -> Column:
    """Return the whole working minutes between two `to_local_micros` values, clamped at zero.

    `holidays` is a nullable array of local dates that may contain duplicates and nulls. The start and end
    expressions are evaluated once per holiday, so pass them as named columns.
    """
    holiday_days = transform(
        array_distinct(holidays),
        lambda day: datediff(day, ntz_literal(ORIGIN).cast("date")),
    )

    def add_holiday(acc: Column, day: Column) -> Column:
        return (
            acc
            + _working_micros_on_day(day, local_end)
            - _working_micros_on_day(day, local_start)
        )

    holiday_micros = coalesce(
        aggregate(holiday_days, lit(0).cast("long"), add_holiday), lit(0)
    )
    working_micros = (
        _working_micros_until(local_end)
        - _working_micros_until(local_start)
        - holiday_micros
    )
    return floor_div(greatest(working_micros, lit(0)), MICROS_PER_MINUTE)


def _working_micros_until(local_micros: Column) -> Column:
    """Return the working microseconds from the origin to `local_micros`, ignoring holidays."""
    day = floor_div(local_micros, MICROS_PER_DAY)
    earlier_workdays = floor_div(day, 7) * WORKDAYS_PER_WEEK + least(
        pmod(day, lit(7)), lit(WORKDAYS_PER_WEEK)
    )
    return earlier_workdays * WORKDAY_DURATION_MICROS + _working_micros_on_day(
        day, local_micros
    )


def _working_micros_on_day(day: Column, until: Column) -> Column:
    """Return the working microseconds on `day` before the local time `until`, or zero if `day` is null."""
    elapsed = least(
        greatest(until - day * MICROS_PER_DAY - WORKDAY_START_MICROS, lit(0)),
        lit(WORKDAY_DURATION_MICROS),
    )
    return when(pmod(day, lit(7)) < WORKDAYS_PER_WEEK, elapsed).otherwise(0)
