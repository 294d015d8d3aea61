import random
from datetime import date, datetime, time, timedelta

from pyspark.sql.functions import col

from tests.support import evaluate_column_function
from trackmill.functions.timestamps import (
    hours_between,
    ntz_literal,
    time_bucket_index,
    time_bucket_start,
)
from trackmill.functions.working_time import to_local_micros, working_minutes

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def test_durations_ignore_daylight_saving(spark):
    midnight = ntz_literal(datetime(2024, 3, 10))
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(2024, 3, 11),
        datetime(2024, 3, 9, 23, 59, 59, 100_000),
    ]
    assert evaluate_column_function(
        spark, lambda end: hours_between(midnight, end), timestamps, "TIMESTAMP_NTZ"
    ) == [2.5, 24, -0.00025]


def test_time_buckets_align_to_hours_and_mondays(spark):
    def get_bucket_starts(width):
        timestamps = [DST_GAP_TIMESTAMP, datetime(1969, 12, 28, 23, 59, 59, 999_999)]
        return evaluate_column_function(
            spark,
            lambda ts: time_bucket_start(time_bucket_index(ts, width), width),
            timestamps,
            "TIMESTAMP_NTZ",
        )

    assert get_bucket_starts(timedelta(hours=1)) == [
        datetime(2024, 3, 10, 2),
        datetime(1969, 12, 28, 23),
    ]
    assert get_bucket_starts(timedelta(weeks=1)) == [
        datetime(2024, 3, 4),
        datetime(1969, 12, 22),
    ]


def reference_working_minutes(start, end, offset_minutes, holidays):
    start, end = (ts + timedelta(minutes=offset_minutes or 0) for ts in (start, end))
    working_time = timedelta()
    for ordinal in range(start.toordinal(), end.toordinal() + 1):
        day = date.fromordinal(ordinal)
        if day.weekday() < 5 and day not in (holidays or []):
            workday_start = datetime.combine(day, time(9))
            workday_end = datetime.combine(day, time(17))
            working_time += max(
                min(end, workday_end) - max(start, workday_start), timedelta()
            )
    return working_time // timedelta(minutes=1)


def test_working_minutes_matches_day_by_day_reference(spark):
    rng = random.Random(0)

    def random_timestamp():
        return datetime(2024, 3, 1) + timedelta(
            minutes=30 * rng.randrange(1000), microseconds=rng.choice([0, 1, -1])
        )

    def random_holidays():
        days = [random_timestamp().date() for _ in range(4)]
        return rng.choice([None, [], [*days, None, *days]])

    cases = [
        (
            random_timestamp(),
            random_timestamp(),
            rng.choice([None, -480, 345]),
            random_holidays(),
        )
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        cases,
        "start TIMESTAMP_NTZ, end TIMESTAMP_NTZ, offset INT, holidays ARRAY<DATE>",
    )
    start, end = (
        to_local_micros(col(name), col("offset")) for name in ("start", "end")
    )
    minutes = df.select(working_minutes(start, end, col("holidays"))).collect()
    assert [value for (value,) in minutes] == [
        reference_working_minutes(*case) for case in cases
    ]
