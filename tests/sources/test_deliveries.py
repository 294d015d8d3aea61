import pytest

from tests.support import timestamp_at, change, make_df, sorted_rows
from trackmill.sources.deliveries import split_by_arrival


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ([0, 2, 3, 5, 6, 9], [[0, 2], [3, 5], [6, 9]]),
        ([4, 4], [[], [], [4, 4]]),
        ([], [[], [], []]),
    ],
)
def test_assigns_each_row_to_exactly_one_batch(spark, days, expected):
    changes_df = make_df(
        spark,
        "ticket_changes",
        [change(day, 1, timestamp_at(day), "open") for day in days],
    )
    batches = split_by_arrival(changes_df, "received_at")
    assert [
        [day for (day,) in sorted_rows(batch_df, "change_id")] for batch_df in batches
    ] == expected


@pytest.mark.parametrize(("since_day", "expected"), [(3, [[3], [9]]), (10, [[], []])])
def test_excludes_rows_received_before_since_timestamp(spark, since_day, expected):
    changes_df = make_df(
        spark,
        "ticket_changes",
        [change(day, 1, timestamp_at(day), "open") for day in (0, 3, 9)],
    )
    batches = split_by_arrival(
        changes_df, "received_at", 2, since=timestamp_at(since_day)
    )
    assert [
        [day for (day,) in sorted_rows(batch_df, "change_id")] for batch_df in batches
    ] == expected
