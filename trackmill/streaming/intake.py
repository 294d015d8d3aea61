"""Parse and validate the JSON messages that submit external requests to the tracker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from trackmill.functions.strict_json import with_json_fields
from trackmill.operators.skew import lookup_join
from trackmill.plans.tracker import ids_by_name

ACCEPTED = "accepted"
UPSERT = "upsert"
DELETE = "delete"
MESSAGE_FIELDS = {
    "request_ref": ("ref", str),
    "request_version": ("version", int),
    "request_action": ("action", str),
    "board_code": ("board", str),
    "title": ("title", str),
    "requester_email": ("requester.email", str),
}


def validate_messages(messages: DataFrame, boards: DataFrame) -> DataFrame:
    """Add each message's typed fields and a `verdict` column holding the first failed check or 'accepted'.

    Fields with the wrong JSON type are null. Supports batch and streaming DataFrames, and expects
    `ALLOW_DUPLICATE_KEYS_SETTINGS` to be applied.
    """
    action = col("request_action")
    parsed_df = with_json_fields(messages, "payload", "is_object", MESSAGE_FIELDS)
    validation_status = (
        when(~col("is_object"), "malformed")
        .when(isnull("request_ref") | (col("request_ref") == ""), "bad_ref")
        .when(isnull("request_version") | (col("request_version") < 1), "bad_version")
        .when(action.isNull() | ~action.isin(UPSERT, DELETE), "bad_action")
        .when((action == UPSERT) & isnull("board_id"), "unknown_board")
        .otherwise(ACCEPTED)
    )
    return (
        lookup_join(
            parsed_df,
            ids_by_name(boards, "board_code", "board_id"),
            ["board_code"],
            "left",
        )
        .withColumns(
            {
                "verdict": validation_status,
                "board_id": when(action == UPSERT, col("board_id")),
            }
        )
        .drop("is_object", "board_code")
    )
