"""Import uploaded CSV timesheets as typed rows, applying later corrections and quarantining invalid lines.

The files are edited by hand. An invalid line must neither fail the upload nor be dropped silently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, lower, trim, upper, when

from trackmill.functions.strict_csv import parse_csv_fields
from trackmill.functions.text import strict_date
from trackmill.operators.skew import (
    lookup_join,
    prefilter_by_keys,
    with_group_aggregates,
)
from trackmill.plans.tracker import ids_by_name
from trackmill.runtime.scratch import materialize, materialize_for_reuse, scratch_path
from trackmill.sources.store import Store, Table
from trackmill.sources.tables import SCHEMAS, read_tables

HOURS_PATTERN = r"\A[0-9]+(\.[0-9]{1,2})?\z"
MAX_HOURS = 24

# CSV fields in file order, each mapped to a parser that returns the typed value, or null if invalid.
FIELD_PARSERS = {
    "login": lower,
    "ticket_key": upper,
    "work_date": strict_date,
    "hours": lambda text: when(
        text.rlike(HOURS_PATTERN), text.try_cast("decimal(4,2)")
    ),
    "note": lambda text: text,
}
HEADER = ",".join(FIELD_PARSERS)

ACCEPTED = "accepted"
# These verdicts apply only until the missing member or ticket arrives.
RETRYABLE_VERDICTS = ["unknown_member", "unknown_ticket"]
BOOKING_KEY = ["work_date", "member_id", "ticket_id"]
BOOKING_SCHEMA = """line_id BIGINT, member_id BIGINT, ticket_id BIGINT, work_date DATE, spent_minutes INT,
    note STRING, file_name STRING, raw_line STRING"""
QUARANTINE_SCHEMA = "line_id BIGINT, file_name STRING, raw_line STRING, verdict STRING"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `well_formed` and a typed column per field in `FIELD_PARSERS`, skipping blank lines and headers."""
    raw_line = col("raw_line")
    fields = col("fields")
    return (
        lines.filter((trim(raw_line) != "") & (raw_line != HEADER))
        .withColumn("fields", parse_csv_fields(raw_line, list(FIELD_PARSERS)))
        .withColumns(
            {name: parser(trim(fields[name])) for name, parser in FIELD_PARSERS.items()}
        )
        .withColumn("well_formed", fields.isNotNull())
        .drop("fields")
    )


def validate_lines(
    lines: DataFrame, members: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Validate each line independently and return the `BOOKING_SCHEMA` columns plus a `verdict`."""
    parsed = materialize_for_reuse(parse_lines(lines), "timesheet-records")
    with_member = lookup_join(
        parsed, ids_by_name(members, "login", "member_id"), ["login"], "left"
    )
    referenced_tickets = prefilter_by_keys(
        tickets.select("ticket_key", "ticket_id"), parsed, ["ticket_key"]
    )
    ticket_ids = ids_by_name(referenced_tickets, "ticket_key", "ticket_id")
    hours = col("hours")
    verdict = (
        when(~col("well_formed"), "malformed")
        .when(isnull("work_date"), "bad_date")
        .when(hours.isNull() | (hours == 0) | (hours > MAX_HOURS), "bad_hours")
        .when(isnull("member_id"), "unknown_member")
        .when(isnull("ticket_id"), "unknown_ticket")
        .otherwise(ACCEPTED)
    )
    return (
        lookup_join(with_member, ticket_ids, ["ticket_key"], "left", keys_from=parsed)
        .withColumns(
            {"verdict": verdict, "spent_minutes": F.round(hours * 60).cast("int")}
        )
        .drop("login", "ticket_key", "hours", "well_formed")
    )


class Timesheets:
    """Persisted bookings, deduplicated by member, ticket and day to the valid line with the highest `line_id`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        id_partition = self.store.id_block("line_id")
        time_partition = self.store.period(col("work_date"))
        self.lines = Table(
            self.store, "lines", SCHEMAS["timesheet_lines"], ["line_id"], id_partition
        )
        self.bookings = Table(
            self.store, "bookings", BOOKING_SCHEMA, BOOKING_KEY, time_partition
        )
        self.quarantine = Table(
            self.store, "quarantine", QUARANTINE_SCHEMA, ["line_id"], id_partition
        )

    def load(self, lines: DataFrame, members: DataFrame, tickets: DataFrame) -> None:
        """Import lines idempotently, in any order, and retry those quarantined for an unknown member or ticket."""
        with self.store.commit():
            retryable = self.quarantine.read().filter(
                col("verdict").isin(RETRYABLE_VERDICTS)
            )
            candidates = self.lines.append_unseen(lines).rows.unionByName(
                retryable.withColumnRenamed("verdict", "old_verdict"),
                allowMissingColumns=True,
            )
            validated = validate_lines(candidates, members, tickets).filter(
                "verdict IS DISTINCT FROM old_verdict"
            )
            validated = materialize(validated, "timesheet-lines")
            reclassified, validated = validated.filter(
                col("old_verdict").isNotNull()
            ), validated.drop("old_verdict")
            is_accepted = col("verdict") == ACCEPTED
            accepted = validated.filter(is_accepted).drop("verdict")
            versions = with_group_aggregates(
                accepted.unionByName(self.bookings.matching(accepted, BOOKING_KEY)),
                BOOKING_KEY,
                last_line_id=F.max("line_id"),
            )
            is_latest = col("line_id") == col("last_line_id")
            superseded = (
                versions.filter(~is_latest)
                .drop("last_line_id")
                .withColumn("verdict", lit("superseded"))
            )
            self.quarantine.replace(
                reclassified, validated.filter(~is_accepted).unionByName(superseded)
            )
            self.bookings.upsert(versions.filter(is_latest))

    def outcomes(self) -> DataFrame:
        """Return `(line_id, verdict, member_id, ticket_id, work_date, spent_minutes)` for each line.

        The booking columns are null unless the line was accepted.
        """
        accepted = self.bookings.read().select(
            "line_id",
            lit(ACCEPTED).alias("verdict"),
            "member_id",
            "ticket_id",
            "work_date",
            "spent_minutes",
        )
        return accepted.unionByName(
            self.quarantine.read().select("line_id", "verdict"),
            allowMissingColumns=True,
        )


def timesheet_import(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the uploaded timesheets into a typed table and return the outcome of each line."""
    timesheets = Timesheets(spark, work_dir or scratch_path(spark, "timesheets"))
    timesheets.load(
        *read_tables(spark, data_dir, "timesheet_lines", "members", "tickets")
    )
    return timesheets.outcomes()
