"""Load changes, comments and logged time into a star schema for reporting tools.

Reporting tools use inner joins, which silently drop facts with an unmatched or null foreign key. Every foreign key
therefore gets a dimension row, and nothing is published until the fact totals reconcile with their sources.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from trackmill.operators.skew import lookup_join
from trackmill.plans.tracker import valid_time_entries
from trackmill.runtime.scratch import materialize_for_reuse, scratch_path
from trackmill.runtime.threads import run_concurrently
from trackmill.sources.store import Store, Table
from trackmill.sources.tables import read_table

SOURCES = (
    "ticket_changes",
    "ticket_comments",
    "worklogs",
    "tickets",
    "boards",
    "members",
)
MEASURES = ("n_changes", "n_comments", "logged_minutes")
FACT_KEY = ["activity_date", "ticket_ref", "member_ref"]
FACT_SCHEMA = """activity_date DATE, ticket_ref STRING, member_ref STRING, n_changes BIGINT, n_comments BIGINT,
    logged_minutes BIGINT"""
TICKET_SCHEMA = (
    "ticket_ref STRING, ticket_id BIGINT, ticket_key STRING, department STRING"
)
MEMBER_SCHEMA = "member_ref STRING, member_id BIGINT, login STRING"
# Facts join to dimensions on a `_ref` key: the id cast to a string, or this placeholder if the id is null.
NULL_ID_PLACEHOLDER = "none"


class ReconciliationError(RuntimeError):
    """The staged tables are inconsistent with their sources or with each other, and were not published."""


def activity_facts(
    changes: DataFrame, comments: DataFrame, time_entries: DataFrame
) -> DataFrame:
    """Build `FACT_SCHEMA` rows, deduplicating changes and comments. `time_entries` must hold only valid entries."""
    group_columns = ["activity_date", "ticket_id", "member_id"]

    def select_activity(
        df: DataFrame, timestamp_column: str, member_column: str, value: Column | str
    ) -> DataFrame:
        activity_date = col(timestamp_column).cast("date").alias("activity_date")
        return df.select(
            activity_date, "ticket_id", col(member_column).alias("member_id"), value
        )

    change_activity = (
        select_activity(changes, "changed_at", "actor_id", "change_id")
        .distinct()
        .select(*group_columns, *_measure_columns(1, 0, 0))
    )
    comment_activity = (
        select_activity(comments, "posted_at", "author_id", "comment_id")
        .distinct()
        .select(*group_columns, *_measure_columns(0, 1, 0))
    )
    logged_time = select_activity(
        time_entries, "started_at", "member_id", "spent_minutes"
    )
    activities = change_activity.union(comment_activity).union(
        logged_time.select(
            *group_columns, *_measure_columns(0, 0, col("spent_minutes"))
        )
    )
    facts = activities.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    ref_columns = _ref("ticket_id").alias("ticket_ref"), _ref("member_id").alias(
        "member_ref"
    )
    return facts.select("activity_date", *ref_columns, *MEASURES)


def with_placeholder_rows(
    dimension: DataFrame, facts: DataFrame, entity: str
) -> DataFrame:
    """Add a placeholder row to `dimension` for each unmatched key in `facts`. `entity` is 'ticket' or 'member'."""
    ref_column = f"{entity}_ref"
    id_column = f"{entity}_id"
    dimension = dimension.withColumn(ref_column, _ref(id_column))
    missing_keys = (
        facts.select(ref_column).distinct().join(dimension, ref_column, "left_anti")
    )
    return dimension.unionByName(
        missing_keys.withColumn(id_column, col(ref_column).try_cast("long")),
        allowMissingColumns=True,
    )


class ActivityWarehouse:
    """The published star schema. Each load overwrites all three tables atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        self.facts = Table(
            self.store,
            "facts",
            FACT_SCHEMA,
            FACT_KEY,
            self.store.period(col("activity_date")),
        )
        self.tickets = Table(self.store, "tickets", TICKET_SCHEMA, ["ticket_ref"])
        self.members = Table(self.store, "members", MEMBER_SCHEMA, ["member_ref"])

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Build the star schema from the raw `SOURCES` and publish it, or raise `ReconciliationError` on a mismatch."""
        changes, comments, worklogs, tickets, boards, members = (
            tables[name] for name in SOURCES
        )
        with self.store.commit():
            time_entries = materialize_for_reuse(
                valid_time_entries(worklogs), "entries"
            )
            facts = self.facts.overwrite(
                activity_facts(changes, comments, time_entries)
            ).rows
            ticket_dim = tickets.select("ticket_id", "ticket_key", "board_id")
            ticket_dim = lookup_join(
                ticket_dim,
                boards.select("board_id", "department"),
                ["board_id"],
                "left",
            )
            member_dim = members.select("member_id", "login")
            run_concurrently(
                self.store.spark,
                lambda: self.tickets.overwrite(
                    with_placeholder_rows(ticket_dim, facts, "ticket")
                ),
                lambda: self.members.overwrite(
                    with_placeholder_rows(member_dim, facts, "member")
                ),
            )
            if discrepancies := self._differences(changes, comments, time_entries):
                raise ReconciliationError(
                    f"the load into {self.store.path} is off by {discrepancies}"
                )

    def report(self) -> DataFrame:
        """Return the published facts joined to their dimensions."""
        facts = joined = self.facts.read()
        for dimension in (self.tickets, self.members):
            joined = lookup_join(
                joined, dimension.read(), dimension.key, keys_from=facts
            )
        return joined.select(
            "activity_date",
            "ticket_id",
            "member_id",
            "ticket_key",
            "department",
            "login",
            *MEASURES,
        )

    def _differences(
        self, changes: DataFrame, comments: DataFrame, time_entries: DataFrame
    ) -> dict[str, int]:
        """Return the nonzero reconciliation differences, keyed by column name.

        For a measure, this is the fact total minus the source total. For a `_ref` column, it is the number of keys
        that do not have exactly one dimension row.
        """
        facts = self.facts.read()
        checks = [
            changes.agg(lit("n_changes"), -count_distinct("change_id")),
            comments.agg(lit("n_comments"), -count_distinct("comment_id")),
            time_entries.agg(lit("logged_minutes"), -F.sum("spent_minutes")),
        ]
        for dimension in (self.tickets, self.members):
            (ref_column,) = dimension.key
            key_occurrences = facts.select(ref_column, lit(0).alias("n_rows")).union(
                dimension.read().select(ref_column, lit(1))
            )
            rows_per_key = key_occurrences.groupBy(ref_column).agg(
                F.sum("n_rows").alias("n_rows")
            )
            checks.append(
                rows_per_key.agg(lit(ref_column), count_if(col("n_rows") != 1))
            )
        fact_totals = facts.agg(*(F.sum(name).alias(name) for name in MEASURES))
        totals = reduce(
            DataFrame.union,
            checks,
            fact_totals.unpivot([], list(MEASURES), "name", "amount"),
        )
        return dict(
            totals.groupBy("name")
            .agg(F.sum("amount").alias("off"))
            .filter("off != 0")
            .collect()
        )


def _ref(id_column: str) -> Column:
    return coalesce(col(id_column).cast("string"), lit(NULL_ID_PLACEHOLDER))


def _measure_columns(*values: Column | int) -> list[Column]:
    return [
        lit(value).alias(name) for name, value in zip(MEASURES, values, strict=True)
    ]


def activity_warehouse_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish daily activity per ticket and member as a reconciled star schema, and read it back."""
    warehouse = ActivityWarehouse(spark, work_dir or scratch_path(spark, "warehouse"))
    warehouse.load({name: read_table(spark, data_dir, name) for name in SOURCES})
    return warehouse.report()
