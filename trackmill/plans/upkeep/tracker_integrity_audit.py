"""Audit the raw tables for orphaned foreign keys, duplicates and implausible values.

Other jobs tolerate such rows silently. This job counts and stores them so they can be fixed upstream.
"""

import operator
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from trackmill.functions.strict_json import LOSSLESS_JSON_OPTIONS
from trackmill.operators.skew import lookup_join
from trackmill.runtime.scratch import materialize, materialize_for_reuse, scratch_path
from trackmill.sources.store import Store, Table
from trackmill.sources.tables import check_schemas, read_table

AUDITED_TABLES = (
    "tickets",
    "boards",
    "ticket_changes",
    "ticket_comments",
    "ticket_links",
    "worklogs",
)
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
DUPLICATE_CHANGE_RULE = "change_repeated"
FINDING_SCHEMA = "rule_name STRING, table_name STRING, record STRING, n_rows BIGINT"

# The (table, column) pairs that reference a ticket.
TICKET_FOREIGN_KEYS = (
    ("tickets", "parent_id"),
    ("ticket_changes", "ticket_id"),
    ("ticket_comments", "ticket_id"),
    ("ticket_links", "from_ticket_id"),
    ("ticket_links", "to_ticket_id"),
    ("worklogs", "ticket_id"),
)


def _row_rules() -> dict[str, dict[str, Column]]:
    """Return the failure conditions for `_with_context` rows, by table and rule name. A null result is a pass."""
    return {
        "tickets": {
            "ticket_unknown_board": isnull("board_known"),
            "ticket_unknown_parent": col("parent_id_dangles"),
            "ticket_bad_estimate": col("estimate_minutes") < 1,
            "ticket_due_before_created": col("due_date")
            < col("created_at").cast("date"),
        },
        "ticket_changes": {
            DUPLICATE_CHANGE_RULE: col("n_copies") > 1,
            "change_unknown_ticket": col("ticket_id_dangles"),
            "change_before_created": col("changed_at") < col("ticket_id_created_at"),
            "change_late": col("received_at") - col("changed_at")
            > LATE_ARRIVAL_THRESHOLD,
        },
        "ticket_comments": {"comment_unknown_ticket": col("ticket_id_dangles")},
        "ticket_links": {
            "link_to_self": col("from_ticket_id") == col("to_ticket_id"),
            "link_unknown_ticket": col("from_ticket_id_dangles")
            | col("to_ticket_id_dangles"),
        },
        "worklogs": {"worklog_unknown_ticket": col("ticket_id_dangles")},
    }


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one `FINDING_SCHEMA` row per failing row and rule, with the failing row as JSON in `record`.

    Duplicates of a change share one finding, and `n_rows` is the number of raw rows it represents.
    """
    enriched = _with_context(tables)
    # The first occurrence of a change does not count as a duplicate.
    n_rows = col("n_copies") - when(
        col("rule_name") == DUPLICATE_CHANGE_RULE, 1
    ).otherwise(0)
    findings = []
    for name, rules in _row_rules().items():
        failed_rules = array_compact(
            array(*(when(condition, rule) for rule, condition in rules.items()))
        )
        record = to_json(struct(*tables[name].columns), LOSSLESS_JSON_OPTIONS)
        findings.append(
            enriched[name]
            .filter(reduce(operator.or_, rules.values()))
            .withColumn("rule_name", explode(failed_rules))
            .select(
                "rule_name",
                lit(name).alias("table_name"),
                record.alias("record"),
                n_rows.alias("n_rows"),
            )
        )
    return reduce(DataFrame.unionByName, findings)


def count_violations(tables: Mapping[str, DataFrame], findings: DataFrame) -> DataFrame:
    """Return `(rule_name, n_checked, n_failed)` for every rule, including those with no violations."""
    failed = findings.select(
        "rule_name", lit(0).alias("n_checked"), col("n_rows").alias("n_failed")
    )
    checked = (
        tables[name]
        .agg(count("*").alias("n_checked"))
        .select(
            explode(lit(list(rules))).alias("rule_name"),
            "n_checked",
            lit(0).alias("n_failed"),
        )
        for name, rules in _row_rules().items()
    )
    per_rule = reduce(DataFrame.unionByName, checked, failed).groupBy("rule_name")
    return per_rule.agg(
        F.sum("n_checked").alias("n_checked"), F.sum("n_failed").alias("n_failed")
    )


def _with_context(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Enrich each table with the lookup columns that its rules need.

    Only the suspect tickets are joined. They are normally few enough to broadcast, which avoids shuffling
    full rows by ticket.
    """
    boards = tables["boards"].select("board_id", lit(True).alias("board_known"))
    enriched = {name: df.withColumn("n_copies", lit(1)) for name, df in tables.items()}
    enriched["tickets"] = lookup_join(enriched["tickets"], boards, ["board_id"], "left")
    enriched["ticket_changes"] = _deduplicate_with_counts(tables["ticket_changes"])

    suspect_tickets = materialize(_suspect_tickets(tables), "suspect-tickets")
    for name, column in TICKET_FOREIGN_KEYS:
        ticket_lookup = suspect_tickets.select(
            col("ticket_id").alias(column),
            isnull("created_at").alias(f"{column}_dangles"),
            col("created_at").alias(f"{column}_created_at"),
        )
        enriched[name] = lookup_join(
            enriched[name], ticket_lookup, [column], "left", keys_from=tables[name]
        )
    return enriched


def _deduplicate_with_counts(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add `n_copies`. Duplicates are detected by id alone and are normally rare."""
    duplicate_ids = (
        changes.groupBy("change_id")
        .agg(count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    duplicate_ids = materialize_for_reuse(duplicate_ids, "repeated-changes")
    unique_changes = lookup_join(
        changes, duplicate_ids, ["change_id"], "left_anti"
    ).withColumn("n_copies", lit(1))
    return unique_changes.unionByName(
        lookup_join(changes, duplicate_ids, ["change_id"]).distinct()
    )


def _suspect_tickets(tables: Mapping[str, DataFrame]) -> DataFrame:
    """`(ticket_id, created_at)` of the tickets that were changed before filing, or pointed at but never filed.

    Unlike a join, one aggregation over all the ids folds a hot id before the shuffle.
    """
    occurrences = tables["tickets"].select("ticket_id", "created_at")
    for name, column in TICKET_FOREIGN_KEYS:
        timestamp_cols = ["changed_at"] if name == "ticket_changes" else []
        references = tables[name].select(
            col(column).alias("ticket_id"), *timestamp_cols
        )
        occurrences = occurrences.unionByName(references, allowMissingColumns=True)
    return (
        occurrences.groupBy("ticket_id")
        .agg(
            F.min("created_at").alias("created_at"),
            F.min("changed_at").alias("first_changed_at"),
        )
        .filter(isnull("created_at") | (col("first_changed_at") < col("created_at")))
        .drop("first_changed_at")
    )


def tracker_integrity_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the raw table schemas, write the rows that violate a rule, and return counts per rule."""
    check_schemas(spark, data_dir, AUDITED_TABLES)
    tables = {name: read_table(spark, data_dir, name) for name in AUDITED_TABLES}
    store = Store(spark, work_dir or scratch_path(spark, "audit"))
    findings = Table(store, "findings", FINDING_SCHEMA)
    with store.commit():
        findings.overwrite(find_violations(tables))
    return count_violations(tables, findings.read())
