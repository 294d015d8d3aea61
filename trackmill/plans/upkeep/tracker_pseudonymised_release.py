"""Publish tickets, comments and changes for analysts, replacing each account's id and login with one pseudonym.

An alias is a hash of a secret and the account id, so it is stable across tables, text fields and releases. Logins are
replaced wherever they appear as a whole word. Full names and other PII in free text are not detected.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from trackmill.functions.text import clean
from trackmill.operators.skew import lookup_join
from trackmill.plans.tracker import ids_by_name
from trackmill.runtime.scratch import materialize, scratch_path
from trackmill.sources.store import Store, Table
from trackmill.sources.tables import SCHEMAS, read_table

# The default secret is public, so override it in production. It appears in query plans: keep event logs private.
SECRET_SETTING = "spark.trackmill.aliasSecret"
DEMO_SECRET = "demo-secret:"
ALIAS_DIGITS = 32
# Placeholder for a login that matches no member.
UNKNOWN = "?"
WORD_PATTERN = "[A-Za-z0-9_]+"


class SourceTable(NamedTuple):
    """A raw table to release, with the names of its record id, account id and free-text columns."""

    record_type: str
    table: str
    id: str
    account: str
    texts: tuple[str, ...]

    @property
    def alias(self) -> str:
        """The name of the account column in the released table."""
        return self.account.replace("_id", "_alias")


SOURCES = (
    SourceTable(
        "ticket", "tickets", "ticket_id", "reporter_id", ("description", "title")
    ),
    SourceTable("comment", "ticket_comments", "comment_id", "author_id", ("body",)),
    SourceTable("change", "ticket_changes", "change_id", "actor_id", ("new_value",)),
)


class ReleaseError(RuntimeError):
    """Raised when a record count mismatch or an alias collision aborts a release. Nothing is published."""


def pseudonymise_account(account_col: str, secret: str) -> Column:
    """Return the alias for the id in `account_col`, or null if the id is null."""
    return substring(
        sha2(concat(lit(secret), col(account_col).cast("string")), 256), 1, ALIAS_DIGITS
    )


def pseudonymised(
    rows: DataFrame, source: SourceTable, logins: DataFrame, secret: str
) -> DataFrame:
    """Deduplicate records and replace account ids, and every word found in `logins(word, alias)`, with aliases.

    Unmatched @mentions become `UNKNOWN`. The entire value of an assignee change is treated as a single mention.
    """
    is_assignment = (
        col("field_name") == "assignee" if "field_name" in rows.columns else lit(False)
    )
    assignee = when(is_assignment, clean(source.texts[0]))
    tokens = regexp_extract_all(concat_ws(" ", *source.texts), lit(WORD_PATTERN), 0)
    words = rows.select(
        source.id,
        explode(when(is_assignment, array(assignee)).otherwise(tokens)).alias("word"),
    )
    alias_maps = lookup_join(
        words.withColumn("word", lower("word")), logins, ["word"]
    ).groupBy(source.id)
    alias_maps = alias_maps.agg(
        map_from_entries(collect_set(struct("word", "alias"))).alias("aliases")
    )

    assignee_alias = when(
        assignee.isNotNull(),
        coalesce(try_element_at("aliases", assignee), lit(UNKNOWN)),
    )
    text_cols = {
        name: when(is_assignment, assignee_alias).otherwise(_pseudonymise_text(name))
        for name in source.texts
    }
    records = rows.dropDuplicates([source.id]).join(alias_maps, source.id, "left")
    return records.withColumns(
        text_cols | {source.alias: pseudonymise_account(source.account, secret)}
    ).drop(source.account, "aliases")


class PseudonymisedRelease:
    """Pseudonymised tables (`copies`) in `folder` and the id-to-alias mapping (`aliases`) in `key_folder`.

    Analysts may read `folder` but must not have access to `key_folder`.
    """

    def __init__(self, spark: SparkSession, folder: str, key_folder: str):
        self.store = Store(spark, folder)
        self.key_store = Store(spark, key_folder)
        self.aliases = Table(
            self.key_store, "aliases", "member_id BIGINT, alias STRING"
        )
        self.copies = {}
        for source in SOURCES:
            schema = SCHEMAS[source.table].replace(
                f"{source.account} BIGINT", f"{source.alias} STRING"
            )
            self.copies[source] = Table(self.store, source.table, schema)

    def publish(
        self, tables: Mapping[str, DataFrame], members: DataFrame, secret: str
    ) -> None:
        """Atomically overwrite all released tables, right after committing the alias mapping.

        Raises `ReleaseError` without publishing if validation fails.
        """
        with self.store.commit(), self.key_store.commit():
            accounts = (
                tables[source.table].select(source.account) for source in SOURCES
            )
            accounts = (
                reduce(DataFrame.union, accounts, members.select("member_id"))
                .dropna()
                .distinct()
            )
            aliases = self.aliases.overwrite(
                accounts.withColumn("alias", pseudonymise_account("member_id", secret))
            ).rows
            if not aliases.groupBy("alias").count().filter("count > 1").isEmpty():
                raise ReleaseError("two accounts would share an alias")

            logins = ids_by_name(members, "login", "member_id").select(
                "login", pseudonymise_account("member_id", secret)
            )
            logins = materialize(logins.toDF("word", "alias"), "logins")
            for source, target in self.copies.items():
                source_df = tables[source.table]
                n_released = target.overwrite(
                    pseudonymised(source_df, source, logins, secret)
                ).rows.count()
                if n_released != (
                    n_records := source_df.select(source.id).distinct().count()
                ):
                    raise ReleaseError(
                        f"{source.table} has {n_records} records, but its copy has {n_released}"
                    )

    def records(self) -> DataFrame:
        """Return `(record_type, record_id, account_alias, released_title, released_text)` from all released tables."""
        released_dfs = (
            target.read().select(
                lit(source.record_type).alias("record_type"),
                col(source.id).alias("record_id"),
                col(source.alias).alias("account_alias"),
                (
                    col("title")
                    if "title" in source.texts
                    else lit(None).cast("string")
                ).alias("released_title"),
                col(source.texts[0]).alias("released_text"),
            )
            for source, target in self.copies.items()
        )
        return reduce(DataFrame.union, released_dfs)


def _pseudonymise_text(text: str) -> Column:
    """Replace logins in the column `text` using the record's `aliases` map. Records without one skip tokenisation."""

    def replace_token(token: Column) -> Column:
        mention = coalesce(
            try_element_at("aliases", lower(substr(token, lit(2)))), lit(UNKNOWN)
        )
        word = coalesce(try_element_at("aliases", lower(token)), token)
        return (
            when(token.like("@_%"), concat(lit("@"), mention))
            .when(token.rlike(WORD_PATTERN), word)
            .otherwise(token)
        )

    tokens = regexp_extract_all(text, lit(f"@?{WORD_PATTERN}|[^@A-Za-z0-9_]+|@"), 0)
    masked_text = regexp_replace(text, f"@{WORD_PATTERN}", f"@{UNKNOWN}")
    return when(isnull("aliases"), masked_text).otherwise(
        array_join(transform(tokens, replace_token), "")
    )


def tracker_pseudonymised_release(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish tickets, comments and changes with pseudonyms for all accounts, and return the released records."""
    folder = work_dir or scratch_path(spark, "pseudonymised")
    release = PseudonymisedRelease(spark, f"{folder}/release", f"{folder}/key")
    tables = {
        source.table: read_table(spark, data_dir, source.table) for source in SOURCES
    }
    release.publish(
        tables,
        read_table(spark, data_dir, "members"),
        spark.conf.get(SECRET_SETTING, DEMO_SECRET),
    )
    return release.records()
