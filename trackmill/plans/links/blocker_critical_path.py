"""Critical path analysis of blocking links: a lower bound on delivery time that adding people cannot improve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from trackmill.operators.longest_paths import longest_paths
from trackmill.plans.tracker import estimate_or_zero, known_links
from trackmill.sources.tables import read_tables


def earliest_schedule(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(ticket_id, deadlocked, chain_length, start_minute, finish_minute)` for every ticket.

    A ticket starts when its last blocker finishes and runs for its estimated duration. Tickets on or downstream of
    a blocking cycle can never start: they are flagged as `deadlocked` and have a null schedule.
    """
    paths = longest_paths(
        known_links(links, tickets, "blocks", estimate_or_zero().alias("length"))
    )
    deadlocked = coalesce("cyclic", lit(False))
    start = when(~deadlocked, coalesce("length", lit(0)))
    return tickets.join(
        paths.withColumnRenamed("node", "ticket_id"), "ticket_id", "left"
    ).select(
        "ticket_id",
        deadlocked.alias("deadlocked"),
        when(~deadlocked, coalesce("hops", lit(0))).cast("int").alias("chain_length"),
        start.alias("start_minute"),
        (start + estimate_or_zero()).alias("finish_minute"),
    )


def blocker_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's earliest start and finish, and flag tickets deadlocked by a blocking cycle."""
    return earliest_schedule(*read_tables(spark, data_dir, "tickets", "ticket_links"))
