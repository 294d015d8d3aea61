"""As-of join: match each row to the version that was in effect at the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from trackmill.operators.timeline import Timeline, previous_non_null


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    tie_break: str
) -> DataFrame:
    """Add to `df` the value columns of each key's latest version with `since <= at`, or nulls if there is none.

    Among versions with the same `since`, the greatest `tie_break` wins. Rows and versions are unioned and
    sorted into one timeline rather than joined, so the cost scales with the sum of their sizes, not the product.
    """
    value_columns = [
        name for name in versions.columns if name not in (*keys, since, tie_break)
    ]
    version_events = versions.select(
        *keys,
        col(since).alias(at),
        lit(False).alias("_is_row"),
        col(tie_break).alias("_tie"),
        struct(*value_columns).alias("_version"),
    ).dropna(subset=list(keys))
    events = df.withColumn("_is_row", lit(True)).unionByName(
        version_events, allowMissingColumns=True
    )
    timeline = Timeline.of(
        events, keys, [at, "_is_row", "_tie"], repeatable=~col("_is_row")
    )
    return (
        timeline.scan(_in_force=previous_non_null("_version"))
        .rows()
        .filter("_is_row")
        .select(*df.columns, "_in_force.*")
    )
