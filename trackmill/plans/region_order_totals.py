"""Order count and total value per sales region, computed from the sales tables stored alongside the tracker tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from trackmill.sources.tables import read_tables


def totals_by_region(
    orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Return `(region, n_orders, total_cents)` sorted by region, excluding orders with no matching region.

    Prices are converted to integer cents before summing, so the total does not depend on row order. Non-finite
    prices are excluded from the sum. Pre-aggregating before the joins reduces each customer to one row, which
    avoids skew from customers with many orders.
    """
    price = col("o_totalprice")
    cents = when(F.abs(price) < float("inf"), F.round(price * 100).cast("long"))
    totals = [
        F.sum("n_orders").alias("n_orders"),
        F.sum("total_cents").alias("total_cents"),
    ]
    return (
        orders.groupBy(col("o_custkey").alias("c_custkey"))
        .agg(count("*").alias("n_orders"), F.sum(cents).alias("total_cents"))
        .join(customer, "c_custkey")
        .groupBy(col("c_nationkey").alias("n_nationkey"))
        .agg(*totals)
        .join(nation, "n_nationkey")
        .join(region, col("n_regionkey") == col("r_regionkey"))
        .groupBy(col("r_name").alias("region"))
        .agg(*totals)
        .orderBy("region")
    )


def region_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and total order value in cents for each sales region."""
    return totals_by_region(
        *read_tables(spark, data_dir, "orders", "customer", "nation", "region")
    )
