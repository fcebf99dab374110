"""Shop-wide conversion and sales metrics computed from the nested sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import from_millionths
from tabwright.operators.aggregates import approx_distinct_counts, top_k
from tabwright.plans.purchase.visits import VISITOR_ID


def conversion_rate(sessions: DataFrame) -> DataFrame:
    """Compute the exact fraction of visitors with a transaction, using one scan and one shuffle."""
    visitors = sessions.groupBy(VISITOR_ID).agg(
        F.max(_has_transactions()).alias("purchased")
    )
    counts = visitors.agg(
        F.count("*").alias("total_visitors"),
        F.count_if("purchased").alias("total_purchasers"),
    )
    return _with_conversion_rate(counts)


def estimate_conversion_rate(sessions: DataFrame) -> DataFrame:
    """Estimate the conversion rate with distinct-count sketches to avoid shuffling visitor IDs."""
    conditions = {
        "total_visitors": F.lit(True),
        "total_purchasers": _has_transactions(),
    }
    return _with_conversion_rate(
        approx_distinct_counts(sessions, VISITOR_ID, conditions)
    )


def aggregate_product_sales(sessions: DataFrame) -> DataFrame:
    """Aggregate ``units_sold`` and ``revenue`` by product name and category across all hits."""
    hits = sessions.select(F.explode("hits.product").alias("products"))
    # Revenue is stored in millionths, so sum as decimal to avoid bigint overflow for a large shop.
    revenue_micros = F.sum(F.col("localproductrevenue").cast("decimal(20,0)"))
    return (
        hits.select(F.inline("products"))
        .groupBy("v2productname", "v2productcategory")
        .agg(
            F.sum("productquantity").alias("units_sold"),
            from_millionths(revenue_micros).alias("revenue"),
        )
    )


def get_top_products(sessions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue, breaking ties by name and then category."""
    tie_breakers = map(F.asc_nulls_last, ["v2productname", "v2productcategory"])
    return top_k(
        aggregate_product_sales(sessions),
        [F.desc_nulls_last("revenue"), *tie_breakers],
        top_n,
    )


def _has_transactions() -> Column:
    return F.col("totals.transactions").isNotNull()


def _with_conversion_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "conversion_rate", F.try_divide("total_purchasers", "total_visitors")
    )
