"""Cheap estimates with stated error bounds, for dashboards over very large fact tables.

Distinct customers and quantiles end in an aggregation whose per-task state is a
fixed-size sketch (HyperLogLog++, a quantile summary), so its memory does not grow
with the number of distinct values, and only sketches are shuffled.  Frequent
products are counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dialect import match_key

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_customers_by_month(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month of dated lines (HyperLogLog++).

    With a relative standard deviation of 1%, a 5% error is five deviations away.
    """
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("period"))
        .agg(F.approx_count_distinct("customer_key", relative_sd).cast("double").alias("approx_customers"))
        .orderBy("period")
    )


def order_values(fact: DataFrame) -> DataFrame:
    """Value of every order: its dated lines' amounts summed; orders with no known amount left out."""
    return (
        fact.filter(F.col("order_date").isNotNull() & F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.sum("sales_amount").alias("order_value"))
        .filter(F.col("order_value").isNotNull())
    )


def order_value_quantiles(fact: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of order value; each is an actual order value within ``1/accuracy`` in rank."""
    values = order_values(fact)
    estimates = values.agg(
        F.percentile_approx("order_value", list(quantiles), accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("values").alias("v"))
    return estimates.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.v").cast("bigint").alias("order_value")
    )


def approx_top_products(sales_lines: DataFrame, support: float = 0.02) -> DataFrame:
    """Product numbers on at least ``support`` of all lines that have one, with their exact count ``est_lines``.

    Product numbers compare ignoring case and trailing spaces and are reported
    upper-cased without trailing spaces.  Lines are counted per task before the
    shuffle, so a very frequent product costs nothing extra.
    """
    keyed = sales_lines.select(match_key("sls_prd_key").alias("product_number")).filter("product_number IS NOT NULL")
    counts = keyed.groupBy("product_number").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines").alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("lines") >= support * F.col("total"))
        .select("product_number", F.col("lines").cast("double").alias("est_lines"))
    )
