"""Monitoring of loads: how late sales lines are delivered, and what a load changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dialect import yyyymmdd_to_date
from starmart.plans.silver import cleanse_sales


def late_sales_lines(deliveries: DataFrame) -> DataFrame:
    """Per delivery, the lines arriving first in it and those older than lines of earlier deliveries.

    Lines of one delivery never make each other late.  The running maximum goes over one row per
    delivery; everything about lines is a grouped aggregation.
    """
    dated = deliveries.select("dlv_date", "line_id", yyyymmdd_to_date("sls_order_dt").alias("order_date"))
    # A valid date comes before none within the line's first delivery.
    arrival = F.min(F.struct("dlv_date", F.col("order_date").isNull().alias("undated"), "order_date"))
    lines = dated.groupBy("line_id").agg(arrival.alias("first")).select("first.dlv_date", "first.order_date")
    # Lines of a delivery with the same order date are late by the same number of days.
    days = lines.groupBy("dlv_date", "order_date").agg(F.count(F.lit(1)).alias("lines"))
    earlier = Window.orderBy("dlv_date").rowsBetween(Window.unboundedPreceding, -1)
    newest = deliveries.groupBy("dlv_date").agg(F.lit(0).alias("_")).select("dlv_date")
    newest = newest.join(days.groupBy("dlv_date").agg(F.max("order_date").alias("newest")), "dlv_date", "left")
    newest = newest.select("dlv_date", F.max("newest").over(earlier).alias("newest"))
    late_days = F.date_diff("newest", "order_date")
    late = late_days > 0
    return (
        newest.join(days, "dlv_date", "left")
        .groupBy("dlv_date")
        .agg(
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum(F.when(late, F.col("lines"))), F.lit(0)).cast("bigint").alias("late_lines"),
            F.max(F.when(late, late_days)).cast("bigint").alias("max_days_late"),
        )
    )


def reconcile_sales(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders whose lines or amounts differ between the raw extract, silver and the sales fact.

    Raw and silver amounts come from one scan, because cleansing keeps every line; both sides are
    added up per order before they meet.
    """
    both = cleanse_sales(raw_sales.withColumn("_raw", F.col("sls_sales")))
    raw = both.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.count(F.lit(1)).alias("raw_lines"), F.sum("_raw").alias("raw_amount"), F.sum("sls_sales").alias("silver_amount")
    )
    facts = fact.groupBy("order_number").agg(F.count(F.lit(1)).alias("fact_lines"), F.sum("sales_amount").alias("fact_amount"))
    same = (
        (F.col("raw_lines") == F.col("fact_lines"))
        & F.col("raw_amount").eqNullSafe(F.col("silver_amount"))
        & F.col("silver_amount").eqNullSafe(F.col("fact_amount"))
    )
    return (
        raw.join(facts, "order_number", "full")
        .fillna(0, ["raw_lines", "fact_lines"])
        .filter(~same)
        .select("order_number", "raw_lines", "fact_lines", "raw_amount", "silver_amount", "fact_amount")
    )
