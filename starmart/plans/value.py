"""What customers are worth, and what products cost and earn over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dialect import months_between_boundaries
from starmart.operators.cleanse import split_product_key


def customer_lifetime_value(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Each buying customer's projected value, highest first.

    The value is the mean order value times the orders per active month times the
    months from the first order to the last, both counted.  Lines without an order
    date or a customer are left out.
    """
    per_customer = (
        fact.filter(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").alias("total_orders"),
            F.sum("sales_amount").alias("total_sales"),
            F.count_distinct(F.trunc("order_date", "month")).alias("active_months"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    lifespan = months_between_boundaries("first_order", "last_order").cast("long") + 1
    value = F.col("avg_order_value") * F.col("orders_per_active_month") * F.col("lifespan")
    return (
        per_customer.join(cust.select("customer_key", "customer_number"), "customer_key", "left")
        .select(
            "customer_key",
            "customer_number",
            "total_orders",
            "total_sales",
            "active_months",
            lifespan.alias("lifespan"),
            F.try_divide("total_sales", "total_orders").alias("avg_order_value"),
            F.try_divide("total_orders", "active_months").alias("orders_per_active_month"),
        )
        .withColumn("lifetime_value", value)
        .orderBy(F.col("lifetime_value").desc_nulls_last())
    )


def product_price_changes(products: DataFrame) -> DataFrame:
    """Product versions of the raw extract whose cost differs from the version before.

    Versions without a cost are skipped, so a change across one is still found, and
    rows sent twice count once.
    """
    versions = products.filter(F.col("prd_cost").isNotNull()).select("prd_key", "prd_start_dt", "prd_cost").distinct()
    ordered = Window.partitionBy("prd_key").orderBy("prd_start_dt", "prd_cost")
    return (
        versions.withColumn("previous_cost", F.lag("prd_cost").over(ordered))
        .filter(F.col("prd_cost") != F.col("previous_cost"))
        .select(
            "prd_key",
            "prd_start_dt",
            "previous_cost",
            F.col("prd_cost").alias("new_cost"),
            (F.col("prd_cost") - F.col("previous_cost")).alias("cost_change"),
        )
    )


def _product_number(column: str) -> Column:
    return F.upper(F.rtrim(F.col(column)))


def _cost_periods(products: DataFrame) -> DataFrame:
    """Unit costs of each product number with the days from ``since`` to before ``until`` on which they hold."""
    dated = split_product_key(products.filter(F.col("prd_cost").isNotNull())).select(
        _product_number("prd_key").alias("product_number"),
        F.col("prd_start_dt").cast("date").alias("since"),
        F.struct("prd_start_dt", "prd_cost").alias("version"),
    )
    daily = dated.groupBy("product_number", "since").agg(F.max("version")["prd_cost"].alias("unit_cost"))
    following = Window.partitionBy("product_number").orderBy("since")
    return daily.withColumn("until", F.lead("since").over(following))


def product_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales, cost and margin per product number, at the cost in force on each order date.

    ``sales`` are cleansed lines and ``products`` the raw product versions.  Lines
    without a known cost, amount or quantity are only counted.  Lines are summed per
    product and day before they meet the costs, so a popular product reaches the join
    as one row per day.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = (
        sales.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(_product_number("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(whole, True)).alias("whole_lines"),
            F.sum(F.when(whole, F.col("sls_sales"))).alias("sales"),
            F.sum(F.when(whole, F.col("sls_quantity"))).alias("quantity"),
        )
    )
    costs = _cost_periods(products).withColumnRenamed("product_number", "_number")
    in_force = (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    known = F.col("unit_cost").isNotNull()
    margin = F.col("total_sales") - F.col("total_cost")
    return (
        daily.join(costs, (F.col("product_number") == F.col("_number")) & in_force, "left")
        .groupBy("product_number", F.year("day").alias("period"))
        .agg(
            F.sum(F.col("lines") - F.when(known, F.col("whole_lines")).otherwise(0)).alias("uncosted_lines"),
            F.sum(F.when(known, F.col("sales"))).alias("total_sales"),
            F.sum(F.col("quantity") * F.col("unit_cost")).alias("total_cost"),
        )
        .withColumn("margin", margin)
        .withColumn("margin_pct", F.try_divide(F.lit(100.0) * F.col("margin"), F.col("total_sales")))
    )
