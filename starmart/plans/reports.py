"""The customer and product reports, as of a given date.

Both read only dated fact lines.  The fact is aggregated by surrogate key first
(one shuffle, combined on the map side, so a hot customer or product is merged
per task before it moves), and only then joined to the dimension for the
descriptive columns: one row per key reaches the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dialect import full_name, int_div, months_between_boundaries, years_between_boundaries

CUSTOMER_REPORT_COLUMNS = (
    "customer_key",
    "customer_number",
    "customer_name",
    "country",
    "marital_status",
    "age",
    "age_group",
    "customer_segment",
    "last_order_date",
    "recency",
    "total_orders",
    "total_sales",
    "total_quantity",
    "total_products",
    "lifespan",
    "avg_order_value",
    "avg_monthly_spend",
)

PRODUCT_REPORT_COLUMNS = (
    "product_key",
    "product_name",
    "category",
    "subcategory",
    "cost",
    "last_sale_date",
    "recency_in_months",
    "product_segment",
    "lifespan",
    "total_orders",
    "total_sales",
    "total_quantity",
    "total_customers",
    "avg_selling_price",
    "avg_order_revenue",
    "avg_monthly_revenue",
)


def age_group(age: F.Column) -> F.Column:
    """Age band; an unknown age falls in the oldest band."""
    return (
        F.when(age < 20, "Under 20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .otherwise("50 and above")
    )


def customer_segment(lifespan: F.Column, sales: F.Column, vip_above: int = 5000, min_months: int = 12) -> F.Column:
    """VIP or Regular for customers buying over at least ``min_months``; New otherwise."""
    long_lived = lifespan >= min_months
    return (
        F.when(long_lived & (sales > vip_above), "VIP")
        .when(long_lived & (sales <= vip_above), "Regular")
        .otherwise("New")
    )


def product_segment(sales: F.Column, high_above: int = 50000, mid_from: int = 10000) -> F.Column:
    """Revenue tier of a product."""
    return F.when(sales > high_above, "High-Performer").when(sales >= mid_from, "Mid-Range").otherwise("Low-Performer")


def customer_report(fact: DataFrame, cust: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per buying customer (and one NULL-key row for unmatched lines)."""
    per_customer = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").alias("total_orders"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("product_key").alias("total_products"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    attributes = cust.select(
        "customer_key", "customer_number", "first_name", "last_name", "country", "marital_status", "birth_date"
    )
    joined = per_customer.join(attributes, "customer_key", "left")
    today = F.lit(as_of)
    age = years_between_boundaries("birth_date", today)
    lifespan = months_between_boundaries("first_order_date", "last_order_date")
    sales, orders = F.col("total_sales"), F.col("total_orders")
    return joined.select(
        "customer_key",
        "customer_number",
        full_name("first_name", "last_name").alias("customer_name"),
        "country",
        "marital_status",
        age.alias("age"),
        age_group(age).alias("age_group"),
        customer_segment(lifespan, sales).alias("customer_segment"),
        "last_order_date",
        months_between_boundaries("last_order_date", today).alias("recency"),
        orders.alias("total_orders"),
        sales.alias("total_sales"),
        "total_quantity",
        "total_products",
        lifespan.alias("lifespan"),
        F.when(sales == 0, F.lit(0).cast("bigint")).otherwise(int_div(sales, orders)).alias("avg_order_value"),
        F.when(lifespan == 0, sales).otherwise(int_div(sales, lifespan)).alias("avg_monthly_spend"),
    )


def product_report(fact: DataFrame, prod: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per sold product key (and one NULL-key row for unmatched lines)."""
    unit_price = F.when(F.col("quantity") != 0, F.col("sales_amount").cast("double") / F.col("quantity"))
    per_product = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count_distinct("order_number").alias("total_orders"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
            F.avg(unit_price).alias("mean_unit_price"),
        )
    )
    attributes = prod.select("product_key", "product_name", "category", "subcategory", "cost")
    joined = per_product.join(attributes, "product_key", "left")
    today = F.lit(as_of)
    lifespan = months_between_boundaries("first_sale_date", "last_sale_date")
    sales, orders = F.col("total_sales"), F.col("total_orders")
    # Round half away from zero on the decimal value, not on the binary double.
    avg_selling_price = F.round(F.col("mean_unit_price").cast("decimal(38,10)"), 1).cast("double")
    return joined.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "last_sale_date",
        months_between_boundaries("last_sale_date", today).alias("recency_in_months"),
        product_segment(sales).alias("product_segment"),
        lifespan.alias("lifespan"),
        orders.alias("total_orders"),
        sales.alias("total_sales"),
        "total_quantity",
        "total_customers",
        avg_selling_price.alias("avg_selling_price"),
        F.when(orders == 0, F.lit(0).cast("bigint")).otherwise(int_div(sales, orders)).alias("avg_order_revenue"),
        F.when(lifespan == 0, sales).otherwise(int_div(sales, lifespan)).alias("avg_monthly_revenue"),
    )
