"""Exploration queries over the star: previews, ranges, measures, groupings and rankings.

Arguments are the gold DataFrames: ``fact`` (fact_sales), ``cust``
(dim_customers) and ``prod`` (dim_products).  Queries that need dimension
attributes per fact line first aggregate the fact by surrogate key and then
join the (unique-keyed) dimension, so the join sees one row per key instead of
one per line.  Top-k queries keep ``orderBy`` next to ``limit`` so Spark runs a
distributed top-k, and rank filters compare with a literal so Spark limits
each partition before the final window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dialect import int_mean, months_between_boundaries, years_between_boundaries


def _by_measure_desc(df: DataFrame, measure: str) -> DataFrame:
    return df.orderBy(F.col(measure).desc_nulls_last())


# Previews, distinct values and ranges.


def preview_customers(cust: DataFrame, n: int = 1000) -> DataFrame:
    """The customers with keys 1..n in key order (keys are dense, so this is a range filter)."""
    return cust.filter(F.col("customer_key") <= n).orderBy("customer_key")


def preview_products(prod: DataFrame, n: int = 1000) -> DataFrame:
    """The products with keys 1..n in key order."""
    return prod.filter(F.col("product_key") <= n).orderBy("product_key")


def distinct_countries(cust: DataFrame) -> DataFrame:
    """Distinct customer countries, NULL included, ascending with NULL first."""
    return cust.select("country").distinct().orderBy(F.col("country").asc_nulls_first())


def product_hierarchy(prod: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product name) triples, sorted, NULL first."""
    cols = ["category", "subcategory", "product_name"]
    return prod.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def sales_lines(fact: DataFrame) -> DataFrame:
    """Every fact line with all columns but the country."""
    return fact.drop("country")


def order_date_range(order_dates: DataFrame, col: str = "order_date") -> DataFrame:
    """First and last order date and the calendar months between them."""
    span = order_dates.agg(F.min(col).alias("first_order_date"), F.max(col).alias("last_order_date"))
    return span.select(
        "first_order_date",
        "last_order_date",
        months_between_boundaries("first_order_date", "last_order_date").alias("order_range_months"),
    )


def customer_age_range(cust: DataFrame, as_of: dt.date) -> DataFrame:
    """Oldest and youngest birth dates and the ages (year boundaries) at ``as_of``."""
    span = cust.agg(F.min("birth_date").alias("oldest_birth_date"), F.max("birth_date").alias("youngest_birth_date"))
    today = F.lit(as_of)
    return span.select(
        "oldest_birth_date",
        years_between_boundaries("oldest_birth_date", today).alias("oldest_age"),
        "youngest_birth_date",
        years_between_boundaries("youngest_birth_date", today).alias("youngest_age"),
    )


# Global measures.


def total_sales(fact: DataFrame) -> DataFrame:
    """Sum of all sales amounts, undated lines included."""
    return fact.agg(F.sum("sales_amount").alias("total_sales"))


def total_items(fact: DataFrame) -> DataFrame:
    """Sum of all quantities."""
    return fact.agg(F.sum("quantity").alias("total_items"))


def average_price(fact: DataFrame) -> DataFrame:
    """Unweighted whole-number mean of the line prices."""
    return fact.agg(int_mean("price").alias("avg_price"))


def order_line_count(fact: DataFrame) -> DataFrame:
    """Number of lines carrying an order number."""
    return fact.agg(F.count("order_number").alias("total_orders"))


def order_count(order_numbers: DataFrame, col: str = "order_number") -> DataFrame:
    """Exact number of distinct order numbers."""
    return order_numbers.agg(F.count_distinct(col).alias("total_orders"))


def product_count(prod: DataFrame) -> DataFrame:
    """Number of products with a name (repeated names count each time)."""
    return prod.agg(F.count("product_name").alias("total_products"))


def buying_customer_count(fact: DataFrame) -> DataFrame:
    """Number of distinct customer keys with sales lines."""
    return fact.agg(F.count_distinct("customer_key").alias("total_customers"))


def key_metrics(fact: DataFrame, prod: DataFrame, cust: DataFrame) -> DataFrame:
    """Six headline measures as (measure_name, measure_value) rows.

    One aggregation per table, each unpivoted; the fact is scanned once.
    """
    fact_measures = fact.agg(
        F.sum("sales_amount").alias("Total Sales"),
        F.sum("quantity").alias("Total Quantity"),
        int_mean("price").alias("Average Price"),
        F.count_distinct("order_number").alias("Total Orders"),
    )
    product_measures = prod.agg(F.count_distinct("product_name").alias("Total Products"))
    customer_measures = cust.agg(F.count("customer_key").alias("Total Customers"))

    def unpivot(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "measure_name", "measure_value").select(
            "measure_name", F.col("measure_value").cast("bigint").alias("measure_value")
        )

    return unpivot(fact_measures).unionByName(unpivot(product_measures)).unionByName(unpivot(customer_measures))


# Grouped measures.


def customers_by_country(cust: DataFrame) -> DataFrame:
    """Customers per country (NULL a group), most first."""
    counts = cust.groupBy("country").agg(F.count("customer_key").alias("total_customers"))
    return _by_measure_desc(counts, "total_customers")


def customers_by_gender(cust: DataFrame) -> DataFrame:
    """Customers per gender, most first."""
    counts = cust.groupBy("gender").agg(F.count("customer_key").alias("total_customers"))
    return _by_measure_desc(counts, "total_customers")


def products_by_category(prod: DataFrame) -> DataFrame:
    """Named products per category (NULL a group), most first."""
    counts = prod.groupBy("category").agg(F.count("product_name").alias("total_products"))
    return _by_measure_desc(counts, "total_products")


def average_cost_by_category(prod: DataFrame) -> DataFrame:
    """Whole-number mean product cost per category, highest first."""
    means = prod.groupBy("category").agg(int_mean("cost").alias("avg_cost"))
    return _by_measure_desc(means, "avg_cost")


def sales_by_product_key(fact: DataFrame) -> DataFrame:
    """Revenue per product key (NULL for lines without a product)."""
    return fact.groupBy("product_key").agg(F.sum("sales_amount").alias("revenue"))


def revenue_by_product_attribute(fact: DataFrame, prod: DataFrame, *attributes: str) -> DataFrame:
    """Revenue per product attribute(s); lines without a product fall in the NULL group.

    The fact is reduced to one row per product key before the join, which is
    exact because product keys are unique in the dimension.
    """
    per_key = sales_by_product_key(fact)
    joined = per_key.join(prod.select("product_key", *attributes), "product_key", "left")
    return joined.groupBy(*attributes).agg(F.sum("revenue").alias("total_revenue"))


def revenue_by_category(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Revenue per product category, highest first."""
    return _by_measure_desc(revenue_by_product_attribute(fact, prod, "category"), "total_revenue")


def revenue_by_customer_key(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Revenue per customer key with the customer's names (NULL key for lines without one)."""
    per_key = fact.groupBy("customer_key").agg(F.sum("sales_amount").alias("total_revenue"))
    names = cust.select("customer_key", "first_name", "last_name")
    return per_key.join(names, "customer_key", "left").select(
        "customer_key", "first_name", "last_name", "total_revenue"
    )


def revenue_by_customer(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Revenue per customer, highest first."""
    return _by_measure_desc(revenue_by_customer_key(fact, cust), "total_revenue")


def items_by_country(fact: DataFrame) -> DataFrame:
    """Quantity sold per customer country (the fact carries the customer's country)."""
    sums = fact.groupBy("country").agg(F.sum("quantity").alias("total_sold_items"))
    return _by_measure_desc(sums, "total_sold_items")


# Rankings.


def _product_revenue(fact: DataFrame, prod: DataFrame) -> DataFrame:
    return revenue_by_product_attribute(fact, prod, "product_name")


def top_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue (NULL lowest; ties by name)."""
    return (
        _product_revenue(fact, prod)
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first())
        .limit(n)
    )


def bottom_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the lowest revenue (NULL lowest of all; ties by name)."""
    return (
        _product_revenue(fact, prod)
        .orderBy(F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first())
        .limit(n)
    )


def ranked_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """Product names whose revenue rank is at most ``n``; ties share a rank and all are kept."""
    ranking = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    ranked = _product_revenue(fact, prod).withColumn("product_rank", F.rank().over(ranking))
    return ranked.filter(F.col("product_rank") <= n).select(
        "product_name", "total_revenue", F.col("product_rank").cast("bigint").alias("product_rank")
    )


def top_products_by_category(fact: DataFrame, prod: DataFrame, n: int = 3) -> DataFrame:
    """Per category, the product names whose revenue rank within the category is at most ``n``."""
    ranking = Window.partitionBy("category").orderBy(F.col("total_revenue").desc_nulls_last())
    ranked = revenue_by_product_attribute(fact, prod, "category", "product_name").withColumn(
        "category_rank", F.rank().over(ranking)
    )
    return ranked.filter(F.col("category_rank") <= n).select(
        "category", "product_name", "total_revenue", F.col("category_rank").cast("bigint").alias("category_rank")
    )


def top_customers(fact: DataFrame, cust: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue (NULL lowest; ties by key, NULL first)."""
    return (
        revenue_by_customer_key(fact, cust)
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first())
        .limit(n)
    )


def least_active_customers(fact: DataFrame, cust: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders (ties by key, NULL first)."""
    orders = fact.groupBy("customer_key").agg(F.count_distinct("order_number").alias("total_orders"))
    names = cust.select("customer_key", "first_name", "last_name")
    joined = orders.join(names, "customer_key", "left").select(
        "customer_key", "first_name", "last_name", "total_orders"
    )
    return joined.orderBy(F.col("total_orders").asc_nulls_first(), F.col("customer_key").asc_nulls_first()).limit(n)
