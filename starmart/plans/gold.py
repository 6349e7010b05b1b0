"""Gold layer: the customer and product dimensions and the sales fact.

Surrogate keys are valid for one load only, so both dimensions are numbered
once and materialised (``operators.keys``), and every use of them in the same
load sees the same keys.  The fact joins the sales lines to the dimensions on
natural keys; a dimension whose measured size is small enough is broadcast,
otherwise the join is shuffled and adaptive execution splits hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.codes import NOT_AVAILABLE
from starmart.functions.dialect import match_key
from starmart.operators.joins import broadcast_if_small, broadcast_lookup, left_join_split_hot
from starmart.operators.keys import Keyed, assign_surrogate_keys
from starmart.session import materialize

DIM_CUSTOMERS_COLUMNS = (
    "customer_key",
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birth_date",
    "create_date",
)

DIM_PRODUCTS_COLUMNS = (
    "product_key",
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
)

FACT_SALES_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "country",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)


@dataclass(frozen=True)
class Star:
    """The gold star schema of one load."""

    customers: Keyed
    products: Keyed
    sales: DataFrame

    @property
    def dim_customers(self) -> DataFrame:
        """The customer dimension, marked for broadcast when its measured size allows."""
        return broadcast_if_small(self.customers.df, self.customers.approx_bytes)

    @property
    def dim_products(self) -> DataFrame:
        """The product dimension, marked for broadcast when its measured size allows."""
        return broadcast_if_small(self.products.df, self.products.approx_bytes)

    @property
    def fact_sales(self) -> DataFrame:
        return self.sales


def preferred(primary: str, fallback: str) -> F.Column:
    """The primary source's value unless it is ``n/a`` or NULL, then the fallback, then ``n/a``."""
    p = F.col(primary)
    return F.when(p != NOT_AVAILABLE, p).otherwise(F.coalesce(F.col(fallback), F.lit(NOT_AVAILABLE)))


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, gender and country, before numbering.

    Each customer pairs with every demographics and location row whose id
    matches its key, ignoring case and trailing spaces, so repeated ERP ids
    multiply the customer; no match gives NULLs (a NULL country, not ``n/a``).
    A hot ERP id or customer key is split off (``left_join_split_hot``).
    """
    ci = customers.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"
    ).withColumn("_k", match_key("cst_key"))
    ca = demographics.select(match_key("cid").alias("_k"), "bdate", "gen")
    la = locations.select(match_key("cid").alias("_k"), "cntry")
    joined = left_join_split_hot(left_join_split_hot(ci, ca, "_k"), la, "_k")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        preferred("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Keyed:
    """Customer dimension numbered 1..N by customer id (ties by the other columns)."""
    return assign_surrogate_keys(customer_rows(customers, demographics, locations), ["customer_id"], "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no derived end date) with their category, before numbering."""
    current = products.filter(F.col("prd_end_dt").isNull())
    lookup = broadcast_lookup(categories.select(F.col("id").alias("cat_id"), "cat", "subcat", "maintenance"))
    joined = current.join(lookup, "cat_id", "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> Keyed:
    """Product dimension numbered 1..N by (start date, product number), ties by the other columns."""
    return assign_surrogate_keys(product_rows(products, categories), ["start_date", "product_number"], "product_key")


def fact_sales(sales: DataFrame, products: Keyed, customers: Keyed, keep: Sequence[str] = ()) -> DataFrame:
    """Sales lines with surrogate keys and the customer's country; every line is kept.

    Product numbers match ignoring case and trailing spaces, customers by id.
    A line pairs with every dimension row of its natural key, so a repeated
    natural key multiplies the line; no match leaves a NULL key.  Each join
    broadcasts the dimension when it is small and otherwise splits off the
    hot keys (``operators.joins.left_join_split_hot``).  Columns of ``sales`` named in
    ``keep`` come first in the result.
    """
    prod = products.df.select(match_key("product_number").alias("_pk"), "product_key")
    cust = customers.df.select(F.col("customer_id").alias("_ck"), "customer_key", "country")
    lines = sales.select(
        *keep,
        "sls_ord_num",
        match_key("sls_prd_key").alias("_pk"),
        F.col("sls_cust_id").alias("_ck"),
        "sls_order_dt",
        "sls_ship_dt",
        "sls_due_dt",
        "sls_sales",
        "sls_quantity",
        "sls_price",
    )
    with_product = left_join_split_hot(lines, prod, "_pk", products.approx_bytes)
    joined = left_join_split_hot(with_product, cust, "_ck", customers.approx_bytes, counted=lines)
    return joined.select(
        *keep,
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        "country",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def build_star(silver: dict[str, DataFrame], materialize_fact: bool = False) -> Star:
    """Number both dimensions (materialising them) and define the fact over them.

    With ``materialize_fact`` the fact is also written once to the shared
    folder, for a load that many queries will read; otherwise it stays a plan
    over silver sales.
    """
    # The two dimensions are independent Spark jobs; number them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers_job = pool.submit(dim_customers, silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
        products_job = pool.submit(dim_products, silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
        customers, products = customers_job.result(), products_job.result()
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    if materialize_fact:
        fact = materialize(fact, "fact-sales")
    return Star(customers, products, fact)
