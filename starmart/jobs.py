"""Runnable jobs: each query as a function of ``(spark, source_dir)``.

``source_dir`` holds the six raw extracts (``<name>.parquet``).  The silver
tables and the gold star are built once per session and source folder and
reused by every job on them: the shuffled silver tables, both dimensions and
the fact are written once as Parquet under the session's shared folder
(``spark.checkpoint.dir``), so surrogate keys stay fixed across jobs and no job
repeats the joins that build the fact.  Call ``forget_loads`` to drop that
state after the extracts change.

Reports, ages and future-date cleansing use ``REPORT_DATE``; the library
functions in ``starmart.plans`` take the date as a parameter.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import baskets, catalog, checks, deliveries, estimates, explore, identity, models, reports, trends, value, warehouse
from starmart.plans.gold import Star, build_star
from starmart.plans.incremental import SalesFeed
from starmart.plans import silver as silver_plans
from starmart.plans.silver import build_silver
from starmart.sources.extracts import extract_path, read_extract, read_extracts
from starmart.schemas import CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DELIVERIES, CRM_SALES_DETAILS, EXTRACTS
from starmart.session import list_files, materialize, new_work_dir, shared_dir

# The fixed "as of" date of the published reports and age bands.
REPORT_DATE = dt.date(2026, 1, 1)

# Customers are scored for ordering again within half a year of this date, so the outcome is in the extracts.
SCORING_DATE = dt.date(2025, 7, 1)

# Silver tables whose cleansing shuffles (newest record, validity ranges).
SHUFFLED_SILVER = ("crm_cust_info", "crm_prd_info")

_lock = threading.Lock()
_loads: dict[tuple, tuple[dict[str, DataFrame], Star]] = {}


def _load_key(spark: SparkSession, source_dir: str, as_of: dt.date) -> tuple:
    """What identifies a load: the session, the date, and the extract files with their size and time."""
    paths = [extract_path(source_dir, name) for name in EXTRACTS]
    return (spark.sparkContext.applicationId, as_of, frozenset(file for path in paths for file in list_files(spark, path)))


def load(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> tuple[dict[str, DataFrame], Star]:
    """Silver tables and the gold star of ``source_dir``, built once per session and state of the files."""
    key = _load_key(spark, source_dir, as_of)
    with _lock:
        if key not in _loads:
            silver = build_silver(read_extracts(spark, source_dir), as_of)
            # The two silver tables built with shuffles are read by several
            # checks and by the dimensions; store them once.
            with ThreadPoolExecutor(max_workers=len(SHUFFLED_SILVER)) as pool:
                stored = {name: pool.submit(materialize, silver[name], f"silver-{name}") for name in SHUFFLED_SILVER}
                silver.update({name: job.result() for name, job in stored.items()})
            _loads[key] = (silver, build_star(silver, materialize_fact=True))
        return _loads[key]


def forget_loads() -> None:
    """Forget every cached load (the next job rebuilds from the extracts)."""
    with _lock:
        _loads.clear()


def _silver(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> dict[str, DataFrame]:
    return load(spark, source_dir, as_of)[0]


def _star(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> Star:
    return load(spark, source_dir, as_of)[1]


def _raw_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, extract_path(source_dir, "crm_sales_details"), CRM_SALES_DETAILS)


# Exploration.


def preview_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """First thousand customers of the dimension in key order."""
    return explore.preview_customers(_star(spark, source_dir).dim_customers)


def preview_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """First thousand products of the dimension in key order."""
    return explore.preview_products(_star(spark, source_dir).dim_products)


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer countries."""
    return explore.distinct_countries(_star(spark, source_dir).dim_customers)


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category, subcategory and product name combinations."""
    return explore.product_hierarchy(_star(spark, source_dir).dim_products)


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales fact line without the country."""
    return explore.sales_lines(_star(spark, source_dir).fact_sales)


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date; read from the cleansed lines, since joins add no dates."""
    return explore.order_date_range(silver_plans.silver_sales(_raw_sales(spark, source_dir)), "sls_order_dt")


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oldest and youngest customers and their ages at the report date."""
    return explore.customer_age_range(_star(spark, source_dir).dim_customers, REPORT_DATE)


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of all sales amounts of the fact."""
    return explore.total_sales(_star(spark, source_dir).fact_sales)


def total_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of all quantities of the fact."""
    return explore.total_items(_star(spark, source_dir).fact_sales)


def average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-number mean line price of the fact."""
    return explore.average_price(_star(spark, source_dir).fact_sales)


def order_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines with an order number."""
    return explore.order_line_count(_star(spark, source_dir).fact_sales)


def order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order numbers; read from the raw lines, since joins add no order numbers."""
    return explore.order_count(_raw_sales(spark, source_dir), "sls_ord_num")


def product_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with a name."""
    return explore.product_count(_star(spark, source_dir).dim_products)


def buying_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers with sales."""
    return explore.buying_customer_count(_star(spark, source_dir).fact_sales)


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six headline measures."""
    star = _star(spark, source_dir)
    return explore.key_metrics(star.fact_sales, star.dim_products, star.dim_customers)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per country."""
    return explore.customers_by_country(_star(spark, source_dir).dim_customers)


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per gender."""
    return explore.customers_by_gender(_star(spark, source_dir).dim_customers)


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named products per category."""
    return explore.products_by_category(_star(spark, source_dir).dim_products)


def average_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-number mean product cost per category."""
    return explore.average_cost_by_category(_star(spark, source_dir).dim_products)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product category."""
    star = _star(spark, source_dir)
    return explore.revenue_by_category(star.fact_sales, star.dim_products)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer with names."""
    star = _star(spark, source_dir)
    return explore.revenue_by_customer(star.fact_sales, star.dim_customers)


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity sold per customer country."""
    return explore.items_by_country(_star(spark, source_dir).fact_sales)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five product names with the highest revenue."""
    star = _star(spark, source_dir)
    return explore.top_products(star.fact_sales, star.dim_products)


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five product names with the lowest revenue."""
    star = _star(spark, source_dir)
    return explore.bottom_products(star.fact_sales, star.dim_products)


def ranked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names ranked by revenue, ranks up to five with ties."""
    star = _star(spark, source_dir)
    return explore.ranked_products(star.fact_sales, star.dim_products)


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, product names ranked up to three by revenue."""
    star = _star(spark, source_dir)
    return explore.top_products_by_category(star.fact_sales, star.dim_products)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten customers with the highest revenue."""
    star = _star(spark, source_dir)
    return explore.top_customers(star.fact_sales, star.dim_customers)


def least_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three buying customers with the fewest orders."""
    star = _star(spark, source_dir)
    return explore.least_active_customers(star.fact_sales, star.dim_customers)


# Silver tables and the star.


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed customer master."""
    return _silver(spark, source_dir)["crm_cust_info"]


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed product versions."""
    return _silver(spark, source_dir)["crm_prd_info"]


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed sales lines."""
    return _silver(spark, source_dir)["crm_sales_details"]


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed ERP demographics."""
    return _silver(spark, source_dir)["erp_cust_az12"]


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed ERP locations."""
    return _silver(spark, source_dir)["erp_loc_a101"]


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category lookup as stored in silver."""
    return _silver(spark, source_dir)["erp_px_cat_g1v2"]


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension."""
    return _star(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension."""
    return _star(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact."""
    return _star(spark, source_dir).fact_sales


# Reports.


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per buying customer as of the report date."""
    star = _star(spark, source_dir)
    return reports.customer_report(star.fact_sales, star.dim_customers, REPORT_DATE)


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sold product as of the report date."""
    star = _star(spark, source_dir)
    return reports.product_report(star.fact_sales, star.dim_products, REPORT_DATE)


def customer_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and sales per segment and age band of the customer report."""
    return trends.customer_segment_summary(customer_report(spark, source_dir))


# Trends, segments and shares.


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity and buying customers per month."""
    return trends.sales_over_time(_star(spark, source_dir).fact_sales, "month")


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity and buying customers per year."""
    return trends.sales_over_time(_star(spark, source_dir).fact_sales, "year")


def running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with their running total."""
    return trends.running_sales(_star(spark, source_dir).fact_sales)


def moving_average_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with their three-month moving average."""
    return trends.moving_average_sales(_star(spark, source_dir).fact_sales, 3)


def year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per product name against the previous year."""
    star = _star(spark, source_dir)
    return trends.year_over_year(star.fact_sales, star.dim_products, "product_name")


def month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per category against the previous month."""
    star = _star(spark, source_dir)
    return trends.month_over_month(star.fact_sales, star.dim_products, "category")


def product_cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products per cost range."""
    return trends.product_cost_segments(_star(spark, source_dir).dim_products)


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of revenue."""
    star = _star(spark, source_dir)
    return trends.category_revenue_share(star.fact_sales, star.dim_products)


def country_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity and orders per customer country and year."""
    return trends.country_revenue_by_year(_star(spark, source_dir).fact_sales)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of new customers and their later activity."""
    return trends.customer_cohort_retention(_star(spark, source_dir).fact_sales)


# Data quality.


def _checks(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    silver, star = load(spark, source_dir)
    return checks.all_checks(silver, star, _raw_sales(spark, source_dir), REPORT_DATE)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated silver ids."""
    return checks.check_primary_key(_silver(spark, source_dir))


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Untrimmed silver text values."""
    return checks.check_whitespace(_silver(spark, source_dir))


def value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of the coded silver columns."""
    return checks.value_domains(_silver(spark, source_dir))


def check_non_negative_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing or negative product costs."""
    return checks.check_non_negative_cost(_silver(spark, source_dir))


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines ordered after shipping or due date."""
    return checks.check_date_order(_silver(spark, source_dir))


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid raw due dates."""
    return checks.check_int_dates(_raw_sales(spark, source_dir))


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inconsistent amount, quantity and price triples."""
    return checks.check_sales_consistency(_silver(spark, source_dir))


def check_birth_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implausible birth dates."""
    return checks.check_birth_date_range(_silver(spark, source_dir), REPORT_DATE)


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated dimension keys."""
    return checks.check_unique_key(_star(spark, source_dir))


def check_orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines missing a dimension."""
    return checks.check_orphan_facts(_star(spark, source_dir))


def check_product_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions ending before they start."""
    return checks.check_product_validity(_silver(spark, source_dir))


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per check."""
    return checks.quality_summary(_checks(spark, source_dir))


# Loads and profiles.


def _warehouse(spark: SparkSession) -> warehouse.Warehouse:
    """The warehouse under the session's shared folder, published as ``bronze``, ``silver`` and ``gold``."""
    return warehouse.Warehouse(spark, f"{shared_dir(spark)}/starmart/warehouse")


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six extracts into the bronze layer; one audit row per table."""
    return warehouse.load_bronze(_warehouse(spark), source_dir)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze, then cleanse it into silver; the silver audit rows."""
    target = _warehouse(spark)
    warehouse.load_bronze(target, source_dir)
    return warehouse.load_silver(target, REPORT_DATE)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole load from extracts to the published star and reports; all audit rows."""
    return warehouse.build_warehouse(_warehouse(spark), source_dir, REPORT_DATE)


def gold_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then list what its gold columns hold."""
    target = _warehouse(spark)
    warehouse.build_warehouse(target, source_dir, REPORT_DATE)
    return catalog.gold_catalog(spark, {table: target.table_name("gold", table) for table in warehouse.GOLD_TABLES})


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a warehouse of its own, list its tables with row counts, and take it out of the catalog."""
    root = new_work_dir(spark, "warehouse")
    run = root.rpartition("-")[2]
    target = warehouse.Warehouse(spark, root, {layer: f"{layer}_{run}" for layer in warehouse.LAYERS})
    warehouse.build_warehouse(target, source_dir, REPORT_DATE)
    inventory = materialize(warehouse.table_inventory(target), "table-inventory")
    target.drop_layers()
    return inventory


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the raw sales extract."""
    return warehouse.column_profile(_raw_sales(spark, source_dir))


# Estimates, clusters and forecasts.


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated buying customers per month."""
    return estimates.approx_distinct_customers_by_month(_star(spark, source_dir).fact_sales)


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of order value."""
    return estimates.order_value_quantiles(_star(spark, source_dir).fact_sales)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers on a large share of sales lines, from one pass over the lines."""
    return estimates.approx_top_products(_silver(spark, source_dir)["crm_sales_details"])


def customer_rfm_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers grouped by recency, frequency and spend."""
    return models.customer_rfm_clusters(_star(spark, source_dir).fact_sales, REPORT_DATE)


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next three months of sales per category."""
    star = _star(spark, source_dir)
    return models.monthly_sales_forecast(star.fact_sales, star.dim_products)


def category_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per category against the previous year."""
    star = _star(spark, source_dir)
    return trends.year_over_year(star.fact_sales, star.dim_products, "category")


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipping and to due date, and late lines, per order month."""
    return trends.shipping_lead_times(_star(spark, source_dir).fact_sales)


def customer_country_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of every customer and country against the previous year and month."""
    return trends.customer_country_performance(_star(spark, source_dir).fact_sales)


# Customer value, product costs and margins.


def _raw_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, extract_path(source_dir, "crm_prd_info"), CRM_PRD_INFO)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projected value of every buying customer."""
    star = _star(spark, source_dir)
    return value.customer_lifetime_value(star.fact_sales, star.dim_customers)


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose cost differs from the version before."""
    return value.product_price_changes(_raw_products(spark, source_dir))


def product_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales, cost and margin per product number."""
    sales = silver_plans.silver_sales(_raw_sales(spark, source_dir))
    return value.product_margins(sales, _raw_products(spark, source_dir))


# Deliveries of sales lines, and what customers buy together.


def _deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, extract_path(source_dir, "crm_sales_deliveries"), CRM_SALES_DELIVERIES)


def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the sales fact, then apply every delivery of new, corrected and deleted lines to it."""
    star = _star(spark, source_dir)
    location = new_work_dir(spark, "sales-feed")
    run = location.rpartition("-")[2]
    feed = SalesFeed(spark, f"fact_sales_{run}", f"sales_line_versions_{run}", location, star.products, star.customers)
    feed.publish_initial(star.fact_sales)
    feed.apply_pending(_deliveries(spark, source_dir))
    return feed.read()


def late_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every delivery that arrived after lines with newer order dates."""
    return deliveries.late_sales_lines(_deliveries(spark, source_dir))


def reconcile_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lines or amounts differ between extract, silver and fact."""
    return deliveries.reconcile_sales(_raw_sales(spark, source_dir), _star(spark, source_dir).fact_sales)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often in the same order, per product."""
    return baskets.products_bought_together(_raw_sales(spark, source_dir))


# What customers do next, and who they are.


def _raw_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, extract_path(source_dir, "crm_cust_info"), CRM_CUST_INFO)


def next_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products that most customers buy in their next order, per product."""
    return baskets.next_purchases(_raw_sales(spark, source_dir), _raw_customers(spark, source_dir))


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that probably belong to one person."""
    demographics = _silver(spark, source_dir)["erp_cust_az12"]
    return identity.duplicate_customers(_raw_customers(spark, source_dir), demographics)


def repurchase_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer is to order again within 180 days."""
    sales = _silver(spark, source_dir)["crm_sales_details"]
    lines = sales.select(
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
    ).filter("order_date IS NOT NULL")
    known = _raw_customers(spark, source_dir).select(F.col("cst_id").alias("customer_id")).filter("customer_id IS NOT NULL")
    return models.repurchase_scores(lines.join(known.distinct(), "customer_id", "left_semi"), SCORING_DATE)
