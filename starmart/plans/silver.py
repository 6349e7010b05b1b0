"""Silver layer: the six cleansed tables, each built from its bronze table.

Columns not mentioned by a rule pass through unchanged.  Every silver table
ends with ``dwh_create_date``, the load time.  Only customers (one aggregation)
and products (aggregations plus a window over distinct start dates) shuffle;
the other four are single projections that keep the bronze partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE
from starmart.operators.cleanse import (
    conform_keys,
    decode_codes,
    fill_defaults,
    keep_latest,
    normalize_country,
    null_future_dates,
    parse_int_dates,
    repair_sales,
    split_product_key,
    stamp_load_time,
    trim_columns,
)
from starmart.operators.merge import read_merged, upsert_table
from starmart.operators.versioning import derive_validity

SILVER_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def cleanse_customers(customers: DataFrame) -> DataFrame:
    """Customer records with trimmed names and decoded marital status and gender; a projection."""
    trimmed = trim_columns(customers, ["cst_firstname", "cst_lastname"])
    return decode_codes(decode_codes(trimmed, "cst_marital_status", MARITAL_STATUS), "cst_gndr", CRM_GENDER)


def silver_customers(crm_cust_info: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Newest record per customer id; names trimmed; marital status and gender decoded.

    Rows without an id are dropped; a missing create date counts as oldest.
    The customer key passes unchanged.
    """
    latest = keep_latest(crm_cust_info, ["cst_id"], "cst_create_date")
    return stamp_load_time(cleanse_customers(latest), loaded_at or _now())


def silver_products(crm_prd_info: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Product versions with category id, product number, default cost, decoded line and validity.

    The end date ignores the raw end: it is the day before the next version of
    the same full raw key starts.  Versions that start on one day are ordered by
    their time of day.  The key is split after that.
    """
    versioned = derive_validity(crm_prd_info, key="prd_key", start="prd_start_dt", end="prd_end_dt")
    split = split_product_key(versioned, "prd_key", "cat_id")
    filled = fill_defaults(split, {"prd_cost": 0})
    decoded = decode_codes(filled, "prd_line", PRODUCT_LINE)
    cleansed = decoded.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("prd_end_dt").cast("date").alias("prd_end_dt"),
    )
    return stamp_load_time(cleansed, loaded_at or _now())


def cleanse_sales(crm_sales_details: DataFrame) -> DataFrame:
    """Sales lines with real dates and repaired amounts and prices; no line is dropped.

    Only projections, so it also runs unchanged on a stream of lines.
    """
    dated = parse_int_dates(crm_sales_details, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    return repair_sales(dated, "sls_sales", "sls_quantity", "sls_price")


def silver_sales(crm_sales_details: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleansed sales lines (see ``cleanse_sales``) stamped with the load time."""
    return stamp_load_time(cleanse_sales(crm_sales_details), loaded_at or _now())


def silver_demographics(erp_cust_az12: DataFrame, as_of: dt.date, loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP demographics: ``NAS`` prefix stripped, future birth dates cleared, gender decoded."""
    conformed = conform_keys(erp_cust_az12, "cid", prefix="NAS")
    dated = null_future_dates(conformed, "bdate", as_of)
    return stamp_load_time(decode_codes(dated, "gen", ERP_GENDER), loaded_at or _now())


def silver_locations(erp_loc_a101: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP locations: hyphens removed from ids, countries normalised."""
    conformed = conform_keys(erp_loc_a101, "cid", drop="-")
    return stamp_load_time(normalize_country(conformed, "cntry"), loaded_at or _now())


def silver_categories(erp_px_cat_g1v2: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The category lookup, unchanged."""
    return stamp_load_time(erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance"), loaded_at or _now())


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six silver tables from the bronze tables, stamped with one load time."""
    loaded_at = loaded_at or _now()
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"], loaded_at),
        "crm_prd_info": silver_products(bronze["crm_prd_info"], loaded_at),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"], loaded_at),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of, loaded_at),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"], loaded_at),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"], loaded_at),
    }


def upsert_customers(spark: SparkSession, table: str, location: str, batch: DataFrame) -> int:
    """Merge a batch of raw customer records into the silver customer table ``table``.

    The batch is cleansed like the full load; per customer id the record with
    the latest create date wins and a record never replaces a later one, so
    after all batches, in any order, the table equals a full load of all
    records.  Re-applying a batch changes nothing.  Returns the table's rows.
    """
    return upsert_table(spark, table, location, batch, silver_customers, ["cst_id"], "cst_create_date")


def read_upserted_customers(spark: SparkSession, table: str) -> DataFrame:
    """The silver customer table maintained by ``upsert_customers``."""
    return read_merged(spark, table)
