"""Declared schemas of the six raw extracts (bronze) and their silver forms.

Extract columns bind by position, so the order here is the order in the files.
Integer columns are ``bigint`` so that sums and products never overflow.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRM_CUST_INFO = _schema(
    ("cst_id", LongType()),
    ("cst_key", StringType()),
    ("cst_firstname", StringType()),
    ("cst_lastname", StringType()),
    ("cst_marital_status", StringType()),
    ("cst_gndr", StringType()),
    ("cst_create_date", DateType()),
)

CRM_PRD_INFO = _schema(
    ("prd_id", LongType()),
    ("prd_key", StringType()),
    ("prd_nm", StringType()),
    ("prd_cost", LongType()),
    ("prd_line", StringType()),
    ("prd_start_dt", TimestampNTZType()),
    ("prd_end_dt", TimestampNTZType()),
)

CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", StringType()),
    ("sls_prd_key", StringType()),
    ("sls_cust_id", LongType()),
    ("sls_order_dt", LongType()),
    ("sls_ship_dt", LongType()),
    ("sls_due_dt", LongType()),
    ("sls_sales", LongType()),
    ("sls_quantity", LongType()),
    ("sls_price", LongType()),
)

# Sales lines as a feed of dated deliveries: new lines, corrections and deletions.
CRM_SALES_DELIVERIES = StructType(
    [
        *_schema(
            ("dlv_date", DateType()),
            ("line_id", LongType()),
            ("line_version", LongType()),
            ("is_deleted", BooleanType()),
        ).fields,
        *CRM_SALES_DETAILS.fields,
    ]
)

# What users did in the web shop.
EVENTS = _schema(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("value", DoubleType()),
    ("props", StringType()),
)

ERP_CUST_AZ12 = _schema(
    ("cid", StringType()),
    ("bdate", DateType()),
    ("gen", StringType()),
)

ERP_LOC_A101 = _schema(
    ("cid", StringType()),
    ("cntry", StringType()),
)

ERP_PX_CAT_G1V2 = _schema(
    ("id", StringType()),
    ("cat", StringType()),
    ("subcat", StringType()),
    ("maintenance", StringType()),
)

# Extract name -> declared schema, in load order.
EXTRACTS: dict[str, StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

# Column stamped on every silver row with the time of the load.
LOAD_TIME_COLUMN = "dwh_create_date"
