"""What every column of the published gold tables holds, as a data catalogue for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Stored with the columns whenever a gold table is published.
GOLD_COLUMNS: dict[str, dict[str, str]] = {
    "dim_customers": {
        "customer_key": "Number of this row, from 1; the sales fact refers to it. Valid for one load only.",
        "customer_id": "The CRM's whole-number id of the customer.",
        "customer_number": "Customer number that CRM and ERP share, such as CU0000011000.",
        "first_name": "First name from the CRM, without spaces at its ends.",
        "last_name": "Last name from the CRM, without spaces at its ends.",
        "country": "Country of residence from the ERP; n/a if it was blank, NULL if the ERP has no location.",
        "marital_status": "Single, Married or n/a.",
        "gender": "Male, Female or n/a; taken from the CRM, else from the ERP.",
        "birth_date": "Date of birth from the ERP; NULL if unknown or in the future.",
        "create_date": "Day on which the newest CRM record of the customer was created.",
    },
    "dim_products": {
        "product_key": "Number of this row, from 1; the sales fact refers to it. Valid for one load only.",
        "product_id": "The CRM's id of the product version now in force.",
        "product_number": "Product number as sales lines give it, without the category.",
        "product_name": "Name of the product as the CRM has it.",
        "category_id": "Id of the category in the lookup, two pairs of letters joined by an underscore.",
        "category": "Broad group the product belongs to; NULL if the lookup lacks the id.",
        "subcategory": "Narrower group within the category.",
        "maintenance": "Whether products of this subcategory need maintenance: Yes or No.",
        "cost": "Cost of one unit in whole currency units; 0 if the CRM has none.",
        "product_line": "Line the product is sold in: Mountain, Road, Touring, Other Sales or n/a.",
        "start_date": "First day on which this version of the product was in force.",
    },
    "fact_sales": {
        "order_number": "Number of the sales order the line belongs to, such as SO00012345.",
        "product_key": "The product sold, a row of dim_products; NULL if no product matches.",
        "customer_key": "The buyer, a row of dim_customers; NULL if no customer matches.",
        "country": "Country of the buyer when the fact was built.",
        "order_date": "Day of the order; NULL if the extract had no valid date.",
        "shipping_date": "Day on which the goods left the warehouse.",
        "due_date": "Day on which payment was due.",
        "sales_amount": "Amount of the line in whole currency units, repaired to quantity times price where it was wrong.",
        "quantity": "Number of units sold on the line.",
        "price": "Price of one unit in whole currency units, repaired where it was missing.",
    },
    "customer_report": {
        "customer_key": "The customer, a row of dim_customers; NULL gathers sales without a known customer.",
        "customer_number": "Customer number that CRM and ERP share.",
        "customer_name": "First and last name, joined by a space.",
        "country": "Country of residence.",
        "marital_status": "Single, Married or n/a.",
        "age": "Calendar years from the year of birth to that of the report.",
        "age_group": "Ten-year band that the age lies in, from Under 20 to 50 and above.",
        "customer_segment": "VIP (a year or more of orders, over 5000 spent), Regular (a year or more, less spent) or New.",
        "last_order_date": "Day of the customer's latest dated order.",
        "recency": "Months from the latest order to the report date.",
        "total_orders": "Number of different dated orders.",
        "total_sales": "All money spent in dated orders.",
        "total_quantity": "All units bought in dated orders.",
        "total_products": "Number of different products bought.",
        "lifespan": "Months between the first and the latest order.",
        "avg_order_value": "Money spent per order, cut to a whole number.",
        "avg_monthly_spend": "Money spent per month of the lifespan, or in all if it is under a month.",
    },
    "product_report": {
        "product_key": "The product, a row of dim_products; NULL gathers sales of unknown products.",
        "product_name": "Name of the product.",
        "category": "Broad group the product belongs to.",
        "subcategory": "Narrower group within the category.",
        "cost": "Cost of one unit in whole currency units.",
        "last_sale_date": "Day of the latest dated order with the product.",
        "recency_in_months": "Months from the latest sale to the report date.",
        "product_segment": "High-Performer (sales over 50000), Mid-Range (10000 or more) or Low-Performer.",
        "lifespan": "Months between the first and the latest sale.",
        "total_orders": "Number of different dated orders with the product.",
        "total_sales": "All revenue from dated orders.",
        "total_quantity": "All units sold in dated orders.",
        "total_customers": "Number of different customers who bought the product.",
        "avg_selling_price": "Mean amount per unit over the sales lines, to one decimal.",
        "avg_order_revenue": "Revenue per order, cut to a whole number.",
        "avg_monthly_revenue": "Revenue per month of the lifespan, or in all if it is under a month.",
    },
}


def column_list(df: DataFrame, descriptions: dict[str, str]) -> str:
    """The columns of ``df`` for CREATE TABLE, with their descriptions."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}{_comment(descriptions.get(f.name))}" for f in df.schema.fields)


def _comment(text: str | None) -> str:
    return " COMMENT '" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" if text else ""


def describe_columns(spark: SparkSession, table: str, descriptions: dict[str, str]) -> None:
    """Store the descriptions that the published ``table`` lacks or has in an older wording."""
    for field in spark.table(table).schema.fields:
        text = descriptions.get(field.name)
        if text and field.metadata.get("comment") != text:
            spark.sql(f"ALTER TABLE {table} ALTER COLUMN `{field.name}`{_comment(text)}")


def gold_catalog(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per column of the published ``tables`` (name to catalog name), as the catalog describes them."""
    rows = [
        (name, nth, column.name, column.dataType, column.description)
        for name, table in tables.items()
        for nth, column in enumerate(spark.catalog.listColumns(table), start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string, description string")
