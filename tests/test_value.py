"""Hand-derived expected values of period comparisons, customer value, price changes and margins."""

from __future__ import annotations

import datetime as dt

from starmart.plans import trends, value
from starmart.schemas import CRM_PRD_INFO

D = dt.date


def _version(key, cost, *start):
    return (1, key, "n", cost, "M", dt.datetime(*start), None)


def test_customers_and_countries_against_the_period_before(spark):
    rows = [
        (1, "DE", D(2020, 12, 5), 10), (1, "DE", D(2021, 1, 7), 4), (1, "DE", D(2021, 3, 1), 9),
        (2, "DE", D(2021, 1, 7), 6), (None, None, D(2021, 1, 1), None), (1, "DE", None, 100),
    ]
    fact = spark.createDataFrame(rows, "customer_key long, country string, order_date date, sales_amount long")
    got = {tuple(r[:4]): tuple(r[4:]) for r in trends.customer_country_performance(fact).collect()}
    assert len(got) == 16
    assert got["customer", "1", "year", D(2021, 1, 1)] == (13, 10, 3, "Increase")
    assert got["customer", "1", "month", D(2021, 1, 1)] == (4, 10, -6, "Decrease")
    assert got["customer", "1", "month", D(2021, 3, 1)] == (9, None, None, None)
    assert got["country", "DE", "month", D(2021, 1, 1)] == (10, 10, 0, "No Change")
    assert got["country", None, "year", D(2021, 1, 1)] == (None, None, None, None)


def test_lifetime_value(spark):
    rows = [
        (1, "A", D(2020, 1, 31), 30), (1, "A", D(2020, 1, 31), 30), (1, "B", D(2020, 4, 1), 40),
        (2, "C", D(2020, 5, 5), None), (3, "D", None, 5), (None, "E", D(2020, 5, 5), 5),
    ]
    fact = spark.createDataFrame(rows, "customer_key long, order_number string, order_date date, sales_amount long")
    cust = spark.createDataFrame([(1, "CU1"), (2, "CU2"), (3, "CU3")], "customer_key long, customer_number string")
    got = [tuple(r) for r in value.customer_lifetime_value(fact, cust).collect()]
    assert got == [(1, "CU1", 2, 100, 2, 4, 50.0, 1.0, 200.0), (2, "CU2", 1, None, 1, 1, None, 1.0, None)]


def test_price_changes_skip_versions_without_cost(spark):
    key = "AB-CD-X"
    versions = [
        _version(key, 5, 2020, 1, 1), _version(key, 5, 2020, 1, 1), _version(key, None, 2021, 1, 1),
        _version(key, 7, 2022, 1, 1), _version(key, 7, 2023, 1, 1), _version("AB-CD-Y", 1, 2023, 1, 1),
    ]
    got = value.product_price_changes(spark.createDataFrame(versions, CRM_PRD_INFO)).collect()
    assert [tuple(r) for r in got] == [(key, dt.datetime(2022, 1, 1), 5, 7, 2)]


def test_margins_use_the_cost_of_the_order_date(spark):
    versions = [
        _version("AB-CD-X1", 5, 2020, 1, 1), _version("EF-GH-X1", 6, 2020, 1, 1), _version("AB-CD-X1", 8, 2020, 7, 1),
        _version("AB-CD-X1", None, 2020, 8, 1),
    ]
    lines = [
        ("x1 ", D(2020, 6, 30), 20, 2), ("X1", D(2020, 7, 1), 10, 1), ("X1", D(2020, 9, 1), 10, 1), ("X1", D(2020, 9, 1), None, 1),
        ("X1", D(2019, 9, 1), 10, 1), (None, D(2020, 1, 1), 3, 1), ("X1", None, 3, 1),
    ]
    sales = spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_sales long, sls_quantity long")
    got = {tuple(r[:2]): tuple(r[2:]) for r in value.product_margins(sales, spark.createDataFrame(versions, CRM_PRD_INFO)).collect()}
    assert got == {
        ("X1", 2020): (1, 40, 28, 12, 30.0),
        ("X1", 2019): (1, None, None, None, None),
        (None, 2020): (1, None, None, None, None),
    }
