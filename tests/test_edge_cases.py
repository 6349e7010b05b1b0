"""Hand-derived expected values for the cleansing rules, the star and the reports."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.functions.codes import CRM_GENDER, ERP_GENDER
from starmart.operators.cleanse import conform_keys, decode, normalized_country, repair_sales, split_product_key
from starmart.plans import explore, reports
from starmart.plans.gold import dim_customers, preferred
from starmart.plans.silver import silver_customers, silver_demographics, silver_products
from starmart.schemas import CRM_CUST_INFO, CRM_PRD_INFO, ERP_CUST_AZ12

D = dt.date
AS_OF = D(2002, 1, 1)

REPAIRS = [
    # raw sales, quantity, raw price -> sales, price
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((21, 2, 10), (20, 10)),
    ((21, 2, None), (21, 10)),
    ((20, 2, -10), (20, 10)),
    ((50, 2, -10), (20, 25)),
    ((20, 2, 0), (0, 10)),
    ((None, 2, -10), (20, None)),
    ((None, 2, None), (None, None)),
    ((20, 0, None), (20, None)),
    ((-7, 2, None), (None, -3)),
]


@pytest.mark.parametrize("raw, repaired", REPAIRS)
def test_sales_repair(spark, raw, repaired):
    df = spark.createDataFrame([raw], "s long, q long, p long")
    row = repair_sales(df, "s", "q", "p").first()
    assert (row.s, row.p) == repaired


def test_newest_record_ignores_missing_ids_and_dates(spark):
    rows = [
        (1, "K", "a", "b", "S", "F", D(2020, 1, 1)),
        (1, "K", "a", "b", "S", "F", D(2020, 1, 5)),
        (1, "K", "a", "b", "S", "F", None),
        (None, "K", "a", "b", "S", "F", D(2021, 1, 1)),
    ]
    got = silver_customers(spark.createDataFrame(rows, CRM_CUST_INFO)).collect()
    assert [(r.cst_id, r.cst_create_date) for r in got] == [(1, D(2020, 1, 5))]


def test_gender_and_country_codes(spark):
    crm = spark.createDataFrame([(" f",), ("Male",), (None,)], "c string")
    assert [r[0] for r in crm.select(decode("c", CRM_GENDER)).collect()] == ["Female", "n/a", "n/a"]
    erp = spark.createDataFrame([("male ",), ("",)], "c string")
    assert [r[0] for r in erp.select(decode("c", ERP_GENDER)).collect()] == ["Male", "n/a"]
    countries = spark.createDataFrame([(" USA",), ("",), (" ",), (None,), (" Peru ",)], "c string")
    assert [r[0] for r in countries.select(normalized_country("c")).collect()] == ["United States", "n/a", "n/a", "n/a", "Peru"]


def test_product_key_split_and_versions(spark):
    keys = spark.createDataFrame([("AB-CD-XY-1",), ("AB-CD",)], "prd_key string")
    assert [tuple(r) for r in split_product_key(keys).select("cat_id", "prd_key").collect()] == [("AB_CD", "XY-1"), ("AB_CD", "")]
    versions = [
        (1, "AA-01-X", "n", 1, "M", dt.datetime(2019, 3, 1), None),
        (2, "AA-01-X", "n", 1, "M", dt.datetime(2020, 3, 1), None),
        (3, "BB-02-X", "n", 1, "M", dt.datetime(2020, 3, 1), None),
    ]
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_end_dt) for r in silver_products(spark.createDataFrame(versions, CRM_PRD_INFO)).collect()}
    assert got == {1: ("AA_01", "X", D(2020, 2, 29)), 2: ("AA_01", "X", None), 3: ("BB_02", "X", None)}


def test_erp_ids_and_future_birth_dates(spark):
    ids = spark.createDataFrame([("NASAW1",), ("AWNAS1",)], "cid string")
    assert [r.cid for r in conform_keys(ids, "cid", prefix="NAS").collect()] == ["AW1", "AWNAS1"]
    hyphens = spark.createDataFrame([("AW-0-1",)], "cid string")
    assert [r.cid for r in conform_keys(hyphens, "cid", drop="-").collect()] == ["AW01"]
    births = spark.createDataFrame([("A", AS_OF, "M"), ("B", AS_OF + dt.timedelta(days=1), "M")], ERP_CUST_AZ12)
    assert [r.bdate for r in silver_demographics(births, AS_OF).collect()] == [AS_OF, None]


def test_gender_preference(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "crm string, erp string")
    assert [r[0] for r in df.select(preferred("crm", "erp")).collect()] == ["Male", "Female", "n/a"]


def test_mean_price_and_rank_ties(spark):
    prices = spark.createDataFrame([(1,), (2,), (None,)], "price long")
    assert explore.average_price(prices).first().avg_price == 1
    revenues = [9, 8, 7, 6, 5, 5, 4]
    prod = spark.createDataFrame([(i, f"p{i}") for i in range(len(revenues))], "product_key long, product_name string")
    fact = spark.createDataFrame([(i, r) for i, r in enumerate(revenues)], "product_key long, sales_amount long")
    assert explore.ranked_products(fact, prod).count() == 6
    assert explore.top_products(fact, prod).count() == 5


def _report_fact(spark, rows):
    schema = "order_number string, product_key long, customer_key long, order_date date, sales_amount long, quantity long"
    return spark.createDataFrame(rows, schema)


def test_customer_report_rules(spark):
    cust = spark.createDataFrame(
        [(k, f"CU{k}", "F", "L", "DE", "Single", D(1982, 12, 31)) for k in range(1, 6)],
        "customer_key long, customer_number string, first_name string, last_name string, country string, "
        "marital_status string, birth_date date",
    )
    fact = _report_fact(
        spark,
        [
            ("A", 1, 1, D(2001, 1, 31), 10, 1), ("B", 1, 1, D(2001, 2, 1), 10, 1),
            ("C", 1, 2, D(2000, 1, 1), 5001, 1), ("D", 1, 2, D(2001, 1, 1), 0, 1),
            ("E", 1, 3, D(2000, 1, 1), 5000, 1), ("F", 1, 3, D(2001, 1, 1), 0, 1),
            ("G", 1, 4, D(2000, 1, 1), 9999, 1), ("H", 1, 4, D(2000, 12, 1), 0, 1),
            ("I", 1, 5, D(2000, 1, 1), None, 1), ("J", 1, 5, D(2001, 1, 1), None, 1),
            ("K", 1, None, D(2001, 6, 1), 7, 1),
        ],
    )
    got = {r.customer_key: r for r in reports.customer_report(fact, cust, AS_OF).collect()}
    assert got[1].lifespan == 1 and got[1].age == 20 and got[1].age_group == "20-29"
    assert [got[k].customer_segment for k in (2, 3, 4, 5)] == ["VIP", "Regular", "New", "New"]
    assert (got[None].customer_name, got[None].age_group) == (" ", "50 and above")


def test_product_report_rules(spark):
    prod = spark.createDataFrame(
        [(k, f"p{k}", "c", "s", 1) for k in range(1, 6)],
        "product_key long, product_name string, category string, subcategory string, cost long",
    )
    fact = _report_fact(
        spark,
        [
            ("A", 1, 1, D(2001, 1, 1), 50001, 1), ("B", 2, 1, D(2001, 1, 1), 50000, 1),
            ("C", 3, 1, D(2001, 1, 1), 10000, 1), ("D", 4, 1, D(2001, 1, 1), 9999, 1),
            ("E", 5, 1, D(2001, 1, 1), 10, 1), ("F", 5, 1, D(2001, 1, 1), 10, 4), ("G", 5, 1, D(2001, 1, 1), 5, 0),
        ],
    )
    got = {r.product_key: r for r in reports.product_report(fact, prod, AS_OF).collect()}
    assert [got[k].product_segment for k in (1, 2, 3, 4)] == ["High-Performer", "Mid-Range", "Mid-Range", "Low-Performer"]
    assert got[5].avg_selling_price == 6.3


def test_repeated_erp_ids_give_two_dimension_rows(spark):
    customers = silver_customers(spark.createDataFrame([(1, "CU1", "a", "b", "S", "F", D(2020, 1, 1))], CRM_CUST_INFO))
    demographics = spark.createDataFrame([("CU1", D(1990, 1, 1), "Female"), ("CU1", D(1991, 1, 1), "Female")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("CU1", "Germany")], "cid string, cntry string")
    dim = dim_customers(customers, demographics, locations).df.collect()
    assert sorted(r.customer_key for r in dim) == [1, 2]
    assert sorted(r.birth_date for r in dim) == [D(1990, 1, 1), D(1991, 1, 1)]


def test_versions_of_one_day_are_ordered_by_time(spark):
    def version(key, hour):
        return (key, "AB-CD-X", "n", 1, "M", dt.datetime(2020, 1, 5, hour), None)

    schema = "prd_id long, prd_key string, prd_nm string, prd_cost long, prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    got = silver_products(spark.createDataFrame([version(9, 8), version(1, 17)], schema)).collect()
    assert {r.prd_id: r.prd_end_dt for r in got} == {9: D(2020, 1, 4), 1: None}
    assert {r.prd_start_dt for r in got} == {D(2020, 1, 5)}
