"""Invariants that hold whatever the data: totals reconcile across layers and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import gold
from starmart.plans.silver import build_silver
from starmart.schemas import EXTRACTS

D = dt.date


def test_report_totals_equal_dated_fact_totals(spark, sf001):
    dated = jobs.fact_sales(spark, sf001).filter(F.col("order_date").isNotNull())
    want = dated.agg(F.sum("sales_amount"), F.sum("quantity")).first()
    for report in (jobs.customer_report(spark, sf001), jobs.product_report(spark, sf001)):
        got = report.agg(F.sum("total_sales"), F.sum("total_quantity")).first()
        assert tuple(got) == tuple(want)


def test_monthly_and_yearly_sales_add_up_to_dated_sales(spark, sf001):
    dated_total = jobs.fact_sales(spark, sf001).filter(F.col("order_date").isNotNull()).agg(F.sum("sales_amount")).first()[0]
    assert jobs.sales_by_month(spark, sf001).agg(F.sum("total_sales")).first()[0] == dated_total
    assert jobs.sales_by_year(spark, sf001).agg(F.sum("total_sales")).first()[0] == dated_total
    last = jobs.running_sales(spark, sf001).orderBy(F.col("period").desc()).first()
    assert last.running_sales == dated_total


def test_fact_has_one_row_per_line_when_natural_keys_are_unique(spark):
    # Made-up extracts with unique natural keys on both dimensions.
    bronze = {
        "crm_cust_info": spark.createDataFrame(
            [(1, "CU1", "a", "b", "S", "F", D(2020, 1, 1)), (2, "CU2", "c", "d", "M", "M", D(2020, 1, 1))], EXTRACTS["crm_cust_info"]
        ),
        "crm_prd_info": spark.createDataFrame(
            [(10, "AB-CD-P1", "p1", 5, "M", dt.datetime(2020, 1, 1), None), (11, "AB-CD-P2", "p2", 6, "R", dt.datetime(2020, 1, 1), None)],
            EXTRACTS["crm_prd_info"],
        ),
        "crm_sales_details": spark.createDataFrame(
            [("SO1", "P1", 1, 20240101, 20240102, 20240110, 5, 1, 5), ("SO1", "p2 ", 2, 20240101, 20240102, 20240110, 6, 1, 6),
             ("SO2", "P9", 9, 0, 20240102, 20240110, None, 1, 4)],
            EXTRACTS["crm_sales_details"],
        ),
        "erp_cust_az12": spark.createDataFrame([("NASCU1", D(1990, 1, 1), "F")], EXTRACTS["erp_cust_az12"]),
        "erp_loc_a101": spark.createDataFrame([("CU-1", "DE"), ("CU-2", "US")], EXTRACTS["erp_loc_a101"]),
        "erp_px_cat_g1v2": spark.createDataFrame([("AB_CD", "Cat", "Sub", "Yes")], EXTRACTS["erp_px_cat_g1v2"]),
    }
    silver = build_silver(bronze, D(2026, 1, 1))
    star = gold.build_star(silver)
    fact = star.fact_sales.collect()
    assert len(fact) == 3
    assert sorted((r.order_number, r.product_key is None, r.customer_key is None) for r in fact) == [
        ("SO1", False, False), ("SO1", False, False), ("SO2", True, True)
    ]
    assert sorted(r.customer_key for r in star.dim_customers.collect()) == [1, 2]


def test_quality_summary_counts_every_check(spark, sf001):
    summary = {r.check_name: (r.violations, r.passed) for r in jobs.quality_summary(spark, sf001).collect()}
    assert len(summary) == 10
    for name, (violations, passed) in summary.items():
        assert getattr(jobs, name)(spark, sf001).count() == violations
        assert passed == (violations == 0)
