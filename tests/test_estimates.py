"""Estimators stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import estimates


def test_distinct_customers_within_five_percent(spark, sf001):
    approx = {r.period: r.approx_customers for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    exact = {r.period: r.total_customers for r in jobs.sales_by_month(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for period, count in exact.items():
        assert abs(approx[period] - count) <= 0.05 * count


def test_order_value_quantiles_are_actual_values_within_rank_error(spark, sf001):
    values = sorted(r.order_value for r in estimates.order_values(jobs.fact_sales(spark, sf001)).collect())
    n = len(values)
    for row in jobs.order_value_quantiles(spark, sf001).collect():
        assert row.order_value in set(values)
        lowest = values.index(row.order_value)
        highest = n - 1 - values[::-1].index(row.order_value)
        target = row.q * n
        assert lowest - 0.01 * n <= target <= highest + 1 + 0.01 * n


def test_top_products_match_exact_shares(spark, sf001):
    lines = jobs.silver_sales(spark, sf001).filter(F.col("sls_prd_key").isNotNull())
    keyed = lines.select(F.upper(F.rtrim("sls_prd_key")).alias("p"))
    n = keyed.count()
    exact = {r.p: r["count"] for r in keyed.groupBy("p").count().collect()}
    found = {r.product_number: r.est_lines for r in jobs.approx_top_products(spark, sf001).collect()}
    for product, count in exact.items():
        if count >= 0.02 * n:
            assert product in found
        if count < 0.01 * n:
            assert product not in found
    for product, est in found.items():
        assert abs(est - exact[product]) <= 0.005 * n


def test_top_products_are_counted_exactly(spark):
    # Made-up product numbers: two frequent ones, one just below 2% of all lines, many rare ones.
    values = ["hot"] * 3000 + ["Warm "] * 100 + ["warm"] * 100 + ["edge"] * 190 + [f"r{i}" for i in range(6610)]
    lines = spark.createDataFrame([(v,) for v in values] + [(None,)] * 50, "sls_prd_key string")
    found = {r.product_number: r.est_lines for r in estimates.approx_top_products(lines).collect()}
    assert found == {"HOT": 3000, "WARM": 200}
