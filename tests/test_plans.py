"""Physical plans stay JVM-side, prune columns, and never window over raw lines in one task."""

from __future__ import annotations

import contextlib
import io
import re

from starmart import jobs
from starmart.plans import gold
from tests.helpers import bag_diff, same_bag

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_star_and_reports_run_without_python(spark, sf001):
    for name in ("fact_sales", "customer_report", "product_report", "key_metrics", "year_over_year", "quality_summary"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), name


def test_fact_broadcasts_measured_dimensions(spark, sf001):
    silver, star = jobs.load(spark, sf001)
    text = plan(gold.fact_sales(silver["crm_sales_details"], star.products, star.customers))
    assert text.count("BroadcastHashJoin") >= 2
    assert not any(node in text for node in PYTHON_NODES)


def test_order_count_reads_one_column(spark, sf001):
    text = plan(jobs.order_count(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(s == "sls_ord_num:string" for s in schemas)


def test_rank_filters_limit_each_partition_first(spark, sf001):
    assert "WindowGroupLimit" in plan(jobs.ranked_products(spark, sf001))
    assert "WindowGroupLimit" in plan(jobs.top_products_by_category(spark, sf001))


def test_top_k_is_distributed(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.top_products(spark, sf001))


def test_reports_aggregate_before_joining(spark, sf001):
    text = plan(jobs.customer_report(spark, sf001))
    assert "Window" not in text
    assert "SortMergeJoin" not in text


def test_fact_without_broadcast_splits_hot_keys_and_keeps_rows(spark, sf001):
    silver, star = jobs.load(spark, sf001)
    expected = star.fact_sales.collect()
    spark.conf.set("starmart.broadcast.maxBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = gold.fact_sales(silver["crm_sales_details"], star.products, star.customers)
        text = plan(shuffled)
        got = shuffled.collect()
    finally:
        spark.conf.unset("starmart.broadcast.maxBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Union" in text and "SortMergeJoin" in text
    assert same_bag(got, expected), bag_diff(got, expected)


def test_order_date_range_does_not_shuffle_lines(spark, sf0001):
    text = plan(jobs.order_date_range(spark, sf0001))
    assert "RoundRobinPartitioning" not in text
