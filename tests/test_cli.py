"""The command line lists every job and runs one."""

from __future__ import annotations

from starmart import __main__ as cli
from starmart import jobs


def test_every_job_is_listed():
    names = cli.job_names()
    assert "customer_report" in names and "build_warehouse" in names
    assert all(callable(getattr(jobs, name)) for name in names)
    assert "load" not in names and "forget_loads" not in names


def test_query_writes_its_result(spark, sf0001, scratch):
    out = f"{scratch}/result"
    assert cli.main(["query", "revenue_by_category", "--source", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.revenue_by_category(spark, sf0001).count()
