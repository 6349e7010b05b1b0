"""Streaming jobs give the batch answer after stops and restarts, late lines included."""

from __future__ import annotations

import os
import time
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from starmart.plans.silver import cleanse_sales
from starmart.schemas import CRM_SALES_DETAILS
from starmart.sources.extracts import write_csv_extract
from starmart.streaming.daily_revenue import daily_revenue, read_daily_revenue, update_daily_revenue
from starmart.streaming.ingest import ingest_available, read_ingested, start_sales_ingest
from tests.helpers import bag_diff, same_bag

# Made-up sales lines: the last delivery holds a line for an old day, a repeated
# line, an impossible date and a zero quantity.
DELIVERIES = [
    [("SO1", "AB-1", 1, 20240101, 20240103, 20240110, 10, 1, 10), ("SO2", "AB-2", 2, 20240102, 20240104, 20240110, 5, 1, 5)],
    [("SO3", "AB-1", 1, 20240105, 20240106, 20240110, None, 2, 4), ("SO3", "AB-3", 1, 20240105, 20240106, 20240110, 9, 3, 3)],
    [
        ("SO0", "AB-1", 3, 20231231, 20240102, 20240110, 7, 1, 7),
        ("SO0", "AB-1", 3, 20231231, 20240102, 20240110, 7, 1, 7),
        ("SO9", "AB-2", 4, 20230231, 20240102, 20240110, 8, 0, 8),
    ],
]


def _deliver(spark, source, rows):
    spark.createDataFrame(rows, CRM_SALES_DETAILS).coalesce(1).write.mode("append").parquet(source)


def _all_lines(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], CRM_SALES_DETAILS)


def test_ingest_applies_every_line_once_across_restarts(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    for rows in DELIVERIES:
        _deliver(spark, source, rows)
        ingest_available(spark, source, table, checkpoint, max_files_per_trigger=1)
    ingest_available(spark, source, table, checkpoint)
    got = read_ingested(spark, table).drop("dwh_create_date").collect()
    want = cleanse_sales(_all_lines(spark)).collect()
    assert same_bag(got, want), bag_diff(got, want)
    assert read_ingested(spark, table).filter(F.col("dwh_create_date").isNull()).count() == 0


def test_daily_revenue_updates_old_days_and_resumes(spark, scratch):
    source, location, checkpoint = f"{scratch}/in", f"{scratch}/daily", f"{scratch}/cp"
    table = f"daily_{uuid.uuid4().hex[:8]}"
    for rows in DELIVERIES:
        _deliver(spark, source, rows)
        update_daily_revenue(spark, source, table, location, checkpoint, max_files_per_trigger=1)
    update_daily_revenue(spark, source, table, location, checkpoint)
    got = read_daily_revenue(spark, table).collect()
    want = daily_revenue(cleanse_sales(_all_lines(spark))).collect()
    assert same_bag(got, want), bag_diff(got, want)
    old_day = [r for r in got if str(r.order_date) == "2023-12-31"]
    assert [(r.total_sales, r.line_count) for r in old_day] == [(14, 2)]


def test_ingest_stopped_between_batches_resumes_exactly(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    for rows in DELIVERIES:
        _deliver(spark, source, rows)
    running = start_sales_ingest(spark, source, table, checkpoint, max_files_per_trigger=1, available_now=False)
    deadline = time.monotonic() + 120
    while not running.recentProgress and time.monotonic() < deadline:
        time.sleep(0.5)
    running.stop()
    ingest_available(spark, source, table, checkpoint)
    got = read_ingested(spark, table).drop("dwh_create_date").collect()
    want = cleanse_sales(_all_lines(spark)).collect()
    assert same_bag(got, want), bag_diff(got, want)


def test_files_older_than_those_ingested_still_count(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    _deliver(spark, source, DELIVERIES[0])
    ingest_available(spark, source, table, checkpoint)
    before = set(Path(source).glob("*.parquet"))
    _deliver(spark, source, DELIVERIES[1])
    month_ago = time.time() - 30 * 86_400
    for file in set(Path(source).glob("*.parquet")) - before:
        os.utime(file, (month_ago, month_ago))
    ingest_available(spark, source, table, checkpoint)
    assert read_ingested(spark, table).count() == len(DELIVERIES[0]) + len(DELIVERIES[1])


def test_ingest_reads_csv_deliveries(spark, scratch):
    table, checkpoint = f"{scratch}/table", f"{scratch}/cp"
    for i, rows in enumerate(DELIVERIES):
        write_csv_extract(spark.createDataFrame(rows, CRM_SALES_DETAILS).coalesce(1), f"{scratch}/in/delivery{i}")
    query = start_sales_ingest(spark, f"{scratch}/in/*/part-*.csv", table, checkpoint, fmt="csv")
    query.awaitTermination()
    got = read_ingested(spark, table).drop("dwh_create_date").collect()
    want = cleanse_sales(_all_lines(spark)).collect()
    assert same_bag(got, want), bag_diff(got, want)
