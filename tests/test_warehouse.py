"""Loads: CSV round trips keep spaces, reruns are idempotent, failures keep old data."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from starmart import jobs
from starmart.plans import warehouse
from starmart.plans.catalog import gold_catalog
from starmart.schemas import EXTRACTS
from starmart.sources.extracts import extract_path, read_extract, write_csv_extract
from tests.helpers import same_bag

AS_OF = dt.date(2026, 1, 1)


def _warehouse(spark, scratch):
    suffix = uuid.uuid4().hex[:8]
    return warehouse.Warehouse(spark, f"{scratch}/wh", {layer: f"{layer}_{suffix}" for layer in warehouse.LAYERS})


def _csv_sources(spark, sf0001, folder):
    for name, schema in EXTRACTS.items():
        write_csv_extract(read_extract(spark, extract_path(sf0001, name), schema), extract_path(folder, name, "csv"))


def test_csv_round_trip_keeps_every_value(spark, sf0001, scratch):
    # Unquoted CSV cannot tell empty text from NULL; empty fields read as NULL.
    # Every other value, surrounding spaces included, comes back unchanged.
    folder = f"{scratch}/csv"
    _csv_sources(spark, sf0001, folder)
    for name, schema in EXTRACTS.items():
        original = [tuple(None if v == "" else v for v in r) for r in read_extract(spark, extract_path(sf0001, name), schema).collect()]
        back = read_extract(spark, extract_path(folder, name, "csv"), schema, "csv").collect()
        assert same_bag(original, back), name
    spaced = read_extract(spark, extract_path(folder, "crm_cust_info", "csv"), EXTRACTS["crm_cust_info"], "csv")
    assert spaced.filter("cst_lastname like '% '").count() > 0


def test_build_is_complete_and_idempotent(spark, sf0001, scratch):
    wh = _warehouse(spark, scratch)
    first = {(r.layer, r.table_name): (r.rows_written, r.status) for r in warehouse.build_warehouse(wh, sf0001, AS_OF).collect()}
    assert len(first) == 17 and all(status == "ok" for _, status in first.values())
    fact_before = wh.table("gold", "fact_sales").collect()
    second = {(r.layer, r.table_name): (r.rows_written, r.status) for r in warehouse.build_warehouse(wh, sf0001, AS_OF).collect()}
    assert first == second
    assert same_bag(fact_before, wh.table("gold", "fact_sales").collect())
    inventory = {(r.table_schema, r.table_name): r.row_count for r in warehouse.table_inventory(wh).collect()}
    assert inventory == {k: v[0] for k, v in first.items()}
    audit = warehouse.load_audit(wh)
    assert audit.count() == 34 and audit.filter("seconds is null").count() == 0
    assert audit.select("run_id").distinct().count() == 2


def test_failed_table_keeps_previous_contents(spark, sf0001, scratch):
    wh = _warehouse(spark, scratch)
    warehouse.load_bronze(wh, sf0001)
    before = wh.table("bronze", "crm_cust_info").count()
    with pytest.raises(warehouse.LoadError):
        warehouse.load_bronze(wh, f"{scratch}/no-such-folder")
    assert wh.table("bronze", "crm_cust_info").count() == before
    failed = spark.read.parquet(f"{wh.root}/_audit").filter("status = 'failed'").collect()
    assert {r.table_name for r in failed} == set(EXTRACTS) and all(r.error for r in failed)


def test_column_profile_measures_text_forms(spark):
    df = spark.createDataFrame([("ab ", 5), (None, -12), ("c", None)], "s string, n long")
    got = [tuple(r) for r in warehouse.column_profile(df).collect()]
    assert got == [(1, "s", "string", "YES", 3, 1), (2, "n", "bigint", "YES", 3, 1)]


def test_failure_in_the_middle_stops_publishing_there(spark, sf0001, scratch):
    wh = _warehouse(spark, scratch)
    warehouse.load_bronze(wh, sf0001)
    before = {name: wh.table("bronze", name).count() for name in EXTRACTS}
    # A made-up delivery: customers cut to ten rows, sales with a wrong column count.
    broken = f"{scratch}/broken"
    for name, schema in EXTRACTS.items():
        df = read_extract(spark, extract_path(sf0001, name), schema)
        if name == "crm_cust_info":
            df = df.limit(10)
        if name == "crm_sales_details":
            df = df.select("sls_ord_num", "sls_prd_key")
        df.write.parquet(extract_path(broken, name))
    with pytest.raises(warehouse.LoadError, match="crm_sales_details"):
        warehouse.load_bronze(wh, broken)
    after = {name: wh.table("bronze", name).count() for name in EXTRACTS}
    assert after["crm_cust_info"] == 10
    assert {k: v for k, v in after.items() if k != "crm_cust_info"} == {k: v for k, v in before.items() if k != "crm_cust_info"}


def test_failed_build_keeps_every_table(spark, sf0001, scratch):
    wh = _warehouse(spark, scratch)
    warehouse.build_warehouse(wh, sf0001, AS_OF)
    before = {(r.table_schema, r.table_name): r.row_count for r in warehouse.table_inventory(wh).collect()}
    # A made-up delivery whose customer master is cut to ten rows and whose
    # category lookup lost a column, so the bronze load fails after customers.
    broken = f"{scratch}/broken-build"
    for name, schema in EXTRACTS.items():
        df = read_extract(spark, extract_path(sf0001, name), schema)
        if name == "crm_cust_info":
            df = df.limit(10)
        if name == "erp_px_cat_g1v2":
            df = df.select("id", "cat")
        df.write.parquet(extract_path(broken, name))
    with pytest.raises(warehouse.LoadError, match="erp_px_cat_g1v2"):
        warehouse.build_warehouse(wh, broken, AS_OF)
    after = {(r.table_schema, r.table_name): r.row_count for r in warehouse.table_inventory(wh).collect()}
    assert after == before
    statuses = {r.status for r in warehouse.load_audit(wh).filter("status != 'ok'").collect()}
    assert statuses == {"failed", "discarded"}


def test_build_from_csv_extracts_writes_the_same_rows(spark, sf0001, scratch):
    folder = f"{scratch}/csv-extracts"
    _csv_sources(spark, sf0001, folder)
    from_parquet = {(r.layer, r.table_name): r.rows_written for r in warehouse.build_warehouse(_warehouse(spark, scratch), sf0001, AS_OF).collect()}
    from_csv = {
        (r.layer, r.table_name): r.rows_written
        for r in warehouse.build_warehouse(_warehouse(spark, f"{scratch}/c"), folder, AS_OF, fmt="csv").collect()
    }
    assert from_csv == from_parquet


def _locations(wh) -> dict[tuple[str, str], str | None]:
    tables = [("bronze", n) for n in EXTRACTS] + [("gold", n) for n in warehouse.GOLD_TABLES]
    return {table: wh.location(*table) for table in tables}


def test_failed_publish_restores_every_table(spark, sf0001, scratch, monkeypatch):
    wh = _warehouse(spark, scratch)
    warehouse.build_warehouse(wh, sf0001, AS_OF)
    before = _locations(wh)
    publish = warehouse.Warehouse.publish

    def fails_for_the_new_fact(self, layer, table, path):
        if table == "fact_sales" and path != before["gold", "fact_sales"]:
            raise OSError("x" * 3000)
        publish(self, layer, table, path)

    monkeypatch.setattr(warehouse.Warehouse, "publish", fails_for_the_new_fact)
    with pytest.raises(warehouse.LoadError, match="fact_sales"):
        warehouse.build_warehouse(wh, sf0001, AS_OF)
    assert _locations(wh) == before
    failed = warehouse.load_audit(wh).filter("status = 'failed'").collect()
    assert [r.table_name for r in failed] == ["fact_sales"] and "x" * 3000 in failed[0].error


def test_a_table_that_cannot_be_restored_does_not_keep_others_from_it(spark, sf0001, scratch, monkeypatch):
    wh = _warehouse(spark, scratch)
    warehouse.build_warehouse(wh, sf0001, AS_OF)
    before = _locations(wh)
    publish = warehouse.Warehouse.publish

    def fails(self, layer, table, path):
        is_new = path != before.get((layer, table))
        if (table == "customer_report" and is_new) or (table == "dim_products" and not is_new):
            raise OSError(f"no access to {table}")
        publish(self, layer, table, path)

    monkeypatch.setattr(warehouse.Warehouse, "publish", fails)
    with pytest.raises(warehouse.LoadError, match="customer_report"):
        warehouse.build_warehouse(wh, sf0001, AS_OF)
    moved = {table for table, path in _locations(wh).items() if path != before[table]}
    assert moved == {("gold", "dim_products")}
    failed = {r.table_name: r.error for r in warehouse.load_audit(wh).filter("status = 'failed'").collect()}
    assert set(failed) == {"customer_report", "dim_products"}
    assert before["gold", "dim_products"] in failed["dim_products"]


def test_gold_columns_stay_described_when_the_warehouse_is_rebuilt(spark, sf0001, scratch):
    wh = _warehouse(spark, scratch)
    tables = {table: wh.table_name("gold", table) for table in warehouse.GOLD_TABLES}
    for _ in range(2):
        warehouse.build_warehouse(wh, sf0001, AS_OF)
        rows = gold_catalog(spark, tables).collect()
        assert len(rows) == 64
        assert [(r.table_name, r.column_name) for r in rows] == [(t, c) for t in tables for c in wh.table("gold", t).columns]
        assert all(len(r.description) > len(r.column_name) for r in rows)
        # A table published without descriptions gets them with the next load.
        spark.sql(f"ALTER TABLE {tables['fact_sales']} ALTER COLUMN price COMMENT 'x'")


def test_failed_numbering_is_audited(spark, sf0001, scratch, monkeypatch):
    wh = _warehouse(spark, scratch)

    def fails(silver):
        raise ValueError("no keys")

    monkeypatch.setattr(warehouse, "build_star", fails)
    with pytest.raises(warehouse.LoadError, match="no keys"):
        warehouse.build_warehouse(wh, sf0001, AS_OF)
    statuses = [r.status for r in warehouse.load_audit(wh).collect()]
    assert statuses.count("failed") == 1 and statuses.count("discarded") == 12
    assert set(_locations(wh).values()) == {None}


def test_jobs_publish_by_name_and_see_new_extracts(spark, sf0001, scratch):
    own = f"{scratch}/own"
    for name, schema in EXTRACTS.items():
        read_extract(spark, extract_path(sf0001, name), schema).write.parquet(extract_path(own, name))
    first = jobs.order_count(spark, own).first()[0]
    written = {r.table_name: r.rows_written for r in jobs.load_bronze(spark, own).collect()}
    assert {name: spark.table(f"bronze.{name}").count() for name in EXTRACTS} == written
    # The sales extract is replaced by a hundred of its lines.
    lines = read_extract(spark, extract_path(sf0001, "crm_sales_details"), EXTRACTS["crm_sales_details"]).limit(100)
    lines.write.mode("overwrite").parquet(extract_path(own, "crm_sales_details"))
    assert jobs.order_count(spark, own).first()[0] < first
    assert jobs.order_line_count(spark, own).first()[0] <= 100
