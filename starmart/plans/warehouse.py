"""Loading the warehouse: bronze, silver and gold layers under one root folder.

Each table of a load is written to a new folder of its own
(``<root>/<layer>/<table>/run=<run id>``).  Only after the write has committed
is the table in the Spark catalog (database ``bronze``, ``silver`` or
``gold``) pointed at that folder.  A failed write therefore leaves the table
pointing at its previous contents; the failure is recorded and the load stops
with an error.  The full build publishes nothing until every layer is
written, and points all tables back if one of them cannot be published, so a
failure anywhere keeps all previous contents.  Reruns on the same input publish
the same rows.

Independent tables of a layer are written concurrently (separate Spark jobs
sharing the cluster) and published in load order.  Every write is audited:
layer, table, rows written (counted while writing, with an ``Observation``, so
no second pass), seconds, status and error.  The
audit rows are appended to ``<root>/_audit``.  Earlier run folders are kept;
removing them is left to the warehouse's retention policy.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from starmart.plans.catalog import GOLD_COLUMNS, column_list, describe_columns
from starmart.plans.gold import build_star
from starmart.plans.reports import customer_report, product_report
from starmart.plans.silver import SILVER_TABLES, build_silver
from starmart.schemas import EXTRACTS
from starmart.sources.extracts import extract_path, read_extract

LAYERS = ("bronze", "silver", "gold")
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales", "customer_report", "product_report")

AUDIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("layer", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("rows_written", LongType(), True),
        StructField("seconds", DoubleType(), True),
        StructField("status", StringType(), False),
        StructField("error", StringType(), True),
        StructField("finished_at", TimestampNTZType(), True),
    ]
)
RESULT_COLUMNS = ("layer", "table_name", "rows_written", "status")


class LoadError(RuntimeError):
    """A table of a load could not be written; earlier contents are kept."""


T = TypeVar("T")


def publish_table(spark: SparkSession, name: str, path: str, descriptions: dict[str, str] | None = None) -> None:
    """Point catalog table ``name`` at the Parquet files in ``path``, creating it on first use."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        describe_columns(spark, name, descriptions or {})
    else:
        columns = column_list(spark.read.parquet(path), descriptions or {})
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")


@dataclass
class Warehouse:
    """Where a warehouse lives: a root folder and the catalog database of each layer."""

    spark: SparkSession
    root: str
    databases: Mapping[str, str] = field(default_factory=lambda: {layer: layer for layer in LAYERS})

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.databases[layer]}.{table}"

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, table))

    def create_layers(self) -> None:
        """Create the three layer databases if they are missing."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.databases[layer]} LOCATION '{self.root}/{layer}'"
            )

    def location(self, layer: str, table: str) -> str | None:
        """Where the published table lies, or None if there is none."""
        name = self.table_name(layer, table)
        if not self.spark.catalog.tableExists(name):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        return details.filter("col_name = 'Location'").first()["data_type"]

    def restore(self, layer: str, table: str, path: str | None) -> None:
        """Point a table back at ``path``, or take it out of the catalog if it had none."""
        if path is None:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(layer, table)}")
        else:
            self.publish(layer, table, path)

    def publish(self, layer: str, table: str, path: str) -> None:
        """Point the catalog table at ``path`` (created on first use); gold columns are described."""
        descriptions = GOLD_COLUMNS.get(table, {}) if layer == "gold" else {}
        publish_table(self.spark, self.table_name(layer, table), path, descriptions)

    def drop_layers(self) -> None:
        """Take the three databases and their tables out of the catalog; the files stay."""
        for layer in LAYERS:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.databases[layer]} CASCADE")


@dataclass
class _Run:
    warehouse: Warehouse
    # Publish each layer as soon as it is written, or only once the whole run has succeeded.
    publish_each_layer: bool = True
    run_id: str = field(default_factory=lambda: dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8])
    audit: list[tuple] = field(default_factory=list)
    pending: list[tuple[str, str]] = field(default_factory=list)

    def _path(self, layer: str, table: str) -> str:
        return f"{self.warehouse.root}/{layer}/{table}/run={self.run_id}"

    def written(self, layer: str, table: str) -> DataFrame:
        """A table this run has written, read from its run folder (published or not)."""
        return self.warehouse.spark.read.parquet(self._path(layer, table))

    def record(self, layer: str, table: str, rows: int | None, seconds: float, error: str | None) -> None:
        status = "ok" if error is None else "failed"
        self.audit.append((self.run_id, layer, table, rows, round(seconds, 3), status, error, dt.datetime.now()))

    def _fail(self, layer: str, table: str, error: str) -> None:
        # Tables written by this run but not published are discarded.
        self.audit = [
            row[:5] + ("discarded", *row[6:]) if row[5] == "ok" and (row[1], row[2]) in self.pending else row
            for row in self.audit
        ]
        self._append_audit()
        raise LoadError(f"loading {layer}.{table} failed: {error}")

    def step(self, layer: str, table: str, build: Callable[[], T]) -> T:
        """The result of ``build``; a failure is audited under the table's name and ends the run."""
        started = time.monotonic()
        try:
            return build()
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            self.record(layer, table, None, time.monotonic() - started, error)
            self._fail(layer, table, error)

    def publish_pending(self) -> None:
        """Publish every table this run wrote, in load order, or none of them.

        If one cannot be published, it and those before it are pointed back at what they
        held.  A table that cannot be pointed back is audited as ``not restored`` and does
        not keep the others from it; the failure itself is always audited.
        """
        before: list[tuple[str, str, str | None]] = []
        for layer, table in self.pending:
            started = time.monotonic()
            try:
                before.append((layer, table, self.warehouse.location(layer, table)))
                self.warehouse.publish(layer, table, self._path(layer, table))
            except Exception as exc:
                for earlier in reversed(before):
                    self._restore(*earlier)
                error = f"{type(exc).__name__}: {exc}"
                self.record(layer, table, None, time.monotonic() - started, error)
                self._fail(layer, table, error)
        self.pending = []

    def _restore(self, layer: str, table: str, path: str | None) -> None:
        started = time.monotonic()
        try:
            self.warehouse.restore(layer, table, path)
        except Exception as exc:
            error = f"not restored to {path}: {type(exc).__name__}: {exc}"
            self.record(layer, table, None, time.monotonic() - started, error)

    def _store(self, layer: str, table: str, build: Callable[[], DataFrame]) -> tuple[int | None, str | None, float]:
        """Write one table to its run folder; returns (rows, error, seconds)."""
        started = time.monotonic()
        try:
            observation = Observation(f"{layer}.{table}.{self.run_id}")
            observed = build().observe(observation, F.count(F.lit(1)).alias("rows"))
            observed.write.mode("overwrite").parquet(self._path(layer, table))
            return int(observation.get["rows"]), None, time.monotonic() - started
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}", time.monotonic() - started

    def write_all(self, layer: str, builds: list[tuple[str, Callable[[], DataFrame]]]) -> None:
        """Write independent tables concurrently, then publish them in order.

        Publishing stops at the first failure: that table and every later one
        keep their previous contents, exactly as a one-by-one load that stops
        at the failure would leave them.  Every table gets an audit row.
        Folders written for unpublished tables are never referenced.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(builds))) as pool:
            futures = [(table, pool.submit(self._store, layer, table, build)) for table, build in builds]
            outcomes = [(table, future.result()) for table, future in futures]
        failed: tuple[str, str] | None = None
        for table, (rows, error, seconds) in outcomes:
            if error is None and not failed and self.publish_each_layer:
                try:
                    self.warehouse.publish(layer, table, self._path(layer, table))
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
            if failed:
                # An earlier table failed: this one keeps its previous contents, whatever it wrote.
                self.record(layer, table, None, seconds, error or f"not published: {failed[0]} failed")
                continue
            self.record(layer, table, rows if error is None else None, seconds, error)
            if error is not None:
                failed = (table, error)
            elif not self.publish_each_layer:
                self.pending.append((layer, table))
        if failed:
            self._fail(layer, *failed)

    def write(self, layer: str, table: str, build: Callable[[], DataFrame]) -> None:
        """Write, publish and audit one table; raise on failure."""
        self.write_all(layer, [(table, build)])

    def _append_audit(self) -> None:
        spark = self.warehouse.spark
        spark.createDataFrame(self.audit, AUDIT_SCHEMA).write.mode("append").parquet(f"{self.warehouse.root}/_audit")

    def result(self) -> DataFrame:
        """The audit rows of this run (written to the audit table) as a DataFrame."""
        self._append_audit()
        df = self.warehouse.spark.createDataFrame(self.audit, AUDIT_SCHEMA)
        return df.select(*RESULT_COLUMNS)


def _bronze_builds(warehouse: Warehouse, source_dir: str, fmt: str) -> list[tuple[str, Callable[[], DataFrame]]]:
    def extract(name: str) -> DataFrame:
        return read_extract(warehouse.spark, extract_path(source_dir, name, fmt), EXTRACTS[name], fmt)

    return [(name, lambda name=name: extract(name)) for name in EXTRACTS]


def _write_silver(run: _Run, bronze: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime | None) -> None:
    silver = build_silver(bronze, as_of, loaded_at or dt.datetime.now().replace(microsecond=0))
    run.write_all("silver", [(name, lambda name=name: silver[name]) for name in SILVER_TABLES])


def _write_gold(run: _Run, silver: dict[str, DataFrame], as_of: dt.date, read: Callable[[str], DataFrame]) -> None:
    star = run.step("gold", "dim_customers, dim_products", lambda: build_star(silver))
    run.write_all(
        "gold",
        [("dim_customers", lambda: star.dim_customers), ("dim_products", lambda: star.dim_products), ("fact_sales", lambda: star.fact_sales)],
    )
    fact, cust, prod = read("fact_sales"), read("dim_customers"), read("dim_products")
    run.write_all(
        "gold",
        [("customer_report", lambda: customer_report(fact, cust, as_of)), ("product_report", lambda: product_report(fact, prod, as_of))],
    )


def load_bronze(warehouse: Warehouse, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Copy the six extracts, unchanged, into the bronze layer; one audit row per table.

    Each table is published as soon as it is written; a failed table keeps its
    previous contents and the load stops there.
    """
    warehouse.create_layers()
    run = _Run(warehouse)
    run.write_all("bronze", _bronze_builds(warehouse, source_dir, fmt))
    return run.result()


def _bronze(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.table("bronze", name) for name in EXTRACTS}


def load_silver(warehouse: Warehouse, as_of: dt.date, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleanse the published bronze tables into the silver layer, all stamped with one load time."""
    warehouse.create_layers()
    run = _Run(warehouse)
    _write_silver(run, _bronze(warehouse), as_of, loaded_at)
    return run.result()


def load_gold(warehouse: Warehouse, as_of: dt.date) -> DataFrame:
    """Build the star and both reports from the published silver layer and publish them."""
    run = _Run(warehouse)
    silver = {name: warehouse.table("silver", name) for name in SILVER_TABLES}
    _write_gold(run, silver, as_of, lambda table: warehouse.table("gold", table))
    return run.result()


def build_warehouse(warehouse: Warehouse, source_dir: str, as_of: dt.date, fmt: str = "parquet") -> DataFrame:
    """Run the whole load: bronze, then silver, then gold; one audit row per object written.

    Each layer reads the tables this run has just written, and nothing is
    published until all of them are written: if any step fails, every table
    keeps its previous contents and the load stops with an error.
    """
    warehouse.create_layers()
    run = _Run(warehouse, publish_each_layer=False)
    run.write_all("bronze", _bronze_builds(warehouse, source_dir, fmt))
    _write_silver(run, {name: run.written("bronze", name) for name in EXTRACTS}, as_of, None)
    silver = {name: run.written("silver", name) for name in SILVER_TABLES}
    _write_gold(run, silver, as_of, lambda table: run.written("gold", table))
    run.publish_pending()
    return run.result()


def load_audit(warehouse: Warehouse) -> DataFrame:
    """Every audited write of the warehouse: run, layer, table, rows, seconds, status, error."""
    return warehouse.spark.read.schema(AUDIT_SCHEMA).parquet(f"{warehouse.root}/_audit")


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """Every table and view of the three layers with its kind and row count.

    All row counts are computed by one Spark job (a union of counts).
    """
    spark = warehouse.spark
    parts = []
    for layer in LAYERS:
        database = warehouse.databases[layer]
        if not spark.catalog.databaseExists(database):
            continue
        for table in spark.catalog.listTables(database):
            kind = "VIEW" if table.tableType in ("VIEW", "TEMPORARY") else "TABLE"
            parts.append(
                spark.table(f"{database}.{table.name}").agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(table.catalog or "spark_catalog").alias("table_catalog"),
                    F.lit(layer).alias("table_schema"),
                    F.lit(table.name).alias("table_name"),
                    F.lit(kind).alias("table_type"),
                    "row_count",
                )
            )
    if not parts:
        schema = "table_catalog string, table_schema string, table_name string, table_type string, row_count bigint"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ordinal, name, type, nullability, longest text form and NULL count.

    One aggregation over the table computes every column's measures.
    """
    fields = df.schema.fields
    measures = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        measures.append(F.max(F.length(c.cast("string"))).cast("bigint").alias(f"_len{i}"))
        measures.append((F.count(F.lit(1)) - F.count(c)).alias(f"_nulls{i}"))
    totals = df.agg(*measures)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit("YES" if f.nullable else "NO").alias("is_nullable"),
                F.col(f"_len{i}").alias("max_length"),
                F.col(f"_nulls{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return totals.select(F.explode(rows).alias("_c")).select("_c.*")
