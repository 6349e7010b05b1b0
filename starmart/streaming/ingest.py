"""Streaming ingestion of sales extracts into the silver sales table.

Sales extract files dropped into a folder are read as a stream with the
declared schema, cleansed with the same projection as the batch load, stamped
with the micro-batch time and appended to the silver sales table (a Parquet
file sink).  The checkpoint records which files were read and the sink's log
records which batches were committed, so a stopped job restarts where it left
off and every line is written exactly once.  The cleansing is stateless, so
late lines are simply appended: there is no watermark and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.silver import cleanse_sales
from starmart.schemas import CRM_SALES_DETAILS, LOAD_TIME_COLUMN
from starmart.sources.extracts import bind_by_position


def read_sales_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sales lines arriving as extract files in ``source``, bound by position to the declared schema.

    Parquet files are read under the column names of those already there, so a renamed
    column lands in its place; later files must have the same names.  A file counts however
    old it is: by default Spark skips those a week older than the newest one it has read.
    """
    schema = spark.read.parquet(source).schema if fmt == "parquet" else CRM_SALES_DETAILS
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", "36500d")
    if fmt == "csv":
        reader = reader.option("header", True).option("quote", "\u0000").option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bind_by_position(reader.load(source), CRM_SALES_DETAILS)


def start_sales_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending cleansed lines from ``source`` to the Parquet table at ``table_path``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    lines = cleanse_sales(read_sales_stream(spark, source, fmt, max_files_per_trigger))
    stamped = lines.withColumn(LOAD_TIME_COLUMN, F.localtimestamp())
    writer = (
        stamped.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_available(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Ingest every file now in ``source`` that earlier runs have not ingested, then return."""
    query = start_sales_ingest(spark, source, table_path, checkpoint, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"sales ingest failed: {query.exception()}")


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The silver sales table written by the stream (committed batches only)."""
    return spark.read.parquet(table_path)
