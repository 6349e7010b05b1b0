"""Daily sales revenue kept current while sales lines stream in.

Lines are cleansed as in the batch load; lines without a valid order date are
left out.  A streaming aggregation keeps one state row per order date, with no
watermark, so a late line updates its own day however late it arrives.  State
grows with the number of distinct days (a few thousand over a decade), not
with the lines.  Each micro-batch writes the complete daily table to a new folder and then
points the catalog table at it, so readers always find a whole table.  Repeating a batch
after a restart gives the same rows, and the checkpointed state means no line is
counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.silver import cleanse_sales
from starmart.plans.warehouse import publish_table
from starmart.streaming.ingest import read_sales_stream


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, quantity and line count per order date of cleansed, dated lines."""
    return (
        lines.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.sum("sls_sales").alias("total_sales"),
            F.sum("sls_quantity").alias("total_quantity"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def start_daily_revenue(
    spark: SparkSession,
    source: str,
    table: str,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining catalog table ``table``, stored under ``location``, from extract files in ``source``."""
    totals = daily_revenue(cleanse_sales(read_sales_stream(spark, source, max_files_per_trigger=max_files_per_trigger)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{location}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(path)
        publish_table(spark, table, path)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def update_daily_revenue(
    spark: SparkSession,
    source: str,
    table: str,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Fold every new file of ``source`` into the daily table, then return."""
    query = start_daily_revenue(spark, source, table, location, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"daily revenue stream failed: {query.exception()}")


def read_daily_revenue(spark: SparkSession, table: str) -> DataFrame:
    """The current daily revenue table."""
    return spark.table(table)
