"""Customer details with the days they were valid, kept current from batches of records.

One table holds a version per customer and day, the other the periods derived from it, which is
what users read.  A batch is merged into the versions of the hash buckets it touches, and the
periods of those buckets are derived again.  Both steps give the same rows however often they
run, so a stopped merge goes on by applying the batch again, and the order of batches
does not matter: a record that arrives late corrects the periods around it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.merge import BUCKET_COLUMN, BUCKETS_PROPERTY, bucket_of, replace_parts, stored_buckets
from starmart.plans.silver import cleanse_customers

DETAILS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
# Which of several different records of one day counts: the first by these columns.
_DAY_ORDER = ("cst_marital_status", "cst_gndr", "cst_firstname", "cst_lastname", "cst_key")


def daily_versions(records: DataFrame) -> DataFrame:
    """One cleansed record per customer id and create date; records lacking either are left out.

    A grouped minimum with NULL last, so many copies of a record are combined before they are shuffled.
    """
    dated = records.filter(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    ranks = [part for c in _DAY_ORDER for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = dated.groupBy("cst_id", "cst_create_date").agg(F.min(F.struct(*ranks)).alias("first"))
    return first.select("cst_id", "cst_create_date", *[F.col(f"first.{c}").alias(c) for c in DETAILS])


def validity_periods(versions: DataFrame, *keep: str) -> DataFrame:
    """Periods of unchanged details from one version per customer and day.

    A customer has at most one version a day, so the window over a customer stays small.
    """
    by_day = Window.partitionBy("cst_id", *keep).orderBy("cst_create_date")
    details = F.struct(*DETAILS)
    changed = versions.withColumn("_former", F.lag(details).over(by_day)).filter(~F.col("_former").eqNullSafe(details))
    last_day = F.date_sub(F.lead("cst_create_date").over(by_day), 1)
    return changed.select("cst_id", F.col("cst_create_date").alias("valid_from"), last_day.alias("valid_to"), *DETAILS, *keep)


@dataclass(frozen=True)
class CustomerHistory:
    """The published history ``table`` and the ``versions_table`` behind it; all files lie under ``location``.

    ``buckets`` counts when the tables are created; about a million versions per bucket are a good size.
    """

    spark: SparkSession
    table: str
    versions_table: str
    location: str
    buckets: int = 16

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of raw customer records; applying it again changes nothing."""
        exists = self.spark.catalog.tableExists(self.versions_table)
        buckets = stored_buckets(self.spark, self.versions_table) if exists else self.buckets
        properties = {BUCKETS_PROPERTY: str(buckets)}
        changes = daily_versions(cleanse_customers(batch))
        bucket = bucket_of(["cst_id"], buckets).alias(BUCKET_COLUMN)
        touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
        if not touched:
            return
        if exists:
            known = self.spark.table(self.versions_table).filter(F.col(BUCKET_COLUMN).isin(touched))
            changes = daily_versions(known.drop(BUCKET_COLUMN).unionByName(changes))
        replace_parts(
            self.spark, self.versions_table, f"{self.location}/versions", changes.select("*", bucket), BUCKET_COLUMN, touched, properties
        )
        versions = self.spark.table(self.versions_table).filter(F.col(BUCKET_COLUMN).isin(touched))
        periods = validity_periods(versions, BUCKET_COLUMN)
        replace_parts(self.spark, self.table, f"{self.location}/periods", periods, BUCKET_COLUMN, touched, properties)

    def read(self) -> DataFrame:
        """One row per customer and period; the latest period has no last day."""
        return self.spark.table(self.table).drop(BUCKET_COLUMN).select("cst_id", "valid_from", "valid_to", *DETAILS)
