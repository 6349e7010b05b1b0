"""Visits of users to the web shop, kept current while their events stream in.

An event that follows the one before it by at most 30 minutes belongs to the same visit,
and events can arrive in any order and however late.  Events within one slot of the
clock as long as that pause always share a visit, so the stream only keeps the first and last
time and the counts of each user's slots, however many events a user has.  Each micro-batch
merges its slots into a stored table and derives the visits of the touched users again,
which extends, joins or adds visits.

Both the state and the merge give the same rows when a batch is repeated after a stop, so
no event is lost or counted twice.  There is no watermark: nothing is ever too late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.merge import replace_parts
from starmart.schemas import EVENTS

PAUSE_MINUTES = 30
PART = "part"
_IDENTITY = ("event_id", "ts", "user_id", "event_type")


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events arriving as Parquet files in ``source``, typed by the declared schema."""
    reader = spark.readStream.schema(EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _micros(time: str) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    minutes = (F.unix_date(F.to_date(time)).cast("bigint") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(time)) * 1_000_000).cast("bigint")


def slots(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """First and last time, events and purchases per user and slot of the clock.

    Events without time or user are left out; an event sent again counts once.
    """
    known = events.filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    single = known.select(*_IDENTITY).dropDuplicates(list(_IDENTITY))
    slot = F.floor(_micros("ts") / (pause_minutes * 60_000_000)).alias("slot")
    return single.groupBy("user_id", slot).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
    )


def sessions(slot_rows: DataFrame, pause_minutes: int = PAUSE_MINUTES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Visits from slots: a slot continues the visit if its first event follows the last one closely.

    Windows go over slots, whose number per user is bounded by time and not by events.
    """
    order = Window.partitionBy("user_id").orderBy("slot")
    gap = _micros("first") - F.lag(_micros("last")).over(order)
    starts = F.when(gap <= pause_minutes * 60_000_000, 0).otherwise(1)
    numbered = slot_rows.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(order))
    return (
        numbered.groupBy("user_id", "_visit", *keep)
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("_visit")
    )


@dataclass(frozen=True)
class SessionTables:
    """Catalog tables of one stream of events: slots and the published visits, in parts by user."""

    spark: SparkSession
    slots_table: str
    sessions_table: str
    location: str
    parts: int = 64

    def merge(self, changed: DataFrame) -> None:
        """Store slots with their newest counts and publish the visits of the parts they lie in."""
        changed = changed.withColumn(PART, F.pmod(F.xxhash64("user_id"), F.lit(self.parts)))
        parts = sorted(r[0] for r in changed.select(PART).distinct().collect())
        if not parts:
            return
        if self.spark.catalog.tableExists(self.slots_table):
            stored = self.spark.table(self.slots_table).filter(F.col(PART).isin(parts))
            changed = stored.unionByName(changed)
        # Counts of a slot only grow, so the row with most events is the newest.
        newest = changed.groupBy(PART, "user_id", "slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.max("events").alias("events"), F.max("purchases").alias("purchases")
        )
        columns = ["user_id", "slot", "first", "last", "events", "purchases", PART]
        replace_parts(self.spark, self.slots_table, f"{self.location}/slots", newest.select(*columns), PART, parts)
        visits = sessions(self.spark.table(self.slots_table).filter(F.col(PART).isin(parts)), keep=(PART,))
        columns = ["user_id", "session_start", "session_end", "events", "purchases", PART]
        replace_parts(self.spark, self.sessions_table, f"{self.location}/sessions", visits.select(*columns), PART, parts)

    def update(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Fold every event file of ``source`` that earlier runs have not read into the visits, then return."""
        changed = slots(read_event_stream(self.spark, source, max_files_per_trigger))
        query = (
            changed.writeStream.outputMode("update")
            .foreachBatch(lambda batch, _: self.merge(batch.persist()) or batch.unpersist())
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def read(self) -> DataFrame:
        """The published visits."""
        return self.spark.table(self.sessions_table).drop(PART)
