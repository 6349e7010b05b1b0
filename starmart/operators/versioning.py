"""Validity ranges of versioned records, without gathering a key into one task.

A version is valid from its start up to the day before the next version of the
same key starts; the last version has no end.  The direct way is ``lead`` over a
window partitioned by the key, but a window holds every row of a key in one task.
Here rows are first collapsed into distinct rows with a copy count and the
distinct starts of each key are found by aggregation; only those distinct
starts go through a window.  Every step is a map-side-combined aggregation or
a join, so a key or a group of repeated rows holding a large share of the
table is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import expand_copies


def derive_validity(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Set ``end`` to the day before the next ``start`` of the same ``key`` (NULL for the last).

    Rows are ordered by ``start``; rows of a key with equal starts follow each
    other, ordered by their remaining columns ascending (NULL first), so all but
    the last of them end the day before their own start.  Same result as
    ``date_sub(lead(start) over (partition by key order by start, ...), 1)``.
    Returns the input columns (``end`` replaced, or appended when absent), one
    row per input row.
    """
    columns = df.columns
    others = [c for c in columns if c not in (key, start)]
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))

    starts = (
        copies.groupBy(key, start)
        .agg(F.max(F.struct(*others)).alias("_last"))
        .withColumn("_next", F.lead(start).over(Window.partitionBy(key).orderBy(start)))
        .withColumnRenamed(key, "_key")
        .withColumnRenamed(start, "_start")
    )
    joined = copies.join(
        starts,
        on=copies[key].eqNullSafe(starts["_key"]) & copies[start].eqNullSafe(starts["_start"]),
        how="inner",
    )
    is_last = F.struct(*[copies[c] for c in others]).eqNullSafe(F.col("_last")).cast("int")
    before_own_start = F.date_sub(F.col(start), 1)
    before_next_start = F.date_sub(F.col("_next"), 1)
    parts = F.array(
        F.struct((F.col("_copies") - is_last).alias("n"), before_own_start.alias("e")),
        F.struct(is_last.alias("n"), before_next_start.alias("e")),
    )
    out_cols = columns if end in columns else columns + [end]
    expanded = (
        joined.select(*[copies[c] for c in columns if c != end], F.explode(parts).alias("_part"))
        .filter(F.col("_part.n") > 0)
        .withColumn("_copies", F.col("_part.n").cast("bigint"))
    )
    expanded = expand_copies(expanded, "_copies", "_copy")
    return expanded.select([F.col("_part.e").alias(end) if c == end else F.col(c) for c in out_cols])
