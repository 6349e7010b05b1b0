"""Joins whose strategy follows a size that has been measured, not guessed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest table, in bytes of raw column data, that starmart broadcasts to every
# executor.  The Spark driver first holds the whole table as a hash table, several
# times as large, and builds some of them at once.  Override with the session
# setting ``starmart.broadcast.maxBytes``.
DEFAULT_BROADCAST_MAX_BYTES = 16 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    """The broadcast size limit in bytes for this session."""
    return int(spark.conf.get("starmart.broadcast.maxBytes", str(DEFAULT_BROADCAST_MAX_BYTES)))


def broadcast_if_small(df: DataFrame, approx_bytes: int) -> DataFrame:
    """``df`` marked for broadcast when its measured size is under the limit.

    Above the limit the table is left to a shuffled join, where adaptive
    execution splits skewed partitions of the larger side.
    """
    return F.broadcast(df) if approx_bytes <= broadcast_limit(df.sparkSession) else df


def broadcast_lookup(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table whose measured size is under the limit; else it is joined by shuffle."""
    return broadcast_if_small(df, measured_bytes(df))


# Share of a side's rows above which a join key is treated as hot.
HOT_KEY_SHARE = 0.01


def measured_bytes(df: DataFrame) -> int:
    """Raw size of ``df`` in bytes.

    One distributed aggregation (combined per task) adds up the rows' bytes;
    text counts its UTF-8 bytes, other values 8 bytes.
    """
    width = F.lit(0)
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            width = width + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
        else:
            width = width + F.lit(8)
    return int(df.agg(F.sum(width).alias("bytes")).first()["bytes"] or 0)


def hot_keys(df: DataFrame, key: str, share: float) -> set[str]:
    """Values of ``key``, as text, that hold at least ``share`` of all rows: at most 1 / ``share`` of them."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("value")).count()
    return {r["value"] for r in counts.filter(F.col("count") >= share * df.count()).collect()}


def left_join_split_hot(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_bytes: int | None = None,
    hot_share: float = HOT_KEY_SHARE,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``left.join(right, key, "left")`` that no hot key can gather into one task.

    A right side known to be small (``right_bytes``, or when that is not given
    its size measured by ``measured_bytes``, under the broadcast limit) is
    simply broadcast.  Otherwise the keys holding at least ``hot_share`` of either
    side are found by grouped counts.  ``counted`` can name a cheaper table with about the
    keys of ``left``, such as the rows before an earlier join.  Then

    - keys hot on the left join a broadcast of their few right rows;
    - keys hot only on the right join a broadcast of their few left rows (each
      such left row has a match, so an inner join gives the left join's rows);
    - rows without a key match nothing and skip the shuffle;
    - all other keys are joined by shuffle.

    If a hot key's other side is not small either, that part falls back to a
    shuffled join, where adaptive execution splits the left side.  The rows
    are the same as the plain left join in every case.
    """
    if right_bytes is None:
        right_bytes = measured_bytes(right)
    if right_bytes <= broadcast_limit(left.sparkSession):
        return left.join(F.broadcast(right), key, "left")

    hot_left = hot_keys(left if counted is None else counted, key, hot_share)
    hot_right = hot_keys(right, key, hot_share) - hot_left
    as_text = F.col(key).cast("string")
    hot = sorted(hot_left | hot_right)
    cold = ~as_text.isin(hot) if hot else F.col(key).isNotNull()
    parts = [left.filter(cold).join(right.filter(cold), key, "left")]
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    parts.append(left.filter(F.col(key).isNull()).select("*", *others))
    if hot_left:
        in_left = as_text.isin(sorted(hot_left))
        rows = right.filter(in_left)
        rows = broadcast_if_small(rows, measured_bytes(rows))
        parts.append(left.filter(in_left).join(rows, key, "left"))
    if hot_right:
        in_right = as_text.isin(sorted(hot_right))
        rows = left.filter(in_right)
        if measured_bytes(rows) <= broadcast_limit(left.sparkSession):
            parts.append(right.filter(in_right).join(F.broadcast(rows), key, "inner"))
        else:
            parts.append(rows.join(right.filter(in_right), key, "left"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
